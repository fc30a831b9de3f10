"""Prepare a corpus for language-model training, stage by stage.

Toxic documents go, one document of each class of near copies stays, repeated
passages are cut out, sources are mixed to their target weights and the result
is tokenised.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm import byte_pairs, mixing, near_copies, repeats, toxicity
from crosswalk.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.train_on_labels(spark, docs, sf_dir)
    return toxicity.score(docs, model, out="__score").where(F.col("__score") < toxicity.THRESHOLD).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near copies; documents without an id are not compared and all stay."""
    classes = near_copies.near_copy_classes(docs)
    kept = docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that other documents share; those left without a word go."""
    kept = repeats.drop_repeats(docs, "__").where("__n_removed < __n_words or __n_words = 0")
    text = F.when(F.col("__n_removed") > 0, F.col("__kept")).otherwise(F.col("text"))
    return (kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = byte_pairs.broadcast_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode_texts(docs, ranks).select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_to_targets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; stages are kept as Parquet in the shared folder."""
    root = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
