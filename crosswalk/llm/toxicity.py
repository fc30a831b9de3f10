"""Toxicity scores from logistic regression on hashed word features.

Features are words, pairs of neighbouring words and pairs that skip one word
(lower case, letters and digits only), hashed into ``BUCKETS`` weights; each
counts once per text.  FTRL-proximal training gives every weight its own
learning rate and, through its L1 term, leaves most weights at zero, so the
model is a short list that is broadcast.

Training reads at most ``MAX_TRAINING_TEXTS`` labelled texts, those with the
smallest hash of their id; scoring reads every text whole.  NULL and empty
texts get the score of the bias alone; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.words import mix, text_slices, word_hashes, word_spans

BUCKETS = 1 << 20
_LAYOUT = pa.schema([("place", pa.int64()), ("y", pa.float64()), ("features", pa.list_(pa.int32()))])
MAX_TRAINING_TEXTS = 20_000
THRESHOLD = 0.3
FEATURE_BYTES = 1 << 19  # of text whose features are held at once

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 32
_FOLDED[65:91] += 32


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: (first row, end row, feature of each hit, its text)."""
    for first, end, offsets, raw in text_slices(column, FEATURE_BYTES):
        raw = _FOLDED[raw]
        starts, ends, first_word = word_spans(raw, offsets)
        words = word_hashes(raw, starts, ends)
        text = np.repeat(np.arange(end - first), np.diff(first_word))
        hits, owners = [words], [text]
        for gap, salt in ((1, 3), (2, 5)):
            same = text[gap:] == text[:-gap]
            hits.append(mix(words[:-gap] * np.uint64(salt) + words[gap:])[same])
            owners.append(text[gap:][same])
        yield first, end, (np.concatenate(hits) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct features."""
    for batch in batches:
        for first, end, hits, owner in text_features(batch.column("text")):
            pairs = np.unique(owner * BUCKETS + hits)
            offsets = np.searchsorted(pairs, np.arange(end - first + 1) * BUCKETS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").slice(first, end - first), batch.column("y").slice(first, end - first),
                 pa.ListArray.from_arrays(offsets, (pairs % BUCKETS).astype(np.int32))], ["place", "y", "features"])


def train(labelled: DataFrame, text: str = "text", label: str = "label", passes: int = 5,
          alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal weights as (buckets, weights, bias) from a bounded number of labelled texts.

    The texts are turned into features where they are; one task learns from
    these, in an order that only depends on the texts.
    """
    def fit(batches):
        table = pa.Table.from_batches(batches, _LAYOUT).sort_by([("place", "ascending"), ("y", "ascending")]).combine_chunks()
        z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        limit = np.full(BUCKETS + 1, l1)
        limit[BUCKETS] = 0.0  # the bias is not regularised

        def weights(at):
            short = np.abs(z[at]) <= limit[at]
            return np.where(short, 0.0, -(z[at] - np.sign(z[at]) * limit[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))
        if len(table):
            labels, lists = table["y"].to_numpy(), table["features"].combine_chunks()
            features, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            for _ in range(passes):
                for i, y in enumerate(labels):
                    at = np.append(features[ends[i]:ends[i + 1]], BUCKETS)
                    w = weights(at)
                    g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
                    z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                    n[at] += g * g
        w = weights(np.arange(BUCKETS + 1))
        kept = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"at": pa.array(kept, pa.int64()), "w": pa.array(w[kept])})

    texts = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(text).alias("place"), F.col(label).cast("double").alias("y"), F.col(text).alias("text"))
    examples = texts.mapInArrow(_examples, "place long, y double, features array<int>")
    rows = examples.repartition(1).mapInArrow(fit, "at long, w double").toPandas()
    bias = rows.w[rows["at"] == BUCKETS].sum()
    rows = rows[rows["at"] < BUCKETS]
    return rows["at"].to_numpy(), rows.w.to_numpy(), float(bias)


def score(df: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``: the probability that the text is toxic."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        at, w, bias = shared.value
        table = np.zeros(BUCKETS)
        table[at] = w
        out = np.full(len(texts), bias)
        for first, end, hits, owner in text_features(texts):
            live = table[hits] != 0
            pairs = np.unique(owner[live] * BUCKETS + hits[live])  # a feature counts once per text
            out[first:end] += np.bincount(pairs // BUCKETS, table[pairs % BUCKETS], end - first)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))
    return df.withColumn(out, F.arrow_udf(scores, "double")(F.col(text)))


def held_out() -> F.Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, base_dir: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from the documents whose ids have the smallest hashes; only their texts are read from then on."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out() & F.col("toxic").isNotNull())
    chosen = labels.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_TEXTS)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    scored = score(docs.select("doc_id", "text"), train_on_labels(spark, docs, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
