"""Near copies by BagMinHash signatures.

A text is a bag of five-word shingles.  Every shingle owns Poisson processes
over its possible counts, one for each doubling of the count (1, 2, 3-4, 5-8
...); a text meets the points whose level its own count reaches.  The earliest
point per register is the signature: two texts agree in a register with the
probability of their weighted Jaccard similarity.  Points are drawn in order of
time and only up to the time by which all registers are met.

Signatures are banded, each bucket's members are compared with leaders drawn
anew in every round, and a pair counts only if the bags themselves overlap by
``SIMILAR``.  Rounds go on while enough comparisons find a link, so members of one
class cost comparisons in proportion to their number.  A round only lets each class take the
smallest name within a few links; what that leaves apart is joined once, after
the last round.  In buckets that still hold several classes then, every pair
across classes is compared, unless the bags' sizes alone rule it out.

Texts of the same words are copies, also those without words (NULL among
them); texts below five words are one shingle.  NULL ids take no part.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.tables import written
from crosswalk.llm.words import mix, runs_inside, text_slices, window_hashes, word_hashes, word_spans
from crosswalk.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
LEADERS = 4  # of each bucket and round, after the first round
WORTHWHILE = 0.01  # of a round's comparisons find a link, or the sweep takes over
SWEEP_PAIRS = 50_000_000  # of bucket members, compared before classes are joined again
PAIR_BYTES = 1 << 24  # of text whose shingles are held at once
BROADCAST_PAIRS = 1_000_000  # two ids each, 16 MB


def shingles(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text: (text, shingle, count)."""
    starts, ends, first_word = word_spans(raw, offsets)
    words = word_hashes(raw, starts, ends)
    at, text = runs_inside(first_word, SHINGLE)
    grams = window_hashes(words, SHINGLE)[at]
    counts = np.diff(first_word)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        whole = [window_hashes(words[first_word[i]:first_word[i + 1]], counts[i])[0] for i in short]
        text, grams = np.append(text, short), np.append(grams, np.array(whole, np.uint64))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    firsts = np.flatnonzero(new)
    return text[firsts], grams[firsts], np.diff(np.append(firsts, len(text)))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(text: np.ndarray, grams: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest point of every register, per text; infinite where the text has no shingle."""
    best = np.full(n_texts * REGISTERS, np.inf)
    weight = np.bincount(text, counts, n_texts)
    until = (np.log(REGISTERS) + 2) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        best.reshape(n_texts, REGISTERS)[todo] = np.inf
        live = todo[text]
        own, gram, count = text[live], grams[live], counts[live]
        low, width, level = np.zeros(len(own)), np.ones(len(own)), 0
        while len(own):  # one more doubling of the count
            seed = mix(gram + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
            t, k = np.zeros(len(own)), np.arange(len(own))
            step = 0
            while len(k):
                step += 1
                draw = mix(seed[k] + np.uint64(step * 0xD1342543DE82EF95 % 2**64))
                t = t - np.log(_unit(draw)) / (REGISTERS * width[k])
                near = t < until[own[k]]
                k, t, draw = k[near], t[near], mix(draw[near])
                height = low[k] + np.floor(_unit(mix(draw)) * width[k])
                met = height < count[k]
                np.minimum.at(best, own[k[met]] * REGISTERS + (draw[met] % np.uint64(REGISTERS)).astype(np.int64), t[met])
            low, width = low + width, np.full(len(own), 2.0**level)
            more = count > low
            own, gram, count, low, width, level = own[more], gram[more], count[more], low[more], width[more], level + 1
        todo &= np.isinf(best.reshape(n_texts, REGISTERS)).any(1)
        until = np.where(todo, until * 2, until)
    return best.reshape(n_texts, REGISTERS)


def sign(df: DataFrame) -> DataFrame:
    """(doc_id, words_md5, size, bands) of a frame of (doc_id, text); size counts the shingles."""
    def rows(batches):
        for batch in batches:
            for first, end, offsets, raw in text_slices(batch.column(1)):
                text, grams, counts = shingles(raw, offsets)
                values = signatures(text, grams, counts, end - first).view(np.uint64)
                bands = window_hashes(values.ravel(), ROWS)[::ROWS].reshape(-1, BANDS)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                data = raw.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.array([hashlib.md5(b" ".join(data[a:b].split())).digest() for a, b in zip(offsets[:-1], offsets[1:])]),
                    pa.array(np.bincount(text, counts, end - first).astype(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())],
                    ["doc_id", "words_md5", "size", "bands"])
    return df.mapInArrow(rows, "doc_id long, words_md5 binary, size long, bands array<long>")


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sorted distinct shingles of each text and their counts."""
    bags = []
    for first, end, offsets, raw in text_slices(texts):
        text, grams, counts = shingles(raw, offsets)
        cuts = np.searchsorted(text, np.arange(end - first + 1))
        bags += [(grams[i:j], counts[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    return bags


def bag_overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two texts' shingle bags; a text in several pairs is cut into shingles once."""
    a, b, out = a.fill_null(""), b.fill_null(""), []
    part = np.cumsum(pc.add(pc.binary_length(a), pc.binary_length(b)).to_numpy().astype(np.int64)) // PAIR_BYTES
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(a)).tolist()
    for first, end in zip(cuts[:-1], cuts[1:]):
        texts = pa.concat_arrays([a.slice(first, end - first), b.slice(first, end - first)]).dictionary_encode()
        bags, which = _bags(texts.dictionary), texts.indices.to_numpy()
        for x, y in zip(which[:end - first], which[end - first:]):
            (gram, count), (others, counts) = bags[x], bags[y]
            at = np.searchsorted(others, gram)
            inside = at < len(others)
            at, gram, n = at[inside], gram[inside], count[inside]
            shared = np.minimum(n, counts[at])[others[at] == gram].sum()
            out.append(shared / max(count.sum() + counts.sum() - shared, 1))
    return pa.array(out, pa.float64())


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (u, v, ...) whose texts are alike."""
    small = pairs.count() <= BROADCAST_PAIRS
    hint = F.broadcast if small else (lambda x: x)
    left = docs.join(hint(pairs), F.col("doc_id") == F.col("u")).select(*pairs.columns, F.col("text").alias("a"))
    right = docs.join(hint(pairs.select("v").distinct()), F.col("doc_id") == F.col("v")).select("v", F.col("text").alias("b"))
    return left.join(right, "v").where(F.arrow_udf(bag_overlap, "double")("a", "b") >= SIMILAR).select(*pairs.columns)


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after joining those that ``links`` (low, high) connect; only the classes linked enter the graph."""
    linked = links.select(F.col("low").alias("u"), F.col("high").alias("v")).distinct()
    joined = connected_components(linked, linked.select(F.col("u").alias("node"))).select(
        F.col("node").alias("component"), F.col("component").alias("into"))
    return _renamed(classes, joined)


def _renamed(classes: DataFrame, names: DataFrame) -> DataFrame:
    return written(classes.join(names, "component", "left").select("node", F.coalesce("into", "component").alias("component")))


def _drawn_together(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after each took the smallest name within two links, and the name that this one took."""
    ends = links.select("low", "high").distinct()
    both = written(ends.select(F.col("low").alias("component"), F.col("high").alias("next")).unionByName(
        ends.select(F.col("high").alias("component"), F.col("low").alias("next"))))
    near = written(both.groupBy("component").agg(F.least("component", F.min("next")).alias("into")))
    far = written(both.join(near.select(F.col("component").alias("next"), "into"), "next")
                  .groupBy("component").agg(F.least("component", F.min("into")).alias("into")))
    after = far.select(F.col("component").alias("into"), F.col("into").alias("then"))
    return _renamed(classes, written(far.join(after, "into", "left").select("component", F.coalesce("then", "into").alias("into"))))


def _left_apart(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The links whose ends still stand in different classes, between these classes."""
    low = classes.select(F.col("node").alias("low"), F.col("component").alias("a"))
    high = classes.select(F.col("node").alias("high"), F.col("component").alias("b"))
    return written(links.select("low", "high").distinct().join(low, "low").join(high, "high").where("a != b")
                   .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())


def _swept(docs: DataFrame, buckets: DataFrame, classes: DataFrame, tested: DataFrame | None) -> DataFrame:
    """Classes after comparing all members of different classes that share a bucket."""
    def members() -> DataFrame:
        return buckets.join(classes, F.col("doc_id") == F.col("node")).drop("node")
    kinds = written(members().groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")))
    # the members of a bucket's largest class are only compared with the others, never with each other
    mixed = written(kinds.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"))
                    .where("all > main.n").select("bucket", "all", F.col("main.n").alias("n_main"), F.col("main.component").alias("main")))
    buckets = written(buckets.join(mixed.select("bucket", "main"), "bucket"))
    parts = 1 + int(mixed.agg(F.sum(F.expr("(all - n_main) * all"))).first()[0] or 0) // SWEEP_PAIRS
    for part in range(parts):
        one = members()
        two = one.select("bucket", F.col("doc_id").alias("v"), F.col("size").alias("size_v"), F.col("component").alias("of"))
        pairs = (one.where("component != main").where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part).join(two, "bucket")
                 .where("component != of").where(F.least("size", "size_v") >= SIMILAR * F.greatest("size", "size_v") - 1e-6)
                 .select(F.greatest("doc_id", "v").alias("u"), F.least("doc_id", "v").alias("v"), F.least("component", "of").alias("low"), F.greatest("component", "of").alias("high")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["u", "v"], "left_anti")
        found = written(_verified(docs, written(pairs)))
        if not found.isEmpty():
            classes = _merged(classes, found)
    return classes


def near_copy_classes(df: DataFrame) -> DataFrame:
    """(doc_id, class_id): class_id is the smallest doc_id among the text's near copies."""
    docs = df.where("doc_id is not null").select("doc_id", "text")
    signed = written(sign(docs))
    # what is joined to a group of any size is written first, so that Spark can split the group
    firsts = written(signed.groupBy("words_md5").agg(F.min(F.struct("doc_id", "size", "bands")).alias("one")).select("words_md5", "one.*"))
    buckets = firsts.select("doc_id", "size", F.explode("bands").alias("bucket"))
    shared = written(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"))
    buckets = written(buckets.join(shared, "bucket"))
    classes = buckets.select(F.col("doc_id").alias("node")).distinct().withColumn("component", F.col("node"))
    tested = links = None
    for turn in range(1_000_000):
        members = buckets.join(classes, F.col("doc_id") == F.col("node")).select("bucket", "doc_id", "component")
        drawn = [F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", "bucket", F.lit(turn * LEADERS + i)))
                 for i in range(LEADERS if turn else 1)]
        leaders = written(members.groupBy("bucket").agg(
            F.array_distinct(F.array(*drawn)).alias("leaders"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("bucket", "leaders"))
        pairs = (members.join(leaders, "bucket").select("doc_id", "component", F.inline("leaders").alias("other", "of"))
                 .where("component != of")
                 .groupBy("doc_id", "other").agg(F.count(F.lit(1)).alias("n"), F.min(F.least("component", "of")).alias("low"),
                                                 F.max(F.greatest("component", "of")).alias("high")))
        if turn == 0:  # most texts join their class through their closest partner; only then are all others compared
            pairs = pairs.groupBy("doc_id").agg(F.max(F.struct("n", "other", "low", "high")).alias("best")).select("doc_id", "best.*")
        chosen = pairs.select(F.greatest("doc_id", "other").alias("u"), F.least("doc_id", "other").alias("v"), "low", "high").distinct()
        if tested is not None:
            chosen = chosen.join(tested, ["u", "v"], "left_anti")
        chosen = written(chosen)
        if chosen.isEmpty():
            break
        found = written(_verified(docs, chosen))
        tested = chosen.select("u", "v") if tested is None else tested.unionByName(chosen.select("u", "v"))
        if not found.isEmpty():
            classes = _drawn_together(classes, found)
            links = found if links is None else links.unionByName(found)
        if turn and found.count() < WORTHWHILE * chosen.count():
            break
    apart = None if links is None else _left_apart(classes, links)
    if apart is not None and not apart.isEmpty():
        classes = _merged(classes, apart)
    classes = _swept(docs, buckets, classes, tested)
    named = written(firsts.join(classes, F.col("doc_id") == F.col("node"), "left")
                        .select("words_md5", F.coalesce("component", "doc_id").alias("class_id")))
    return signed.join(named, "words_md5").select("doc_id", "class_id")


def run_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the class of its near copies."""
    return near_copy_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))
