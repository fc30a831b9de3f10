"""Similarity digests of texts from their improbable features.

Every window of 64 bytes has an entropy level; levels that are rare in the
corpus mark improbable content.  The window that is rarest among its
neighbours often enough becomes a feature, and features enter a chain of Bloom
filters.  Two digests are alike as far as their filters share more bits than
chance gives.

NULL counts as an empty text, whose digest is empty; empty digests are alike
(1.0) to each other only.  A text below 64 bytes is one feature.  Equal texts
have equal digests.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.words import mix, text_slices, word_hashes

WINDOW = 64
NEIGHBOURS = 64
POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
LEVELS = 256
_SLICE = 1 << 18
_counts = np.arange(WINDOW + 1)
_gain = np.diff(np.round(_counts * np.log2(np.maximum(_counts, 1)) * 65536)).astype(np.int64)


def _padded(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a window of 0xFF, which UTF-8 never holds, before each and at the end."""
    out = np.full(len(raw) + WINDOW * len(offsets), 0xFF, np.uint8)
    starts = offsets + WINDOW * np.arange(1, len(offsets) + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out[np.arange(len(raw)) + WINDOW * (text + 1)] = raw
    return out, starts[:-1]


def entropy_levels(raw: np.ndarray) -> np.ndarray:
    """Level of the window that starts at each byte, in whole numbers, so that no order of sums matters."""
    n = len(raw)
    behind, ahead = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(1, WINDOW):
        same = (raw[lag:] == raw[:-lag]).view(np.uint8)
        behind[lag:] += same
        ahead[:-lag] += same
    change = _gain[behind]
    change[WINDOW:] -= _gain[ahead[:-WINDOW]]
    return (np.cumsum(change)[WINDOW - 1:] >> 17).astype(np.int64)


def _texts_levels(column: pa.Array):
    for first, end, offsets, raw in text_slices(column, _SLICE):
        padded, starts = _padded(offsets, raw)
        windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
        yield first, end, padded, starts, np.diff(offsets), windows, entropy_levels(padded)


def level_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many windows of the whole corpus have each entropy level."""
    def count(batches):
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for *_, starts, _, windows, levels in _texts_levels(batch.column(0)):
                at = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                total += np.bincount(levels[at], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": total})
    rows = df.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect()
    out = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        out[level] = n
    return out


def filters_of(column: pa.Array, rarity: np.ndarray) -> list[np.ndarray]:
    """Each text's chain of Bloom filters, as rows of bits."""
    out: list[np.ndarray] = []
    for first, end, padded, starts, sizes, windows, levels in _texts_levels(column):
        n = len(levels)
        key = np.full(n + NEIGHBOURS, np.iinfo(np.int64).max)
        at = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        key[at] = rarity[levels[at]] << 40 | at
        low, span = key, 1
        while span < NEIGHBOURS:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        wins = np.bincount(low[at] & ((1 << 40) - 1), minlength=n)
        chosen = wins >= POPULAR
        long = np.flatnonzero(windows > 0)
        if len(at):
            rarest = np.minimum.reduceat(key[at], (np.cumsum(windows) - windows)[long])
            chosen[rarest & ((1 << 40) - 1)] = True
        features = np.flatnonzero(chosen)
        short = (windows == 0) & (sizes > 0)
        spans = np.concatenate([np.stack([features, features + WINDOW], 1),
                                np.stack([starts[short], starts[short] + sizes[short]], 1)])
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        hashes = word_hashes(padded, spans[:, 0], spans[:, 1])
        bits = np.stack([mix(hashes + np.uint64(i)) % np.uint64(FILTER_BITS) for i in range(HASHES)], 1).astype(np.int64)
        cuts = np.searchsorted(spans[:, 0], np.append(starts, len(padded)))
        for i, j in zip(cuts[:-1], cuts[1:]):
            chain = np.zeros((-(-(j - i) // FILTER_FEATURES), FILTER_BITS), np.uint8)
            chain[np.arange(j - i)[:, None] // FILTER_FEATURES, bits[i:j]] = 1
            out.append(chain)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter chain the best overlap beyond chance, averaged."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    common = a.astype(np.float32) @ b.astype(np.float32).T
    in_a, in_b = a.sum(1, dtype=np.float32)[:, None], b.sum(1, dtype=np.float32)[None, :]
    chance = in_a * in_b / FILTER_BITS
    score = (common - chance) / np.maximum(np.minimum(in_a, in_b) - chance, 1)
    return float(np.clip(score.max(1), 0, 1).mean())


def _text_of(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain).tobytes()).decode()


def with_following(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Deal rows into ranges of descending ``key``, each closed by a copy of the row that follows it.

    Adds ``range_no`` and ``is_copy``.  Only the ranges' borders, ``parts``
    numbers, reach the driver.
    """
    borders = sorted(set(df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts)))
    above = F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<double>"), lambda b: b > F.col(key))) \
        if borders else F.lit(0)
    dealt = df.withColumn("range_no", above)
    heads = sorted(dealt.groupBy("range_no").agg(F.max(key)).collect())
    if not heads:
        return dealt.withColumn("is_copy", F.lit(False))
    before = F.create_map(*[F.lit(x) for i, (_, head) in enumerate(heads) for x in (head, heads[i - 1][0])])
    own = F.struct(F.col("range_no"), F.lit(False).alias("is_copy"))
    copy = F.struct(F.try_element_at(before, F.col(key)).alias("range_no"), F.lit(True).alias("is_copy"))
    return (dealt.withColumn("__to", F.filter(F.array(own, copy), lambda x: x["range_no"].isNotNull()))
            .select(*df.columns, F.inline("__to"))
            .repartition(parts, "range_no").sortWithinPartitions("range_no", "is_copy", F.desc(key)))


def run_text_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document and of its text with the second half taken from the next document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = np.argsort(np.argsort(level_counts(docs), kind="stable"), kind="stable").astype(np.int64)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def digest(batches):
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_pylist(),
                                filters_of(part.column(1), rarity)))
                rows = rows if last is None else [last, *rows]
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[2] == b[2]]
                edited = [a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2] for a, b in pairs]
                chains = filters_of(pa.array(edited, pa.string()), rarity)
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": a[0], "n_chars": len(a[1]), "edited_sha256": hashlib.sha256(e.encode()).hexdigest(),
                     "fingerprint": _text_of(a[3]), "edited_fingerprint": _text_of(c),
                     "near_edited": likeness(a[3], c), "near_next": likeness(a[3], b[3])}
                    for (a, b), e, c in zip(pairs, edited, chains)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_following(docs, "doc_id", parts).select("doc_id", "text", "range_no").mapInArrow(
        digest, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")
