"""Passages that repeat anywhere in a corpus, found with FM-indexes.

Every window of ``WINDOW`` words belongs to the shard of its anchor, the
smallest hash among its ``ANCHOR``-word runs, so equal windows meet in one shard
whatever document they come from.  Neighbouring windows with one anchor travel
together as a passage; passages whose anchor occurs once cannot repeat and go
first, equal ones are counted before they are shuffled.  Only where different
passages share an anchor, or one repeats itself, are their words gathered: each
shard indexes them with an FM-index over a wavelet matrix, streams them through
backward search and marks the windows that occur more than once.  Windows of an
anchor with very many passages are dealt once more, by their smallest runs.

NULL texts have no words.  A text shorter than a window loses nothing.  Texts
with a NULL id are not compared and lose nothing.
Repeated rows are copies of each other and lose all windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.words import mix, runs_inside, text_slices, window_hashes, word_hashes, word_spans
from crosswalk.llm.tables import written

WINDOW = 35
ANCHOR = 5
MOST_WINDOWS = 31
INDEX_WORDS = 200_000
CROWD = 2_000  # passages of one anchor, beyond which its windows are dealt once more
DEAL_RUNS = 4  # smallest runs that decide where such a window goes
BORDER = 0  # stands between passages, so that no match runs from one into the next


class PassageIndex:
    """FM-index of passages: their words' Burrows-Wheeler transform in a wavelet matrix.

    Suffixes are sorted to a depth of 64 words, enough for patterns of a window.
    """

    def __init__(self, words: np.ndarray, weight: np.ndarray):
        _, symbols = np.unique(words, return_inverse=True)
        n = len(symbols)
        rank, depth = symbols.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while depth < 64:
            after = np.full(n, -1)
            after[:-depth] = rank[depth:] if depth < n else after[:-depth]
            key = rank * (n + 1) + after + 1
            order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = steps
            if steps[-1] == n - 1:
                break
            depth *= 2
        self.symbols = symbols
        self.first = np.searchsorted(np.sort(symbols), np.arange(symbols.max() + 2))
        self.weight = np.concatenate([[0], np.cumsum(weight[order])])
        last = symbols[order - 1]
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), n - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.base = np.zeros(len(self.first), np.int64)
        self.base = self._descend(np.arange(len(self.first) - 1), np.zeros(len(self.first) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[place]
            place = np.where((symbol >> bit) & 1, zeros + before, place - before)
        return place

    def occurrences(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Backward search: the weighted count of the ``size`` words at each start."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.symbols))
        for step in range(size - 1, -1, -1):
            symbol = self.symbols[starts + step]
            both = self._descend(np.tile(symbol, 2), np.concatenate([low, high])) - np.tile(self.base[symbol], 2)
            low, high = np.split(both + np.tile(self.first[symbol], 2), 2)
        return self.weight[high] - self.weight[low]


def passages(df: DataFrame) -> DataFrame:
    """Cut (doc_id, text) into runs of windows: (doc_id, at, n, anchor, content, echoes).

    ``echoes`` is true where a passage may hold one window twice.
    """
    def rows(batches):
        for batch in batches:
            for first, end, offsets, raw in text_slices(batch.column(1)):
                starts, ends, first_word = word_spans(raw, offsets)
                words = word_hashes(raw, starts, ends)
                at, text = runs_inside(first_word, WINDOW)
                if not len(at):
                    continue
                low = grams = window_hashes(words, ANCHOR)
                again = np.zeros(len(grams) + 1, np.int64)  # runs met again within the windows of a passage
                for lag in range(1, MOST_WINDOWS):
                    again[1:-lag] |= grams[lag:] == grams[:-lag]
                again = np.cumsum(again)
                span = 1
                while span < 16:
                    low = np.minimum(low[:-span], low[span:])
                    span *= 2
                anchor = np.minimum(low[at], low[at + WINDOW - ANCHOR + 1 - 16])
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                run = np.flatnonzero(new)
                new |= (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % MOST_WINDOWS == 0
                run = np.flatnonzero(new)
                n = np.diff(np.append(run, len(at)))
                whole = window_hashes(words, WINDOW)
                content = mix(whole[at[run]] + mix(whole[at[run] + n - 1] + n.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[run] + first)), pa.array(at[run] - first_word[text[run]]), pa.array(n),
                    pa.array(anchor[run].view(np.int64)), pa.array(content.view(np.int64)),
                    pa.array(again[at[run] + n + WINDOW - ANCHOR] > again[at[run]])],
                    ["doc_id", "at", "n", "anchor", "content", "echoes"])
    return df.mapInArrow(rows, "doc_id long, at long, n long, anchor long, content long, echoes boolean")


def _deals(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of windows with the same smallest runs starts in a passage, and a hash of those runs."""
    runs = np.lib.stride_tricks.sliding_window_view(window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    lowest = np.sort(runs, axis=1)[:, :DEAL_RUNS]
    deal = window_hashes(lowest.ravel(), DEAL_RUNS)[::DEAL_RUNS].view(np.int64)
    starts = np.flatnonzero(np.append(True, deal[1:] != deal[:-1]))
    return starts, deal[starts]


def _cut_words(batches):
    """The words of the passages wanted from each text; those of crowded anchors in pieces, ``shift`` windows into the passage."""
    for batch in batches:
        for first, end, offsets, raw in text_slices(batch.column(0)):
            starts, ends, first_word = word_spans(raw, offsets)
            words = word_hashes(raw, starts, ends)
            rows = []
            for i, wanted in enumerate(batch.column(1).slice(first, end - first).to_pylist()):
                for w in wanted or ():
                    own = words[first_word[i] + w["at"]:][:w["n"] + WINDOW - 1]
                    shifts, deals = _deals(own) if w["crowded"] else ([0], [0])
                    for shift, stop, deal in zip(shifts, [*shifts[1:], w["n"]], deals):
                        rows.append((w["anchor"], deal, w["content"], shift, w["copies"], own[shift:stop + WINDOW - 1].view(np.int64)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.list_(pa.int64()))],
                                             ["anchor", "deal", "content", "shift", "copies", "words"])


def _search_shard(batches):
    """Mark the repeated windows of passages that come in order of anchor and deal."""
    def marked(rows):
        sizes = np.array([len(r[5]) + 1 for r in rows])
        words = np.concatenate([np.append(r[5], BORDER) for r in rows])
        index = PassageIndex(words, np.repeat([r[4] for r in rows], sizes))
        windows = sizes - WINDOW
        text = np.repeat(np.arange(len(rows)), windows)
        within = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        many = index.occurrences((np.cumsum(sizes) - sizes)[text] + within, WINDOW) > 1
        marks = np.bincount(text, many * 2.0**within, len(rows)).astype(np.int64) << np.array([r[3] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
                                           pa.array(marks)], ["anchor", "content", "marks"])
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(5)), batch.column(5)):
            if size >= INDEX_WORDS and row[:2] != held[-1][:2]:
                yield marked(held)
                held, size = [], 0
            held.append((*row[:5], row[5].values.to_numpy()))
            size += len(held[-1][5])
    if held:
        yield marked(held)


def repeated_windows(df: DataFrame) -> DataFrame:
    """(doc_id, marked): the passages of each text that hold repeated windows, as (at, marks)."""
    docs = df.select("doc_id", "text")
    cut = written(passages(docs.where("doc_id is not null")))
    shared = written(cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("echoes").alias("echoes"))
                     .where("n > 1 or echoes").select("anchor"))
    found = written(cut.join(shared, "anchor"))
    kinds = written(found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "at", "n")).alias("one"),
        F.max("echoes").alias("echoes")))
    several = written(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("echoes").alias("echoes"))
                      .where("kinds > 1 or echoes").select("anchor", (F.col("kinds") > CROWD).alias("crowded")))
    wanted = kinds.join(several, "anchor").groupBy(F.col("one.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "content", "copies", "one.at", "one.n", "crowded")).alias("wanted"))
    # an outer join, like the one that later takes the marks to the texts, so that both read one shuffle of the texts
    words = docs.join(wanted, "doc_id", "left").select(F.when(F.col("wanted").isNotNull(), F.col("text")), "wanted").mapInArrow(
        _cut_words, "anchor long, deal long, content long, shift long, copies long, words array<long>")
    searched = (words.repartition("anchor", "deal").sortWithinPartitions("anchor", "deal")
                .mapInArrow(_search_shard, "anchor long, content long, marks long").where("marks != 0")
                .groupBy("anchor", "content").agg(F.bit_or("marks").alias("marks")))
    plain = (kinds.where("copies > 1").join(several, "anchor", "left_anti")
             .select("anchor", "content", F.expr("shiftleft(1L, int(one.n)) - 1").alias("marks")))
    marks = searched.unionByName(plain)
    return (found.join(marks, ["anchor", "content"]).groupBy("doc_id")
            .agg(F.collect_list(F.struct("at", "marks")).alias("marked")))


def drop_repeats(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``kept`` (the words outside repeated windows), ``n_words`` and ``n_removed``.

    Their names begin with ``prefix``, which keeps them apart from columns of ``df``; columns of the same name are replaced.
    """
    def keep(texts: pa.Array, marked: pa.Array) -> pa.Array:
        out = []
        for text, passages_of in zip(texts.to_pylist(), marked.to_pylist()):
            words = (text or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            for p in passages_of or ():
                at = p["at"] + np.flatnonzero([p["marks"] >> i & 1 for i in range(MOST_WINDOWS)])
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append({"kept": b" ".join(w for w, g in zip(words, gone) if not g).decode() if passages_of else b" ".join(words).decode(),
                        "n_words": len(words), "n_removed": int(gone.sum())})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))
    names = {field: prefix + field for field in ("kept", "n_words", "n_removed")}
    marked = repeated_windows(df).withColumnRenamed("doc_id", "__of")
    # Spark would compute a deterministic function once more, in workers of its own, for every filter on its columns
    result = F.arrow_udf(keep, "kept string, n_words long, n_removed long").asNondeterministic()("text", "__marked")
    return (df.join(marked.withColumnRenamed("marked", "__marked"), F.col("doc_id") == F.col("__of"), "left")
            .withColumn("__result", result).select(*[c for c in df.columns if c not in names.values()],
                                                   *[F.col("__result")[field].alias(name) for field, name in names.items()]))


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed",
                                     F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
