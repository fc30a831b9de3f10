"""Byte-level BPE: whole texts to token ids and back, from a rank file.

Each match of the split pattern is encoded separately.  Texts are cut into
these pieces many at a time, and each different piece is looked up or merged
once.  Its bytes are the leaves of a segment tree that holds, for every live part, the rank of the pair
it forms with the next part; the root is the leftmost pair of the lowest rank.
A merge updates only the leaves of the merged part and its live neighbours, so
a piece of n bytes takes O(n log n) steps however long it is.  Short pieces are
merged many at a time, each in its own row of one array of trees.

NULL texts encode as empty ones; an empty text has no ids.  NULL ids decode to
no bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.words import text_slices

# White space as Unicode's White_Space property has it; str.isspace() adds four controls.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MEMORY_PIECES = 400_000
NO_PAIR = 1 << 62
LETTER, NUMBER, SPACE, OTHER = range(4)


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or another character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # without surrogates, which no text holds
        every = "".join(map(chr, range(low, high)))
        for kind, chars in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, f"[{WHITE_SPACE}]+")):
            for run in regex.finditer(chars, every):
                kinds[low + run.start():low + run.end()] = kind
    return kinds


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every match of the split pattern in texts that lie one after another.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Its matches are the runs of one kind of character, but the last space before
    a run belongs to that run, other last white space stands alone, and a quote
    that begins a match takes the ending of a contraction with it.
    """
    chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    n, at = len(chars), np.flatnonzero((raw & 0xC0) != 0x80)
    if n == 0:
        return at
    kind = char_kinds()[chars]
    first = np.zeros(n + 1, bool)  # of a text
    first[np.searchsorted(at, offsets)] = True
    starts = first[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(starts[1:] & ~first[1:-1] & (kind[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after] = chars[after - 1] != ord(" ")
    quote = np.flatnonzero(starts & (chars == ord("'")))
    quote = quote[~first[quote + 1]]
    short = np.isin(chars[quote + 1], [ord(c) for c in "stmd"])
    pair = quote[~short & ~first[np.minimum(quote + 2, n)]]
    pair = pair[np.isin(chars[pair + 1].astype(np.int64) << 32 | chars[pair + 2], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    for taken, size in ((quote[short], 1), (pair, 2)):
        starts[taken + 1] = False
        end = taken + 1 + size
        starts[end[end < n]] = True
    return at[starts]


class Codec:
    """Ranks of a vocabulary, with the pieces met lately and their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (NO_PAIR, NO_PAIR)], np.int64).T.copy()
        self.forget()

    def forget(self) -> None:
        self.seen, self.seen_ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie one after another, and how many each text has."""
        starts = piece_starts(raw, offsets)
        ends = np.append(starts, len(raw)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(raw)]).dictionary_encode()
        if len(self.seen) > MEMORY_PIECES:
            self.forget()
        place = pc.index_in(pieces.dictionary, self.seen)
        new = pieces.dictionary.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.seen) + np.arange(len(new))
        self.seen = pa.concat_arrays([self.seen, new])
        self.seen_ids = pa.concat_arrays([self.seen_ids, self.merge(new)])
        ids = self.seen_ids.take(pa.array(place[pieces.indices.to_numpy()]))
        ids_before = ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return ids.flatten().to_numpy(), np.diff(ids_before)

    def merge(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece; those that are no token themselves are merged, many of about one length at a time."""
        whole = pc.index_in(pieces, self.tokens)
        size = pc.binary_length(pieces).to_numpy()
        width = np.where(whole.is_valid(), 0, 1 << np.frexp(size - 1)[1].astype(np.int64))
        order, merged = [np.zeros(0, np.int64)], [pa.array([], pa.list_(pa.int32()))]
        for w in np.unique(width):
            order.append(np.flatnonzero(width == w))
            some = pieces.take(pa.array(order[-1]))
            if w == 0:
                merged.append(pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32), whole.take(pa.array(order[-1]))))
            elif w <= 64:
                merged.append(self.merge_together(some.to_pylist(), int(w)))
            else:  # a long piece takes many steps, which pay off for many pieces at once only
                merged.append(pa.array(map(self.merge_alone, some.to_pylist()), pa.list_(pa.int32())))
        return pa.concat_arrays(merged).take(pa.array(np.argsort(np.concatenate(order))))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two tokens form, NO_PAIR where they form none."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], NO_PAIR)

    def merge_together(self, pieces: list[bytes], width: int) -> pa.ListArray:
        """Merge pieces of at most ``width`` bytes, one segment tree a row, all by one merge a step."""
        m = len(pieces)
        size = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(m, width)
        part = self.byte_ids[raw]  # id of the part that starts here
        place = np.arange(width)
        after = np.tile(np.arange(1, width + 3), (m, 1))
        before = np.tile(np.arange(-1, width + 1), (m, 1))
        tree = np.full((m, 2 * width), NO_PAIR)
        rank = self.pair_ranks(part[:, :-1], part[:, 1:])
        tree[:, width:-1] = np.where((rank < NO_PAIR) & (place[1:] < size[:, None]), rank << 8 | place[:-1], NO_PAIR)
        for k in range(width - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            low = tree[row, 1]
            i = low & 0xFF
            gone = after[row, i]
            end = after[row, gone]
            part[row, i] = low >> 8
            after[row, i] = end
            before[row, end] = i
            tree[row, width + gone] = NO_PAIR
            first = before[row, i]
            first = np.where(first < 0, gone, first)  # no part before: update the leaf just emptied once more
            for start, follower, there in ((i, end, end < size[row]), (first, i, first < i)):
                rank = self.pair_ranks(part[row, start], part[row, np.minimum(follower, width - 1)])
                tree[row, width + start] = np.where(there & (rank < NO_PAIR), rank << 8 | start, NO_PAIR)
            k = width + np.stack([gone, i, first])
            while k[0, 0] > 1:
                k >>= 1
                tree[row, k] = np.minimum(tree[row, 2 * k], tree[row, 2 * k + 1])
            row = row[tree[row, 1] < NO_PAIR]
        live = np.zeros((m, width), bool)
        at, rows = np.zeros(m, np.int64), np.arange(m)
        while len(rows):
            live[rows, at] = True
            at = after[rows, at]
            rows, at = rows[at < size[rows]], at[at < size[rows]]
        ends = np.append(0, np.cumsum(live.sum(1))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, part[live].astype(np.int32))

    def merge_alone(self, piece: bytes) -> tuple[int, ...]:
        ranks = self.ranks
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * width)
        for i in range(n - 1):
            rank = ranks.get(piece[i:i + 2])
            if rank is not None:
                tree[width + i] = rank << 32 | i
        for k in range(width - 1, 0, -1):
            left, right = tree[2 * k], tree[2 * k + 1]
            tree[k] = left if left < right else right
        after = list(range(1, n + 2))  # where the part that starts here ends
        before = list(range(-1, n))
        while tree[1] != NO_PAIR:
            i = tree[1] & 0xFFFFFFFF
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            changed = [(gone, NO_PAIR)]
            for start in (i, before[i]):
                if start >= 0:
                    middle = after[start]
                    rank = ranks.get(piece[start:after[middle]]) if middle < n else None
                    changed.append((start, NO_PAIR if rank is None else rank << 32 | start))
            for leaf, value in changed:
                k = width + leaf
                tree[k] = value
                while k > 1:
                    k >>= 1
                    left, right = tree[2 * k], tree[2 * k + 1]
                    low = left if left < right else right
                    if tree[k] == low:
                        break
                    tree[k] = low
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return tuple(ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        ends = ids.offsets.to_numpy()
        taken = self.tokens.take(ids.values[ends[0]:ends[-1]])
        _, offsets, data = taken.buffers()
        places = np.frombuffer(offsets, np.int32)[taken.offset:][ends - ends[0]] if len(taken) else np.zeros(len(ends), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places.tobytes()), data])


@lru_cache(maxsize=2)
def _codec_from(rank_file: bytes) -> Codec:
    return Codec({base64.b64decode(token): int(rank)
                  for token, rank in map(bytes.split, rank_file.splitlines())})


_codecs: dict[int, Codec] = {}


def _codec_of(ranks) -> Codec:
    """One codec per broadcast and Python process, kept from task to task."""
    if ranks.value[0] not in _codecs:
        _codecs[ranks.value[0]] = _codec_from(ranks.value[1])
    return _codecs[ranks.value[0]]


def broadcast_ranks(spark: SparkSession, path: str):
    """The rank file (a vocabulary's fixed size, below a megabyte) for every executor."""
    lines = spark.read.format("binaryFile").load(path).select("content").first()[0]
    return spark.sparkContext.broadcast((hash(bytes(lines)), bytes(lines)))


def encode_texts(df: DataFrame, ranks, text: str = "text", out: str = "ids") -> DataFrame:
    """Add column ``out``: the token ids of ``text`` as array<int>."""
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = _codec_of(ranks)
        parts = [codec.encode(raw, offsets) for _, _, offsets, raw in text_slices(texts)]
        ids, counts = (np.concatenate([np.zeros(0, np.int32), *some]) for some in zip(*parts)) if parts else np.zeros((2, 0), np.int32)
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids)
    return df.withColumn(out, F.arrow_udf(ids_of, "array<int>")(F.col(text)))


def decode_ids(df: DataFrame, ranks, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add column ``out``: the bytes that the token ids stand for."""
    def bytes_of(rows: pa.Array) -> pa.Array:
        return _codec_of(ranks).decode(rows)
    return df.withColumn(out, F.arrow_udf(bytes_of, "binary")(F.col(ids)))


def run_token_digests(spark: SparkSession, base_dir: str, rank_path: str | None = None) -> DataFrame:
    """Each document's token count and digests of its ids and of what they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = broadcast_ranks(spark, path)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
