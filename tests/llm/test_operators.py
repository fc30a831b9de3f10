"""Each corpus operator against a plain version of its rule, on rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from crosswalk.llm import (byte_pairs, digests, licences, main_text, mixing, near_copies, neighbours,
                           repeats, slots, toxicity)

RNG = random.Random(5)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(n: int) -> str:
    return " ".join(RNG.choice("abcdefgh") + str(RNG.randrange(5000)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long, passage = prose(3000), prose(60)
    near = long.split()
    near[700] = "changed"
    return [None, "", "one", "one", "two words", long, long, " ".join(near), passage + " " + prose(80),
            prose(50) + "\n" + passage, "same " * 90, prose(200), "\x1c é    x\x85", prose(34)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def test_near_copies_join_one_class(docs):
    classes = dict(near_copies.near_copy_classes(docs).collect())
    assert classes == {i: {1: 0, 3: 2, 6: 5, 7: 5}.get(i, i) for i in range(14)}


def test_near_copies_found_in_a_crowd_just_below_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LEADERS", 1)
    base, texts = [f"w{i}" for i in range(800)], []
    for i in range(200):  # any two texts differ in 20 words or so
        words = list(base)
        for at in random.Random(i).sample(range(0, 800, 8), 12):
            words[at] = f"c{i}x{at}"
        texts.append(words)
    texts.append(list(texts[123]))
    for at in range(4, 800, 60):
        texts[-1][at] = f"d{at}"
    bags = [set(zip(*(t[k:] for k in range(5)))) for t in texts]
    parent = list(range(201))
    for i in range(201):
        for j in range(i):
            shared = len(bags[i] & bags[j])
            if shared >= 0.8 * (len(bags[i]) + len(bags[j]) - shared):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert parent[200] == parent[123] and len(set(parent)) > 100
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert dict(near_copies.near_copy_classes(df).collect()) == dict(enumerate(parent))


def test_overlap_cuts_a_text_of_many_pairs_once(monkeypatch):
    texts = [prose(90) for _ in range(4)] + ["", "one", "x " * 20]
    texts += [texts[0] + " " + texts[1], "x " * 30]
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) or Counter(t.split()) for t in texts]
    pairs, cut = [(i, j) for i in range(9) for j in range(9)], []
    plain = near_copies.shingles
    monkeypatch.setattr(near_copies, "shingles", lambda raw, offsets: cut.append(len(offsets) - 1) or plain(raw, offsets))
    got = near_copies.bag_overlap(*(pa.array([texts[p[side]] for p in pairs]) for side in (0, 1))).to_pylist()
    assert got == [(bags[i] & bags[j]).total() / max((bags[i] | bags[j]).total(), 1) for i, j in pairs]
    assert sum(cut) == len(texts)


def test_documents_without_an_id_stay(spark):
    df = spark.createDataFrame([(1, "one"), (2, "one"), (None, "one"), (None, "two")], "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_copy(spark, df, "").collect()]
    assert sorted(kept, key=str) == [(1, "one"), (None, "one"), (None, "two")]


def test_long_texts_are_signed_one_by_one(monkeypatch):
    class Batches:
        def mapInArrow(self, rows, schema):
            return rows([pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["word " * 240_000] * 3})])
    signed, plain = [], near_copies.signatures
    monkeypatch.setattr(near_copies, "signatures", lambda *bags: signed.append(bags[-1]) or plain(*bags))
    assert sum(batch.num_rows for batch in near_copies.sign(Batches())) == 3
    assert signed == [1, 1, 1]


def test_signatures_estimate_weighted_overlap():
    gram = np.arange(1, 401, dtype=np.uint64)
    count = np.array([1 + i % 4 for i in range(400)])
    less = np.maximum(count - 1, 1)
    both = near_copies.signatures(np.repeat([0, 1], 400), np.tile(gram, 2), np.append(count, less), 2)
    assert abs((both[0] == both[1]).mean() - less.sum() / count.sum()) < 0.15


@pytest.mark.parametrize("crowd", [0, 2000])
def test_repeated_windows_match_counts(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    stock, shared = prose(20), prose(40)
    texts = texts + [f"{prose(30)} {stock} {prose(30)}" for _ in range(40)] + [f"{prose(9)} {shared} {stock} {prose(9)}" for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[5])], "doc_id long, text string")
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    rows = repeats.drop_repeats(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        w = words[5 if row.doc_id is None else row.doc_id]
        gone = {j for i in range(len(w) - 34) if row.doc_id is not None and seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_words_are_kept_once_when_their_counts_are_filtered(docs):
    left = repeats.drop_repeats(docs).where("n_removed < n_words")
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert sum("ArrowEvalPython" in line for line in plan.splitlines()) == 1
    assert left.count() == 9


def test_token_ids_match_and_round_trip(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    shared = byte_pairs.broadcast_ranks(spark, path)
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, shared), shared).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_texts_are_cut_into_pieces_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        codec = byte_pairs.Codec({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    draw = random.Random(3)
    parts = ["'", "'s", "'re", "ll", "v", "e", " ", "\n", "\t", "\u3000", "7", "\u2167", "\xe9", "!", "\x1c", "\u5b57", "\u0301", "\U0001f600"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]  # made up for the test
    texts += ["", "'", "a" * 300]
    for _ in range(2):  # the second time every piece is known
        offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
        ids, counts = codec.encode(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
        assert [row.tolist() for row in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode_ordinary(t) for t in texts]


def test_toxicity_features_are_made_from_half_a_megabyte_at_once():
    slices = [(first, end) for first, end, _, _ in toxicity.text_features(pa.array(["word " * 60_000] * 3))]
    assert slices == [(0, 1), (1, 2), (2, 3)]


def test_toxicity_learns_a_word(spark):
    rows = [(prose(40) + (" Vile! " if i % 3 == 0 else " ") + prose(40), float(i % 3 == 0)) for i in range(900)]
    model = toxicity.train(spark.createDataFrame(rows[:600], "text string, label double"))
    scored = toxicity.score(spark.createDataFrame(rows[600:] + [(None, 0.0)], "text string, label double"), model).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == (r.label == 1) for r in scored]) > 0.95


def test_digests_tell_edits_from_other_texts():
    a, b = prose(900), prose(900)
    rarity = np.arange(digests.LEVELS)
    one, same, half, other, empty, short = digests.filters_of(pa.array([a, a, a[:2500] + b[:2000], b, None, "hi"]), rarity)
    assert (one == same).all() and digests.likeness(one, half) > digests.likeness(one, other) + 0.2
    assert digests.likeness(empty, empty) == 1 and digests.likeness(empty, one) == 0 and short.any()


def test_entropy_levels_match_plain_counts():
    raw = np.frombuffer(prose(60).encode(), np.uint8)
    levels = digests.entropy_levels(raw)
    for i in range(1, len(levels), 37):
        p = np.array(list(Counter(raw[i:i + 64].tolist()).values()))
        assert abs(levels[i] - (p * np.log2(p)).sum() * 65536 / 2**17) < 2


def test_following_row_crosses_ranges(spark):
    df = spark.range(100).withColumnRenamed("id", "doc_id")
    ranges: dict[int, dict[bool, list[int]]] = {}
    for row in digests.with_following(df, "doc_id", 7).collect():
        ranges.setdefault(row.range_no, {True: [], False: []})[row.is_copy].append(row.doc_id)
    assert sorted(i for r in ranges.values() for i in r[False]) == list(range(100))
    assert all(r[True] == [(min(r[False]) - 1) % 100] for r in ranges.values())


def test_mix_comes_near_targets(spark):
    rows = [(i, prose(RNG.randrange(5, 60)), ["big", "big", "big", "b", None][i % 5]) for i in range(1500)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = out.groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.first("target").alias("target"),
                                     F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in sums) == pytest.approx(sum(r["size"] for r in sums))
    assert all(abs(r.taken - r.target) < 0.02 * r.target for r in sums)


def test_slots_move_only_to_the_new_shard():
    old = slots.first_map(8)
    new = slots.grow(old, 8)
    assert {b for a, b in zip(old, new) if a != b} == {8} and max(Counter(new).values()) - min(Counter(new).values()) <= 1
    sizes = {s: 1 + s % 97 for s in range(slots.SLOTS)}
    load = Counter()
    for slot, shard in enumerate(slots.rebalance(old, sizes, 0.001)):
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= 97


def test_licence_sentences_in_order(spark):
    rows = [(1, "x.\nLicensed under the Apache License, Version 2.0.\ny"), (2, None), (3, ""),
            (4, "This program is free software"), (5, "Released under the MIT License. Released under the MIT License.")]
    out = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "licence", "n_notices")
    assert sorted(map(tuple, out.collect())) == [(1, "Apache-2.0", 1), (5, "MIT", 2)]


def test_licence_found_whatever_stands_around_its_lines(spark):
    # texts made up for this test
    notice = "Licensed under the Apache License, Version 2.0"
    rows = [(1, f"| oranon |\n{notice}."), (2, f"keit keit keit\n{notice}\nkeit"), (3, f"thonhare.***\r\n{notice}"),
            (4, "A tool\nLicensed under the Apache\nLicense, Version 2.0\nmore"), (5, f"not {notice}"), (6, f"{notice} or so")]
    out = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "licence", "n_notices")
    assert sorted(map(tuple, out.collect())) == [(i, "Apache-2.0", 1) for i in (1, 2, 3, 4)]


def test_common_licence_texts_and_headers(spark):
    mit = """MIT License\n\nCopyright (c) 2020 A. Writer\n
Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n
The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."""
    apache = """# Copyright 2020 A. Writer\n#\n# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0"""
    gnu = """/* This {0} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {1}General Public
 * License as published by the Free Software Foundation; either\n * version {2} of the License, or (at your option) any later version. */"""
    mpl = """// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    texts = {"MIT": mit, "Apache-2.0": apache, "GPL-2.0-or-later": gnu.format("program", "", "2"), "MPL-2.0": mpl,
             "LGPL-2.1-or-later": gnu.format("library", "Lesser ", "2.1"), "CC-BY-4.0": "This work is licensed under CC BY 4.0.",
             "GPL-3.0-or-later": gnu.format("program", "", "3").replace("software;", "software:").replace("Foundation;", "Foundation,"),
             "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
             "AGPL-3.0-or-later": "x = 1  \n# SPDX-License-Identifier: AGPL-3.0-or-later\n", "GPL-2.0-only": "Released under the GPL v2",
             "LGPL-3.0-or-later": "Licensed under the LGPL v3+"}
    out = licences.scan_licences(spark.createDataFrame(list(texts.items()), "name string, text string")).select("name", "licence", "n_notices")
    assert sorted(map(tuple, out.collect())) == sorted((name, name, 1) for name in texts)


def test_main_text_leaves_page_furniture_out():
    page = ("<html><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy, now, this</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld,"
            " text<p>Second<br>line</article><div id='comments'><p>Nice, really, nice post</div><footer>&copy; me</footer>")
    assert main_text.main_text(page) == "A & B First bold, text Second line"
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_main_text_leaves_inline_adverts_out():
    page = ("<article><p>Some <span class='advert'>Buy <span>this</span> <b>now</b></span>text, <em class=promo>cheap</em>whole."
            "<p><span class=ad>Never closed<p>Next <span class='additional'>one</span>.</article>")
    assert main_text.main_text(page) == "Some text, whole. Next one."


def test_main_text_of_a_deeply_nested_page():
    page = "<div>" * 60_000 + "<p>Deep, deep down.</p>" * 3
    assert main_text.main_text(page) == " ".join(["Deep, deep down."] * 3)


def test_added_columns_do_not_clash_with_given_ones(spark, docs):
    names = ["size", "source_size", "target", "shards", "kept", "n_words", "n_removed"]
    more = docs.withColumns({name: F.lit("given") for name in names})
    assert mixing.mix_sources(more).where("size > 0 and size(shards) > 0").count() > 0
    mixed = mixing.mixed_documents(more)
    assert mixed.columns == more.columns and mixed.where("target = 'given' and size = 'given'").count() == mixed.count() > 0
    plain, cut = (repeats.drop_repeats(df).select("doc_id", "n_removed") for df in (docs, more))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, cut.collect()))
    kept = corpus_pipeline.cut_repeats(spark, more.withColumn("n_chars", F.lit(0).cast("long")), "")
    assert kept.where("kept = 'given'").count() == kept.count() > 0


def test_main_text_keeps_all_sections_and_the_lead():
    long, short = "<p>" + "Many words, with commas, stand here. " * 12 + "</p>", "<p>A short section.</p>"
    links = "<div><p><a href=x>" + "Another, page, to read " * 9 + "</a></p></div>"
    for page in (f"<article><h1>Title</h1><section><div>{long * 20}</div></section><section><div>{short}</div></section></article>",
                 f"<article><h1>Title</h1><section>{long * 20}</section><section>{short}</section></article>",
                 f"<main><h1>Title</h1><section><div>{long * 20}</div></section><section><div>{short}</div></section>{links}</main>",
                 f"<div><h1>Title</h1><p>A short section.</p><div>{long * 20}</div>{links}</div>"):
        text = main_text.main_text(f"<html><body>{page}</body></html>")
        assert text.startswith("Title") and "A short section." in text and text.count("Many words") == 240 and "Another" not in text


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 16)).astype(float)
    x[10] = x[11]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 10):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 300 and len(got) == 300


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_copies.near_copy_classes(none).count() == repeats.drop_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == licences.scan_licences(none).count() == 0
