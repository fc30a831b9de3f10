"""Graph operators against brute-force walks and union-find (rows made up for the tests)."""

from __future__ import annotations

import random

from crosswalk.operators.graph import connected_components, walk_to_end
from crosswalk.plans.graphs import issnl_chain_roots, merge_chain_targets


def union_find(edges, nodes):
    parent = {n: n for n in nodes}
    for u, v in edges:
        parent.setdefault(u, u)
        parent.setdefault(v, v)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_random(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long path
    edges += [("hub", f"n{i:03d}") for i in range(0, 120, 7)]    # a hub
    got = connected_components(spark.createDataFrame(edges, "u string, v string"),
                               spark.createDataFrame([(n,) for n in nodes], "node string"))
    want = union_find(edges, nodes)
    assert {r["node"]: r["component"] for r in got.collect()} == want


def brute_walk(links, start):
    seen, cur, steps = [start], links[start], 1
    while cur in links:
        if cur in seen:
            return None, None
        seen.append(cur)
        cur, steps = links[cur], steps + 1
    return cur, steps


def test_walk_to_end_with_cycles(spark):
    links = {"a": "b", "b": "c", "c": "d", "x": "y", "y": "x", "t": "x", "p": "q"}
    got = walk_to_end(spark.createDataFrame(list(links.items()), "node string, nxt string"))
    result = {r["node"]: (r["end"], r["steps"]) for r in got.collect()}
    assert result == {k: brute_walk(links, k) for k in links}


def test_merge_chain_statuses(spark):
    recs = [(1, "A", "[]", None), (2, "B", "[]", 1), (3, "C", "[]", 2), (4, "D", "[]", 99),
            (5, "E", "[]", 6), (6, "F", "[]", 5), (7, "G", "[]", 5)]
    df = spark.createDataFrame(recs, "journal_id long, issn string, issns string, merge_into_id long")
    got = {r["journal_id"]: (r["final_id"], r["hops"], r["status"])
           for r in merge_chain_targets(df).collect()}
    assert got == {2: (1, 1, "resolved"), 3: (1, 2, "resolved"), 4: (None, 1, "dangling"),
                   5: (None, None, "cycle"), 6: (None, None, "cycle"), 7: (None, None, "cycle")}


def test_issnl_chain_statuses(spark):
    m = [("A", "B"), ("B", "C"), ("C", "C"),          # root after 2 steps
         ("D", "E"), ("E", "F"),                      # F is not a key: open
         ("G", "H"), ("H", None),                     # H maps to NULL
         ("I", "J"), ("J", "K"), ("K", "J"),          # tail into a 2-cycle
         ("L", "L")]
    df = spark.createDataFrame(m, "issn string, issn_l string")
    got = {r["issn"]: (r["root"], r["steps"], r["status"]) for r in issnl_chain_roots(df).collect()}
    assert got == {"A": ("C", 2, "root"), "D": (None, 2, "open"), "G": (None, 1, "null"),
                   "I": (None, 3, "cycle"), "J": (None, 2, "cycle"), "K": (None, 2, "cycle")}


def test_sequence_operators_split_a_hot_group(spark):
    from crosswalk.operators.sequences import count_changes, later_minimum
    from pyspark.sql import functions as F
    rng = random.Random(3)
    rows = []
    for g, n in (("hot", 400), ("a", 7), ("b", 1), ("c", 30)):
        for i in range(n):
            rows.append((g, i, rng.choice("xyz"), rng.randint(0, 1000), rng.random() < 0.3))
    df = spark.createDataFrame(rows, "g string, t long, v string, land long, flag boolean")
    got = {r["g"]: r["n_changes"] for r in count_changes(df, ["g"], ["t"], "v", 16).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seq = [r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])]
        want[g] = sum(1 for a, b in zip(seq, seq[1:]) if a != b)
    assert got == want
    later = later_minimum(df, ["g"], "t", F.col("land"), F.col("flag"), "m", 16).collect()
    for r in later:
        cands = [x[3] for x in rows if x[0] == r["g"] and x[1] > r["t"]]
        assert r["m"] == (min(cands) if cands else None)
    assert len(later) == sum(1 for r in rows if r[4])
