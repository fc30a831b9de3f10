"""Vector links and whitening against plain numpy, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from crosswalk.llm import neighbours, vector_links, whitening

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors():
    """Three crowds, copies, scaled copies and lone vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 12))
    crowds = [centre + rng.normal(scale=0.12, size=(60, 12)) for centre in centres]
    rows = np.concatenate([*crowds, rng.normal(size=(80, 12)), crowds[0][:20], crowds[1][:10] * 3])
    return rng.permutation(rows)


def plain_links(x: np.ndarray, min_cosine: float) -> list[tuple]:
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(x))
    for _ in range(len(x)):
        lowest = np.minimum(lowest, np.where(linked, lowest[None, :], len(x)).min(axis=1))
    return [(i, int(n), int(low), i == low) for i, (n, low) in enumerate(zip(linked.sum(axis=1), lowest))]


@pytest.mark.parametrize("cell,group,tile", [(8192, 2048, 1024), (20, 16, 7)])
def test_links_equal_a_comparison_of_all_pairs(spark, vectors, monkeypatch, cell, group, tile):
    for name, value in (("CELL", cell), ("GROUP", group), ("_TILE", tile)):
        monkeypatch.setattr(vector_links, name, value)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = sorted(map(tuple, vector_links.linked_vectors(df).collect()))
    assert got == plain_links(vectors, 0.95)


def test_vectors_without_a_direction_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [NAN, 1.0]),
            (8, [float("inf"), 1.0]), (None, [1.0, 0.0]), (9, [1e-200, 0.0]), (9, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("*", "1 as node", "2 as copies")
    got = sorted(map(tuple, vector_links.linked_vectors(df).collect()), key=str)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, None)]
    assert got == sorted([(1, 2, 1, True), (2, 2, 1, False), (9, 2, 1, False), (9, 2, 1, False), *alone], key=str)
    assert vector_links.linked_vectors(df.where("vec_id > 99")).count() == 0


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_whitening_equals_the_eigenvectors_of_the_covariance(spark, offset):
    rng = np.random.default_rng(8)
    x = rng.integers(-40, 40, size=(400, 9)) * np.arange(1, 10) + offset
    x[:, 4] = x[:, 2]            # a dependent column
    x[:, 5] = offset + 3         # a constant one
    df = spark.createDataFrame([(v.tolist(),) for v in x], "vector array<double>").repartition(5)
    model = whitening.fit(df, 20)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:7], vectors[:, ::-1][:, :7]
    assert model.components.shape == (9, 7) and model.identity_error < 1e-9
    np.testing.assert_allclose(model.variances, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * vectors).sum(axis=0)), 1, rtol=1e-9)
    np.testing.assert_allclose(model.explained, values / values.sum(), rtol=1e-9)
    got = np.array([r.whitened for r in whitening.whiten(df, model).collect()])
    np.testing.assert_allclose(got.T @ got / len(x), np.eye(7), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "vector array<double>")
    model = whitening.fit(df)
    assert len(model.variances) == 0
    assert [r.whitened for r in whitening.whiten(df, model).collect()] == [[]] * len(rows)


@pytest.mark.parametrize("rows,partitions", [(900, 64), (4, 8), (1, 8), (0, 8)])
def test_nearest_vectors_whatever_the_partitions(spark, rows, partitions):
    x = np.random.default_rng(rows).normal(size=(rows, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {}
    for q in range(0, rows, 20):
        near = unit @ unit[q]
        near[q] = -2
        want |= {(q, n + 1): i for n, i in enumerate(np.argsort(-near)[:min(5, rows - 1)])}
    assert set(got) == set(want)
    assert sum(got[k] == i for k, i in want.items()) >= 0.95 * len(want)
