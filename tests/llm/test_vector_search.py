from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from conftest import data_root
from pyspark.sql import functions as F

from nordlys.llm import vector_search as vs

TABLE = "vec_id bigint, embedding array<float>, leaf string"


def plain_neighbours(ids, vectors, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = np.round(unit @ unit[i], 12)
        scores[i] = -np.inf
        order = np.lexsort((ids, -scores))[:min(k, len(ids) - 1)]
        found[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def by_query(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    return found


def test_recall_on_landed_vectors(spark):
    root = data_root("sf0.1")
    table = spark.read.parquet(os.path.join(root, "embeddings.parquet")).toPandas()
    want = plain_neighbours(table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float))
    got = by_query(vs.similar_vectors(spark, root).collect())
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in near}) for q, near in want.items())
    assert hits / sum(map(len, want.values())) >= 0.9
    assert all(len(got[q]) == 5 for q in want)


def test_common_vectors_and_ties(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[300:650] = vectors[300]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    got = by_query(vs.nearest_neighbours(spark.createDataFrame(rows, TABLE), F.col("vec_id") % 50 == 0,
                                         recall=1.0).collect())
    want = plain_neighbours(np.arange(900), vectors.astype(float))
    hits = sum(len(set(dict(got[q])) & set(dict(want[q]))) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.95
    assert [v for v, _ in got[400]] == [300, 301, 302, 303, 304]
    assert got[400][0][1] > 1 - 1e-12


def test_leaves_follow_the_table(spark, monkeypatch):
    for name, value in {"SAMPLE_ROWS": 600, "LEAF_ROWS": 150, "SPLIT_SAMPLE": 100}.items():
        monkeypatch.setattr(vs, name, value)
    rng, shares = np.random.default_rng(5), []
    centres = rng.normal(size=(30, 12))
    for count in (1_500, 12_000):
        vectors = (centres[rng.integers(0, 30, count)] + 0.2 * rng.normal(size=(count, 12))).astype(np.float32)
        # Equal vectors fill a leaf that cannot be split.
        vectors[:400] = vectors[0]
        table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], TABLE)
        tree, placed, rows_in = vs.planted(vs.usable_vectors(table, "vec_id", "embedding"))
        assert sorted(tree.leaf.values()) == list(range(len(tree.leaf))) and sum(rows_in.values()) == count
        assert sum(n > 150 for n in rows_in.values()) <= 1
        is_query = F.col("vec_id") % 50 == 0
        shares.append(vs.calibrated_visits(placed, placed.where(is_query), tree, 5, 0.97) / len(tree.leaf))
        got = by_query(vs.nearest_neighbours(table, is_query).collect())
        want = plain_neighbours(np.arange(count), vectors.astype(float))
        hits = sum(len(set(dict(got[q])) & set(dict(want[q]))) for q in want)
        assert hits / sum(map(len, want.values())) >= 0.9
    assert shares[1] < shares[0] / 2, shares


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "x"), (1, [2.0, 0.1], "x"), (2, None, "x"), (3, [0.0, 0.0], "x"), (4, [nan, 1.0], "x"),
            (5, [inf, 1.0], "x"), (6, [None, 1.0], "x"), (7, [0.0, 3.0], "x"), (7, [0.0, 3.0], "x"), (50, [1.0, 1.0], None),
            (100, None, "x"), (None, [1.0, 0.0], "x"), (8, [], "x")]
    got = by_query(vs.nearest_neighbours(spark.createDataFrame(rows, TABLE), F.col("vec_id") % 50 == 0).collect())
    assert {q: [v for v, _ in near] for q, near in got.items()} == {0: [1, 50, 7], 50: [1, 0, 7]}
    empty = vs.nearest_neighbours(spark.createDataFrame([], TABLE), F.col("vec_id") % 50 == 0)
    assert empty.collect() == [] and empty.columns == ["query_id", "rank", "vec_id", "score"]
