from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from llm.rows import DOCUMENTS, prose

from nordlys.llm import source_mixing as sm


def plain_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: most * sizes[s] for s in rest if target[s] > most * sizes[s]}
        if not above:
            return full | target
        full |= above


def test_targets_are_shared_until_none_is_above(spark):
    rng = random.Random(4)
    for _ in range(5):
        sizes = {f"s{i}": rng.choice([10, 1000, 50_000]) for i in range(9)}
        weights = {s: rng.choice([1, 2, 5]) for s in sizes}
        table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()],
                                      "source string, source_size bigint, weight int")
        got = {r["source"]: r["target"] for r in sm.source_targets(table, 1.5, 2).collect()}
        want = plain_targets(sizes, weights, 1.5, 2)
        assert all(abs(got[s] - want[s]) < 1e-6 * want[s] for s in want)


def test_trades_keep_words_and_expected_copies():
    rng = np.random.default_rng(1)
    results = []
    for chance in rng.random(20_000):
        a, b = sm.pair_off(30.0, 1.3, 70.0, 0.6, chance)
        assert abs(30 * a + 70 * b - (30 * 1.3 + 70 * 0.6)) < 1e-6
        assert 1 - 1e-9 <= a <= 2 + 1e-9 and -1e-9 <= b <= 1 + 1e-9
        assert min(abs(a - round(a)), abs(b - round(b))) < 1e-9
        results.append((a, b))
    assert np.allclose(np.mean(results, axis=0), (1.3, 0.6), atol=0.01)


def test_groups_that_span_batches(spark):
    rows = spark.range(5000).selectExpr("id as key", "'a' as source", "double(1 + id % 90) as size", "0.37D as copies")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = sm.whole_copies(rows).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == 5000 and {r["copies"] for r in found} == {0, 1}
    total = sum(r["size"] for r in found)
    assert abs(sum(r["size"] * r["copies"] for r in found) - 0.37 * total) <= 45


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 60), "en", None if i % 9 == 0 else f"s{i % 3 if i % 2 else 0}", 1)
            for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    mix = lambda d: sm.mix_sources(d, sm.repeating_weights(d, (5, 2, 1))).collect()
    first = mix(docs)
    taken, target = defaultdict(int), {}
    for r in first:
        source = rows[r["key"]["id"]][3]
        taken[source] += r["size"] * r["copies"]
        target[source] = r["target"]
        assert 0 <= r["copies"] <= 2 and r["size"] == len(rows[r["key"]["id"]][1].split())
    assert len(first) == 3000 and len(target) == 4
    assert all(abs(taken[s] - target[s]) <= 80 for s in target), (taken, target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in first)) < 1
    copies = lambda found: sorted((r["key"]["id"], r["copies"]) for r in found)
    assert copies(mix(docs.repartition(13))) == copies(first)


def test_weights_repeat_over_many_sources(spark):
    names = [f"host{i * 7919 % 5003}.example" for i in range(5000)] + ["é", "z", "\U0001d11e", "", None]
    rows = [(i, "a", "en", name, 1) for i, name in enumerate(names * 2)]
    got = {r["source"]: r["weight"] for r in sm.repeating_weights(
        spark.createDataFrame(rows, DOCUMENTS).repartition(11), (5, 2, 1)).collect()}
    ordered = sorted(set(names) - {None}) + [None]
    assert got == {name: (5, 2, 1)[i % 3] for i, name in enumerate(ordered)}


def test_rows_repeat_as_often_as_they_are_taken(odd_docs, make_docs):
    weights = sm.repeating_weights(odd_docs, (5, 2, 1))
    assert [tuple(r) for r in weights.orderBy("weight").collect()] == [(None, 1), ("b", 2), ("a", 5)]
    copies = sm.mix_sources(odd_docs, weights)
    assert copies.count() == odd_docs.count()
    mixed = sm.apply_mix(odd_docs, weights)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r["copies"] for r in copies.collect())
    none = make_docs([])
    assert sm.apply_mix(none, sm.repeating_weights(none, (1,))).collect() == []
