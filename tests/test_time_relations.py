"""Moving means, overlapping spans, outages and divided codes against plain
versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_root, duckdb_rows
from nordlys.operators.crosswalk import carry_shares, target_shares
from nordlys.operators.intervals import join_overlapping
from nordlys.operators.timeseries import runs_of_days, trailing_means
from nordlys.plans import panels, statistics, traffic
from nordlys.plans.reference_sql import reference_sql
from nordlys.streaming import ingest

NEW_YEAR = dt.datetime(2021, 1, 1)


def test_trailing_means_equal_a_plain_loop(spark):
    rng = random.Random(1)
    rows = {(s, NEW_YEAR + dt.timedelta(minutes=rng.choice([60, 60, 10]) * rng.randint(-60, 60))): rng.uniform(-1, 9)
            for s in "ab" for _ in range(90)}
    points = spark.createDataFrame([(s, t, v) for (s, t), v in rows.items()], "s string, time timestamp, value double")
    got = {(r["s"], r["time"]): r["mean"] for r in trailing_means(points, ["s"], 8, 6).collect()}
    expected = {}
    for s, t in rows:
        last = [v for (q, u), v in rows.items() if q == s and t - dt.timedelta(hours=8) < u <= t]
        if len(last) >= 6:
            expected[s, t] = pytest.approx(sum(last) / len(last))
    assert got == expected and any(t.year == 2021 and t.hour < 7 for _, t in got)


def test_runs_of_days(spark):
    day = lambda n: dt.date(2020, 12, 30) + dt.timedelta(days=n)
    rows = [("a", day(n)) for n in (0, 1, 2, 2, 4, 6, 7)] + [("b", day(3))]
    got = runs_of_days(spark.createDataFrame(rows, "s string, day date"), ["s"], "day", "start", "end").collect()
    assert {tuple(r) for r in got} == {("a", day(0), day(2)), ("a", day(4), day(4)), ("a", day(6), day(7)),
                                       ("b", day(3), day(3))}


def test_overlaps_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    span = lambda: (lambda a, n: (NEW_YEAR + dt.timedelta(hours=a), NEW_YEAR + dt.timedelta(hours=a + n)))(
        rng.randint(-3000, 3000), rng.choice([0, 1, 24, 720, 5000]))
    left = [(rng.choice("xyz"), i, *span()) for i in range(80)] + [(None, 80, *span())]
    right = [(rng.choice("xyz"), i, *span()) for i in range(80)] + [(None, 80, *span())]
    a = spark.createDataFrame(left, "k string, i int, s timestamp, e timestamp")
    b = spark.createDataFrame(right, "k string, j int, u timestamp, v timestamp")
    joined = join_overlapping(a, b, ["k"], ("s", "e"), ("u", "v"))
    got = sorted((r["i"], r["j"]) for r in joined.collect())
    assert got == sorted((i, j) for k, i, s, e in left for m, j, u, v in right
                         if k and k == m and max(s, u) < min(e, v))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_outages_of_made_up_hours(spark):
    """A point out at both ends, across two month ends, and one never counted."""
    at = lambda h: dt.datetime(2021, 1, 1) + dt.timedelta(hours=h)
    rows = [("p", at(h), None if h in (0, 5) else 3, 0.0 if h == 6 else None if h == 7 else 1.0)
            for h in (0, 1, 2, 5, 6, 7, 1600, 1601)] + [("p", at(1602), None, 1.0), ("q", at(3), 0, 0.0)]
    hours = spark.createDataFrame(rows, "npra_id string, time timestamp, volume bigint, coverage double")
    got = {(r["npra_id"], r["outage_start"], r["outage_end"], r["hours"])
           for r in traffic.outages_from_hours(hours).collect()}
    assert got == {("p", at(0), at(1), 1), ("p", at(3), at(7), 4), ("p", at(8), at(1600), 1592),
                   ("p", at(1602), at(1603), 1), ("q", at(3), at(4), 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outages_landing_in_runs_equal_the_whole_table(spark, tmp_path, scale):
    root, landing, out = data_root(scale), f"{tmp_path}/landing", f"{tmp_path}/out"
    os.makedirs(landing)
    table = pq.read_table(f"{root}/road_payloads.parquet")
    order = random.Random(3).sample(range(table.num_rows), table.num_rows)
    reported = []
    for i in range(3):
        pq.write_table(table.take(order[i::3]), f"{landing}/part-{i}.parquet")
        reported.append(ingest.ingest_outages(spark, landing, out).collect())
    assert reported[0] != reported[2]
    assert_same_rows(ingest.ingest_outages(spark, landing, out), duckdb_rows(root, reference_sql("traffic_outages")))


def test_no_outages_before_any_response(spark, tmp_path):
    spark.read.parquet(f"{data_root('sf0.001')}/road_payloads.parquet").limit(0).write.parquet(f"{tmp_path}/landing")
    assert ingest.ingest_outages(spark, f"{tmp_path}/landing", f"{tmp_path}/out").collect() == []


def test_episodes_meet_outages_of_their_municipality(spark):
    at = lambda d, h: dt.datetime(2021, 3, d, h)
    stations = spark.createDataFrame([(1, "0301"), (2, None)], "id bigint, municipality string")
    episodes = spark.createDataFrame([(i, dt.date(2021, 3, 2), dt.date(2021, 3, 3)) for i in (1, 2)],
                                     "id bigint, episode_start date, episode_end date")
    points = spark.createDataFrame([("a", 301), ("b", 302), ("c", None)], "npra_id string, municipality int")
    # The episode lasts from 23:00 on 1 March to 23:00 on 3 March (UTC).
    spans = [("a", at(1, 20), at(1, 23)), ("a", at(1, 22), at(2, 1)), ("a", at(3, 22), at(9, 1)),
             ("b", at(2, 0), at(3, 0)), ("c", at(2, 0), at(3, 0))]
    outages = spark.createDataFrame(spans, "npra_id string, outage_start timestamp, outage_end timestamp")
    got = panels.episode_outages_from(stations, episodes, points, outages).collect()
    assert {(r["id"], r["npra_id"], r["outage_start"], r["overlap_hours"]) for r in got} == {
        (1, "a", at(1, 22), 2), (1, "a", at(3, 22), 1)}


@pytest.mark.parametrize("forward", [True, False])
def test_shares_equal_a_matrix_product(spark, forward):
    rng = random.Random(4)
    codes = [f"{i:04d}" for i in range(8)]
    dates = [dt.date(2000 + i, 1, 1) for i in range(6)]
    edges = sorted({(rng.choice(dates), rng.choice(codes), rng.choice(codes)) for _ in range(25)})
    sizes = {(c, d.year): rng.choice([0, 1, 5, 30]) for c in codes for d in dates if rng.random() < 0.8}
    changes = target_shares(
        spark.createDataFrame([(*e, e[0].year) for e in edges], "date date, key string, target string, size_year int"),
        spark.createDataFrame([(*k, v) for k, v in sizes.items()], "code string, year int, size bigint"))
    start = dates[1]
    units = spark.createDataFrame([(c, c, start) for c in codes], "code string, cur string, at date")
    got = {(r["code"], r["cur"]): r["share"] for r in carry_shares(units, changes, ["code"], forward).collect()}

    product = np.eye(8)
    due = [d for d in dates if d > start] if forward else [d for d in reversed(dates) if d < start]
    for date in due:
        step, targets = np.eye(8), defaultdict(list)
        for d, key, target in edges:
            if d == date:
                targets[key].append(target)
        for key, successors in targets.items():
            weights = [sizes.get((t, date.year), 0) for t in successors]
            step[codes.index(key)] = 0
            for t, w in zip(successors, weights):
                step[codes.index(key), codes.index(t)] = w / sum(weights) if sum(weights) else 1 / len(weights)
        product = product @ step
    for i, a in enumerate(codes):
        assert sum(got.get((a, b), 0) for b in codes) == pytest.approx(1)
        assert [got.get((a, b), 0) for b in codes] == pytest.approx(list(product[i]))


def test_apportioned_population_keeps_its_totals(spark):
    root = data_root("sf0.01")
    cells = statistics.population_cells_from(spark.read.parquet(f"{root}/region_cells.parquet"))
    totals = lambda df, value: {(r[0], r[1]): pytest.approx(r[2] or 0) for r in df.groupBy("year", "age").agg(
        {value: "sum"}).collect()}
    assert totals(statistics.population_apportioned(spark, root), "population") == totals(cells, "value")


def test_region_levels_add_up_to_the_country(spark):
    stations = spark.createDataFrame([("a", 301), ("b", 301), ("c", 1103), ("d", None)], "npra_id string, municipality int")
    hours = spark.createDataFrame(
        [(p, f"2024-0{m}-01T00:00:00+01:00", v) for m in (1, 2) for p, v in
         [("a", 1), ("a", None), ("b", 4), ("c", None), ("d", 8), ("e", 16)]],
        "npra_id string, from_text string, volume bigint")
    rows = traffic.region_totals_from(stations, hours).where("month = '2024-01-01'").collect()
    found = {(r["level"], r["county"], r["municipality"], r["npra_id"]): tuple(r[5:]) for r in rows}
    assert found["country", None, None, None] == (29, 6, 5)
    assert found["county", None, None, None] == found["municipality", None, None, None] == (24, 2, 2)
    assert found["municipality", "11", "1103", None] == (None, 1, 1)
    for level, n in (("point", 5), ("municipality", 3), ("county", 3), ("country", 1)):
        of_level = [v for k, v in found.items() if k[0] == level]
        assert len(of_level) == n
        assert [sum(x or 0 for x in column) for column in zip(*of_level)] == [29, 6, 5]
