"""Sketch-based jobs against exact answers computed from the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from nordlys.functions import day_at_offset, local_date_of_iso
from nordlys.plans import air, traffic


def _rank_ok(values, got, p, tol_frac=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    tol = max(1, math.floor(tol_frac * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    hours = (traffic.hourly_rows_from(spark.read.parquet(f"{root}/road_payloads.parquet"))
             .filter(F.col("volume").isNotNull())
             .select("npra_id", F.year(local_date_of_iso("from_text")).alias("year"), "volume"))
    groups = defaultdict(list)
    for r in hours.collect():
        groups[(r.npra_id, r.year)].append(r.volume)
    got = traffic.traffic_hourly_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.npra_id, r.year)]
        assert r.n_hours == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_air_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    readings = (air.air_measurements(spark, root)
                .filter(F.col("time").isNotNull() & F.col("value").isNotNull())
                .select("component", F.year(day_at_offset("time")).alias("year"), "value"))
    groups = defaultdict(list)
    for r in readings.collect():
        groups[(r.component, r.year)].append(r.value)
    got = air.air_component_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.component, r.year)]
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p98, 0.98)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_points_within_error(spark, scale):
    root = data_root(scale)
    stations = (traffic.traffic_stations(spark, root).filter(F.col("municipality").isNotNull())
                .select("npra_id", F.lpad(F.col("municipality").cast("string"), 4, "0").alias("code")))
    hours = (traffic.hourly_rows_from(spark.read.parquet(f"{root}/road_payloads.parquet"))
             .filter(F.col("volume").isNotNull())
             .select("npra_id", F.trunc(local_date_of_iso("from_text"), "month").alias("month")))
    exact = defaultdict(set)
    for r in hours.join(stations, "npra_id").collect():
        exact[(r.code, r.month)].add(r.npra_id)
    got = traffic.distinct_points_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.code, r.month)])
        assert abs(r.points_approx - n) <= (1 if n < 20 else 0.05 * n)
