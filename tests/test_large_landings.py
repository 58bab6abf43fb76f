"""Jobs over many landed responses: a scan task of compressed responses yields
far more rows than its file size tells, so it must pass them on without sorting
or collecting them, and nothing wide may be shuffled more often than needed."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from nordlys.operators.payloads import first_landing_per_hour, traffic_edges
from nordlys.plans import air, traffic
from nordlys.sources import merge_partitions, partitions
from nordlys.streaming import ingest

PAYLOADS = "request_id bigint, npra_id string, window_from string, fetched_at timestamp, status int, body string"
STATIONS = "id bigint, firstMeasurment string, lastMeasurment string, station string, zone string, municipality string, " \
    "area string, eoi string, type string, latitude double, longitude double, timestep int, isVisible boolean"
BLOCKS = "station_id bigint, year int, fetched_at timestamp, component string, " \
    "values array<struct<fromTime: string, toTime: string, value: double, qualityControlled: boolean>>"
DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _response(request_id: int, day: int, volume: int, ranges=None) -> tuple:
    """A made-up response with one hour."""
    node = {"from": "2024-01-01T00:00:00+01:00",
            "total": {"volumeNumbers": {"volume": volume}, "coverage": {"percentage": 50.0}}, "byLengthRange": ranges}
    body = json.dumps({"data": {"trafficData": {"volume": {"byHour": {"edges": [{"node": node}]}}}}})
    return (request_id, "P", "2024-01-01T00:00:00+01:00", DAY + dt.timedelta(days=day), 200, body)


def _range(label: str, volume: int | None) -> dict:
    return {"lengthRange": {"representation": label},
            "total": {"volumeNumbers": {"volume": volume}, "coverage": {"percentage": 100.0}}}


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _before_shuffle(plan: str) -> str:
    """The operators below the last exchange printed, which run in the scan tasks."""
    return plan[plan.rindex("Exchange"):].split("\n", 1)[1]


def test_scan_tasks_pass_hours_on_without_sorting(spark):
    landed = spark.createDataFrame([_response(1, 0, 5)], PAYLOADS)
    tail = _before_shuffle(_executed(first_landing_per_hour(traffic_edges(landed, with_lengths=True))))
    assert "Generate" in tail and "Sort" not in tail and "Aggregate" not in tail


def test_monthly_table_is_shuffled_once_by_tasks_that_follow_its_rows(spark, scratch_dir, monkeypatch):
    hours = spark.range(900).select(
        F.concat(F.lit("P"), F.col("id") % 9).alias("npra_id"), F.timestamp_add("DAY", (F.col("id") % 300).cast("int"), F.lit(DAY)).alias("time"),
        F.lit(DAY).alias("fetched_at"), F.col("id").alias("request_id"), F.lit(0).alias("pos"), F.col("id").alias("volume")) \
        .withColumn("month", F.date_format("time", "yyyy-MM"))
    taken = []

    def first(rows, tasks, slices):
        kept = first_landing_per_hour(rows, tasks, slices)
        taken.append((tasks, slices, _executed(kept).count("Exchange ")))
        return kept

    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 45)
    merged = merge_partitions(hours, os.path.join(scratch_dir, "t"), "month", first, deals=True)
    assert taken == [(20, 4, 1)]
    want = hours.groupBy("npra_id", "time").agg(F.min("volume").alias("volume"))
    assert sorted(merged.select("npra_id", "time", "volume").collect()) == sorted(want.collect())
    files = merged.select("month", F.input_file_name().alias("file")).distinct().groupBy("month").count().collect()
    assert len(files) == 10 and max(r["count"] for r in files) <= 4


def test_length_ranges_keep_gaps_and_come_from_the_earliest_landing(spark):
    rows = [_response(2, 1, 9, [_range("[...,5.6)", 9)]), _response(1, 0, 5, [_range("[...,5.6)", None), _range("[5.6,...)", 2)])]
    got = traffic.traffic_volume_by_length_from(spark.createDataFrame(rows, PAYLOADS)).collect()
    assert sorted((r.length, r.volume, r.coverage) for r in got) == [("[...,5.6)", None, 1.0), ("[5.6,...)", 2, 1.0)]


def test_late_landing_replaces_a_stored_hour_without_other_copies(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    for response in (_response(2, 1, 9), _response(1, 0, 5)):
        spark.createDataFrame([response], PAYLOADS).write.mode("append").parquet(landing)
        ingest.ingest_traffic(spark, landing, out)
    assert [r.volume for r in spark.read.parquet(os.path.join(out, "daily")).collect()] == [5]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= persisted


def test_blocks_are_shuffled_once_and_copies_count_once(spark):
    stations = spark.createDataFrame(
        [(1, "2024-01-01T00:00:00Z", "2024-12-31T00:00:00Z", *[None] * 10)], STATIONS)
    reading = lambda v: [("2024-01-01T00:00:00Z", None, v, True)]
    blocks = spark.createDataFrame([
        (1, 2024, DAY, "NO2", reading(1.0)), (1, 2024, DAY, "NO2", reading(1.0)), (1, 2024, DAY, "NO2", reading(2.0)),
        (1, 2024, DAY + dt.timedelta(days=1), "NO2", reading(3.0))], BLOCKS)
    counting = air.counting_blocks_from(stations, blocks)
    # One shuffle of the blocks and one of the station-years that they are matched with.
    assert _executed(counting).count("Exchange hashpartitioning(station_id") == 2
    assert sorted(r["values"][0]["value"] for r in counting.collect()) == [1.0, 2.0]


def test_failure_ledger_compares_landing_times_alone(spark):
    stations = spark.createDataFrame(
        [(1, "2023-01-01T00:00:00Z", "2024-12-31T00:00:00Z", *[None] * 10)], STATIONS)
    reading = [("2024-01-01T00:00:00Z", None, 1.0, True)]
    blocks = spark.createDataFrame([
        (1, 2023, DAY, "NO2", []), (1, 2023, DAY + dt.timedelta(days=1), "NO2", reading),
        (1, 2024, DAY, "NO2", []), (1, 2024, DAY, "O3", reading)], BLOCKS)
    ledger = air.failure_ledger_from(stations, blocks)
    assert [(r.station_id, r.year) for r in ledger.collect()] == [(1, 2023)]
    assert "Window" not in _executed(ledger)


def test_negative_zero_is_read_as_zero(spark):
    block = (1, 2024, DAY, "NO2", [("2024-01-01T00:00:00Z", None, -0.0, True), ("2024-01-01T01:00:00Z", None, None, True)])
    values = [r.value for r in air.readings_from_blocks(spark.createDataFrame([block], BLOCKS)).collect()]
    assert [str(v) for v in values] == ["0.0", "None"]
