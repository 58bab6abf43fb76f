"""Incremental ingestion: landing files in several runs, in an order that
puts late and re-fetched responses first, must give the same tables as one
batch run over everything; a run with nothing new changes nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_root
from nordlys.plans import air, electricity, traffic
from nordlys.streaming import ingest


def _land_in_chunks(table_path: str, folder: str, sort_key: str, chunks: int, descending=True):
    """Split a landed table into ``chunks`` files, newest fetches first."""
    t = pq.read_table(table_path)
    order = "descending" if descending else "ascending"
    t = t.sort_by([(sort_key, order)])
    n = t.num_rows
    bounds = [round(i * n / chunks) for i in range(chunks + 1)]
    for i in range(chunks):
        yield i, t.slice(bounds[i], bounds[i + 1] - bounds[i])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_stream_in_runs_equals_batch(spark, scratch_dir, scale):
    root = data_root(scale)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    for i, part in _land_in_chunks(f"{root}/road_payloads.parquet", landing, "fetched_at", 3):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        ingest.ingest_traffic(spark, landing, out)
    ingest.ingest_traffic(spark, landing, out)  # nothing new: no change
    hourly = spark.read.parquet(os.path.join(out, "hourly")).select("npra_id", "time", "volume", "coverage")
    assert_same_rows(hourly, traffic.traffic_volume(spark, root).collect(), "hourly")
    daily = spark.read.parquet(os.path.join(out, "daily")).select(
        "npra_id", "day", "hours", "volume", "hours_full")
    assert_same_rows(daily, traffic.traffic_daily_totals(spark, root).collect(), "daily")
    lengths = spark.read.parquet(os.path.join(out, "hourly_by_length")).select(
        "npra_id", "time", "length", "volume", "coverage")
    assert_same_rows(lengths, traffic.traffic_volume_by_length(spark, root).collect(), "lengths")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_generation_upsert_in_runs_equals_batch(spark, scratch_dir, scale):
    root = data_root(scale)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    for i, part in _land_in_chunks(f"{root}/grid_documents.parquet", landing, "fetched_at", 3,
                                   descending=False):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        ingest.ingest_generation(spark, landing, out)
    rows = (spark.read.parquet(os.path.join(out, "rows")).filter("NOT marker")
            .select("bzn", "prodtype", "timestamp", "quantity"))
    assert_same_rows(rows, electricity.generation_by_type(spark, root).collect(), "generation")


def test_generation_upsert_ignores_older_landing(spark, scratch_dir):
    root = data_root("sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    for i, part in _land_in_chunks(f"{root}/grid_documents.parquet", landing, "fetched_at", 2,
                                   descending=True):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        ingest.ingest_generation(spark, landing, out)
    rows = (spark.read.parquet(os.path.join(out, "rows")).filter("NOT marker")
            .select("bzn", "prodtype", "timestamp", "quantity"))
    assert_same_rows(rows, electricity.generation_by_type(spark, root).collect(), "generation")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_air_stream_in_runs_equals_batch(spark, scratch_dir, scale):
    root = data_root(scale)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    for i, part in _land_in_chunks(f"{root}/aq_blocks.parquet", landing, "fetched_at", 3):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        ingest.ingest_air(spark, f"{root}/aq_stations.parquet", landing, out)
    blocks = ingest.current_blocks(spark, f"{root}/aq_stations.parquet", os.path.join(out, "blocks"))
    got = air.readings_from_blocks(blocks).select(*air.READING_COLUMNS)
    assert_same_rows(got, air.air_measurements(spark, root).collect(), "readings")
    ledger = spark.read.option("header", True).schema("station_id bigint, year int").csv(
        os.path.join(out, "failure_ledger"))
    assert_same_rows(ledger, air.air_failure_ledger(spark, root).collect(), "ledger")


def test_traffic_full_run_is_idempotent(spark, scratch_dir):
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "traffic")
    first = traffic.traffic_full_run(spark, root, out).count()
    second = traffic.traffic_full_run(spark, root, out).count()
    assert first == second == traffic.traffic_volume(spark, root).count()
    lengths = spark.read.parquet(os.path.join(out, "hourly_volume_by_length"))
    assert lengths.count() == traffic.traffic_volume_by_length(spark, root).count()
    exported = spark.read.option("header", True).csv(os.path.join(out, "csv", "hourly_volume_by_length"))
    labels = {r.length for r in exported.select("length").distinct().collect()}
    assert "[5.6,7.6)" in labels and exported.count() == lengths.count()


def test_air_full_run_resumes_and_reruns(spark, scratch_dir):
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "air")
    first = air.air_full_run(spark, root, out)
    n = first.count()
    again = air.air_full_run(spark, root, out)
    assert again.count() == n == air.air_measurements(spark, root).count()


def test_compaction_rejects_reordered_header(spark, scratch_dir):
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "air")
    air.air_compaction(spark, root, out)
    # A made-up checkpoint whose columns are in another order.
    bad_dir = os.path.join(out, "checkpoints", "id=1", "year=2000")
    os.makedirs(bad_dir)
    import gzip
    with gzip.open(os.path.join(bad_dir, "part-0.csv.gz"), "wt") as f:
        f.write("component,value,qualityControlled,time\nNO2,1.0,true,2000-01-01T00:00:00.000Z\n")
    with pytest.raises(Exception):
        air.compact(spark, os.path.join(out, "checkpoints"), os.path.join(scratch_dir, "again"))


def test_indicators_run_on_stored_hourly_tables(spark, scratch_dir):
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "traffic")
    traffic.traffic_full_run(spark, root, out)
    stored = spark.read.parquet(os.path.join(out, "hourly_volume"))
    lengths = spark.read.parquet(os.path.join(out, "hourly_volume_by_length"))
    assert_same_rows(traffic.aadt_from_hours(stored), traffic.traffic_aadt(spark, root).collect(), "aadt")
    assert_same_rows(traffic.weekly_profile_from_hours(stored),
                     traffic.traffic_weekly_profile(spark, root).collect(), "weekly")
    assert_same_rows(traffic.heavy_vehicle_share_from_lengths(lengths),
                     traffic.heavy_vehicle_share(spark, root).collect(), "heavy")
    streamed = os.path.join(scratch_dir, "stream")
    ingest.ingest_traffic(spark, f"{root}/road_payloads.parquet", streamed)
    hourly = spark.read.parquet(os.path.join(streamed, "hourly"))
    assert_same_rows(traffic.completeness_from_hours(hourly),
                     traffic.traffic_completeness(spark, root).collect(), "completeness")


def test_air_indicators_run_on_consolidated_readings(spark, scratch_dir):
    root = data_root("sf0.01")
    readings = air.air_compaction(spark, root, os.path.join(scratch_dir, "air"))
    stations = spark.read.parquet(f"{root}/aq_stations.parquet")
    assert_same_rows(air.data_capture_from_readings(stations, readings),
                     air.air_data_capture(spark, root).collect(), "capture")
    assert_same_rows(air.monthly_stats_from_readings(stations, readings),
                     air.air_monthly_component_stats(spark, root).collect(), "monthly")


def test_electricity_run_writes_plain_csv(spark, scratch_dir):
    import glob

    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "electricity")
    rows = electricity.electricity_full_run(spark, root, out)
    assert rows.count() == electricity.generation_by_type(spark, root).count()
    for table in ("area_codes", "total_load", "generation_by_type/csv", "document_classes"):
        parts = glob.glob(os.path.join(out, table, "part-*.csv"))
        assert parts, table
        with open(parts[0], "rb") as f:
            head = f.read(3)
        assert head != b"\xef\xbb\xbf", table


def test_block_that_lands_before_its_station_is_kept(spark, scratch_dir):
    root = data_root("sf0.01")
    stations, early = spark.read.parquet(f"{root}/aq_stations.parquet"), os.path.join(scratch_dir, "early")
    out = os.path.join(scratch_dir, "out")
    stations.limit(0).write.parquet(early)
    ingest.ingest_air(spark, early, f"{root}/aq_blocks.parquet", out)
    blocks = ingest.current_blocks(spark, f"{root}/aq_stations.parquet", os.path.join(out, "blocks"))
    assert_same_rows(air.readings_from_blocks(blocks).select(*air.READING_COLUMNS),
                     air.air_measurements_from(stations, spark.read.parquet(f"{root}/aq_blocks.parquet")).collect())


def test_municipal_run_skips_checkpointed_years(spark, scratch_dir):
    import glob

    from nordlys.plans import statistics

    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "municipal")
    first = statistics.municipal_panel_run(spark, root, out).collect()
    files = sorted(glob.glob(os.path.join(out, "population_checkpoints", "year=*", "*.csv.gz")))
    stamps = [os.path.getmtime(f) for f in files]
    second = statistics.municipal_panel_run(spark, root, out).collect()
    assert sorted(glob.glob(os.path.join(out, "population_checkpoints", "year=*", "*.csv.gz"))) == files
    assert [os.path.getmtime(f) for f in files] == stamps
    assert sorted(first) == sorted(second)
    years = {r.year for r in first}
    assert len(files) == len(years)
    for name in ("centrality", "income_panel", "code_history", "code_snapshots",
                 "population_reconciliation", "region_quarantine"):
        assert os.path.isdir(os.path.join(out, name)), name
