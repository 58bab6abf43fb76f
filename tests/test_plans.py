"""Physical-plan checks: no Python evaluation, payload bodies parsed once,
plain filters pushed into the Parquet scan, no unpartitioned window over a
landed fact table."""

from __future__ import annotations

import re

import pytest

from conftest import data_root
from nordlys.plans import air, electricity, statistics, traffic



def _job(transform, *tables):
    return lambda spark, root: transform(*[spark.read.parquet(f"{root}/{t}.parquet") for t in tables])


PAYLOAD_JOBS = {
    "traffic_volume": _job(traffic.traffic_volume_from, "road_payloads"),
    "traffic_volume_by_length": _job(traffic.traffic_volume_by_length_from, "road_payloads"),
    "traffic_pending_windows": traffic.traffic_pending_windows,
    "traffic_hourly_complete": traffic.traffic_hourly_complete,
    "traffic_gap_interpolation": traffic.traffic_gap_interpolation,
    "payload_rerun_audit": traffic.payload_rerun_audit,
    "heavy_vehicle_share": traffic.heavy_vehicle_share,
    "generation_by_type": _job(electricity.generation_by_type_from, "grid_documents"),
    "total_load": _job(electricity.total_load_from, "grid_documents"),
    "ingest_row_counts": _job(electricity.ingest_row_counts_from, "grid_documents", "road_payloads"),
    "payload_classification": electricity.payload_classification,
}

ALL_JOBS = dict(PAYLOAD_JOBS, **{
    "population_harmonised": _job(statistics.population_harmonised_from, "region_cells", "code_changes"),
    "income_harmonised": _job(statistics.income_harmonised_from, "region_cells", "code_changes"),
    "region_code_validation": _job(statistics.region_code_validation_from, "region_cells", "class_items"),
    "traffic_stations": _job(traffic.traffic_stations_from, "road_points"),
    "air_measurements": _job(air.air_measurements_from, "aq_stations", "aq_blocks"),
    "air_daily_means": air.air_daily_means,
    "generation_mix_share": electricity.generation_mix_share,
})


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_no_python_evaluation(spark, name):
    plan = _plan(ALL_JOBS[name](spark, data_root("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("name", sorted(PAYLOAD_JOBS))
def test_each_body_parsed_once(spark, name):
    plan = _plan(PAYLOAD_JOBS[name](spark, data_root("sf0.01")))
    for fn in ("parse_json(", "from_xml("):
        per_table = len(re.findall(re.escape(fn), plan))
        assert per_table <= 1, f"{fn} appears {per_table} times"


def test_status_filter_reaches_scan(spark):
    for job in (PAYLOAD_JOBS["traffic_volume"], PAYLOAD_JOBS["generation_by_type"]):
        plan = _plan(job(spark, data_root("sf0.01")))
        assert "EqualTo(status,200)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(PAYLOAD_JOBS["traffic_volume"](spark, data_root("sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("window_from" not in s and "window_to" not in s for s in schemas)


@pytest.mark.parametrize("name", ["traffic_gap_interpolation", "population_harmonised",
                                  "generation_mix_share", "traffic_stations"])
def test_windows_are_partitioned(spark, name):
    plan = _plan(ALL_JOBS[name](spark, data_root("sf0.01")))
    specs = re.findall(r"windowspecdefinition\(([^,()]+)", plan)
    assert specs
    for first in specs:
        if first.startswith("_bucket"):
            continue  # rank offsets: one row per value bucket, not the table
        assert " ASC" not in first and " DESC" not in first, first
        assert not first.startswith("specifiedwindowframe"), first
