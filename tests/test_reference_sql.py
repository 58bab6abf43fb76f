"""Each job against its independent SQL statement, on the landed tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root, duckdb_rows
from nordlys.plans import air, electricity, panels, revisions, statistics, traffic
from nordlys.plans.reference_sql import available, reference_sql
from nordlys.streaming import ingest

JOBS = {
    "centrality": statistics.centrality,
    "code_history": statistics.code_history,
    "code_snapshots": statistics.code_snapshots,
    "code_crosswalk": statistics.code_crosswalk_table,
    "population_harmonised": statistics.population_harmonised,
    "population_reconciliation": statistics.population_reconciliation,
    "population_age_bands": statistics.population_age_bands,
    "population_growth": statistics.population_growth,
    "income_harmonised": statistics.income_harmonised,
    "income_real_terms": statistics.income_real_terms,
    "cpi_monthly": statistics.cpi_monthly,
    "cpi_yearly": statistics.cpi_yearly,
    "gdp_population": statistics.gdp_population,
    "gdp_per_capita": statistics.gdp_per_capita,
    "region_code_validation": statistics.region_code_validation,
    "municipal_panel_run": statistics.municipal_panel_run,
    "macro_tables_run": statistics.macro_tables_run,
    "traffic_stations": traffic.traffic_stations,
    "traffic_volume": traffic.traffic_volume,
    "traffic_volume_by_length": traffic.traffic_volume_by_length,
    "traffic_request_windows": traffic.traffic_request_windows,
    "traffic_pending_windows": traffic.traffic_pending_windows,
    "traffic_resume_slice": traffic.traffic_resume_slice,
    "traffic_hourly_complete": traffic.traffic_hourly_complete,
    "traffic_gap_interpolation": traffic.traffic_gap_interpolation,
    "payload_rerun_audit": traffic.payload_rerun_audit,
    "traffic_daily_totals": traffic.traffic_daily_totals,
    "traffic_aadt": traffic.traffic_aadt,
    "heavy_vehicle_share": traffic.heavy_vehicle_share,
    "traffic_per_capita": traffic.traffic_per_capita,
    "traffic_completeness": traffic.traffic_completeness,
    "traffic_weekly_profile": traffic.traffic_weekly_profile,
    "traffic_full_run": traffic.traffic_full_run,
    "air_stations": air.air_stations,
    "air_measurements": air.air_measurements,
    "air_pending_units": air.air_pending_units,
    "air_failure_ledger": air.air_failure_ledger,
    "air_daily_means": air.air_daily_means,
    "air_limit_exceedances": air.air_limit_exceedances,
    "air_monthly_component_stats": air.air_monthly_component_stats,
    "air_data_capture": air.air_data_capture,
    "air_traffic_correlation": air.air_traffic_correlation,
    "air_compaction": air.air_compaction,
    "air_readings_by_station": air.air_readings_by_station,
    "traffic_daily_totals_stream": ingest.traffic_daily_totals_stream,
    "traffic_incremental_ingest": ingest.traffic_incremental_ingest,
    "air_incremental_ingest": ingest.air_incremental_ingest,
    "air_full_run": air.air_full_run,
    "area_codes": electricity.area_codes,
    "grid_request_manifest": electricity.grid_request_manifest,
    "poisoned_batches": electricity.poisoned_batches,
    "landing_lag_report": electricity.landing_lag_report,
    "stable_region_population": statistics.stable_region_population,
    "municipality_year_panel": panels.municipality_year_panel,
    "roadside_air_panel": panels.roadside_air_panel,
    "population_apportioned": statistics.population_apportioned,
    "air_eight_hour_peaks": air.air_eight_hour_peaks,
    "traffic_outages": ingest.traffic_outages_stream,
    "traffic_region_totals": traffic.traffic_region_totals,
    "pollution_episode_outages": panels.pollution_episode_outages,
    "traffic_landing_revisions": lambda spark, root: revisions.landing_revisions(spark, root).where("feed = 'traffic'"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    if name not in JOBS:
        pytest.skip(f"{name} is not wired to a job")
    expected = duckdb_rows(root, reference_sql(name))
    assert_same_rows(JOBS[name](spark, root), expected, name)
