"""One run of every check on the landed feeds and statistics."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.plans import air, electricity, statistics
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import publish, read_payloads, read_table, write_parquet

CHECKS = ["grid_responses", "traffic_responses", "unit_batches", "air_station_years", "municipality_codes",
          "county_totals"]


def flag(records: DataFrame, failing: DataFrame, keys: list[str]) -> DataFrame:
    """``records`` with ``failed``: whether their keys are among the failing ones."""
    marks = failing.select(*keys).distinct().withColumn("failed", F.lit(True))
    return records.join(marks, keys, "left").withColumn("failed", F.coalesce("failed", F.lit(False)))


def checked_records(classes: DataFrame, unit_frames: DataFrame, aq_stations: DataFrame, aq_blocks: DataFrame,
                    region_cells: DataFrame, class_items: DataFrame) -> DataFrame:
    """Every record of every check: ``check_name``, ``failed`` and the columns
    that identify the record (NULL for other checks)."""
    def named(name: str | Column, records: DataFrame) -> DataFrame:
        return records.select((F.lit(name) if isinstance(name, str) else name).alias("check_name"), "*")

    responses = named(F.concat("feed", F.lit("_responses")), classes.select(
        "feed", "response_id", F.col("class").isin("http_error", "malformed").alias("failed")))
    batches = flag(unit_frames.select("batch_id").distinct(), electricity.poisoned_batches_from(unit_frames),
                   ["batch_id"])
    unit = ["station_id", "year"]
    station_years = flag(air.manifest_from(aq_stations), air.failure_ledger_from(aq_stations, aq_blocks), unit)
    code = ["table_id", "Region", "Tid"]
    codes = flag(region_cells.where(F.length("Region") == 4).select(*code).distinct(),
                 statistics.region_code_validation_from(region_cells, class_items), code)
    agree = F.coalesce(F.col("abs_diff") == 0, F.lit(False))
    totals = statistics.population_reconciliation_from(region_cells).select("county", "year", (~agree).alias("failed"))
    parts = [responses.drop("feed"), named("unit_batches", batches), named("air_station_years", station_years),
             named("municipality_codes", codes), named("county_totals", totals)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def report_from(records: DataFrame) -> DataFrame:
    """One row per check, also for checks that had nothing to look at."""
    counts = records.groupBy("check_name").agg(F.count(F.lit(1)).alias("n_checked"),
                                               F.count_if("failed").alias("n_failed"))
    names = records.sparkSession.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return (names.join(counts, "check_name", "left").na.fill(0, ["n_checked", "n_failed"])
                 .withColumn("failed_share", F.try_divide("n_failed", "n_checked")))


def data_quality_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run all checks; write the failing records to a quarantine table and the
    report, replacing those of the last run; return the report."""
    use_utc(spark)
    out = out or output_dir(spark, "data_quality", root)
    table = lambda name: read_table(spark, root, name)
    records = stored(checked_records(
        electricity.payload_classification(spark, root), table("unit_frames"), table("aq_stations"),
        read_payloads(spark, root, "aq_blocks", "station_id", "year"), table("region_cells"), table("class_items")))
    write_parquet(records.where("failed").drop("failed"), os.path.join(out, "quarantine"))
    return publish(report_from(records), os.path.join(out, "report"))
