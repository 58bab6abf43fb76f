"""A snapshot of all time series, with an account of what was written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.operators.payloads import parse_market
from nordlys.plans import air, electricity, traffic
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import publish, read_payloads, read_table, write_counted


def write_snapshot(tables: dict[str, tuple[DataFrame, str, str]], path: str) -> DataFrame:
    """Write each table below ``path`` and report its rows, its rows without a
    value, and its first and last time, all counted while it is written.

    ``tables`` gives for each name the table, its time and its value column. An
    empty table is written and reported with no rows.
    """
    report = []
    for name, (table, time, value) in tables.items():
        micros = F.unix_micros(time)
        seen = write_counted(table, os.path.join(path, name), n_rows=F.count(F.lit(1)),
                             n_missing=F.count_if(F.col(value).isNull()), first=F.min(micros), last=F.max(micros))
        report.append((name, seen["n_rows"], seen["n_missing"], seen["first"], seen["last"]))
    spark = next(iter(tables.values()))[0].sparkSession
    rows = spark.createDataFrame(report, "series string, n_rows bigint, n_missing bigint, first bigint, last bigint")
    return rows.select("series", "n_rows", "n_missing", F.timestamp_micros("first").alias("first_time"),
                       F.timestamp_micros("last").alias("last_time"))


def series_snapshot_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write generation, capacity, forecast, load, traffic and air readings as
    Parquet tables, replacing the last snapshot, and return the report."""
    use_utc(spark)
    out = out or output_dir(spark, "series_snapshot", root)
    docs = stored(parse_market(read_payloads(spark, root, "grid_documents", "doc_id").select(
        *electricity.REQUEST_KEYS, "doc_id", "fetched_at", "status", "body")))
    hours = traffic.traffic_volume_from(read_payloads(spark, root, "road_payloads", "request_id"))
    readings = air.air_measurements_from(
        read_table(spark, root, "aq_stations"), read_payloads(spark, root, "aq_blocks", "station_id", "year"))
    report = write_snapshot({
        "generation_by_type": (electricity.generation_by_type_from(docs), "timestamp", "quantity"),
        "installed_capacity": (electricity.installed_capacity_from(docs), "timestamp", "quantity"),
        "generation_forecast": (electricity.generation_forecast_from(docs), "timestamp", "quantity"),
        "total_load": (electricity.total_load_from(docs), "datetime", "Actual"),
        "traffic_volume": (hours, "time", "volume"),
        "air_readings": (readings, "time", "value"),
    }, os.path.join(out, "tables"))
    return publish(report, os.path.join(out, "report"))
