"""Incremental ingestion of landed files with Structured Streaming.

Landed tables are read as a stream of files (``readStream`` file source)
and processed with ``trigger(availableNow=True)``: each run processes every
file that landed since the last run and stops. The stream checkpoint
records which files were committed, so a restart neither repeats nor skips
a file.

Each micro-batch is merged into Parquet tables partitioned by a time key.
Only the partitions the batch touches are rewritten (dynamic partition
overwrite) with the union of their current rows and the batch, reduced by
the table's selection rule. The merge is idempotent: replaying a batch
after a crash gives the same table. Nothing is dropped for lateness, so a
response that lands months late still reaches its partition.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.dimensions import psr_short_name
from nordlys.operators.payloads import first_landing_per_hour, length_rows, market_points, \
    traffic_edges
from nordlys.operators.relational import pick_per_key
from nordlys.plans import air as air_plans
from nordlys.plans.electricity import REQUEST_KEYS, latest_counting_documents
from nordlys.plans.traffic import daily_totals_from_hours, join_month_outages, month_outages_from_hours
from nordlys.session import output_dir, use_utc
from nordlys.sources import kept_table, merge_partitions, publish, replace_partitions, spread_for_parsing, \
    table_exists, write_csv, write_partitions


# Landed files taken into one micro-batch. A batch rewrites the months that it touches,
# so a run over many files should take few batches.
BATCH_FILES = 100_000


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  progress: str) -> None:
    """Process every landed file not yet committed, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getFileStatus(p).isDirectory()


def landed_stream(spark: SparkSession, source: str, like: DataFrame,
                  max_files: int = BATCH_FILES) -> DataFrame:
    """A file stream over ``source`` with the schema of ``like``.

    ``source`` is a folder that receives landed Parquet files, or a single
    landed file, which is then watched by name inside its folder.
    """
    reader = spark.readStream.schema(like.schema).option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, source):
        return reader.parquet(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _source(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# ------------------------------------------------------------------ traffic

def ingest_traffic(spark: SparkSession, source: str, out: str,
                   max_files: int = BATCH_FILES) -> None:
    """Keep the hourly total, length-range and daily tables current.

    The hourly table keeps, per (point, hour), the row of the earliest
    counting landing together with its landing order, so a late landing
    with an earlier fetch time still replaces it. Tables are partitioned by
    the local month written in the hour's ``from`` text; a day never spans
    two partitions, so daily totals are recomputed from the touched months.
    """
    use_utc(spark)
    like = spark.read.parquet(source)
    hourly_path = os.path.join(out, "hourly")
    length_path = os.path.join(out, "hourly_by_length")
    daily_path = os.path.join(out, "daily")

    def handle(batch: DataFrame, epoch: int) -> None:
        edges = traffic_edges(spread_for_parsing(batch, "request_id"), with_lengths=True)
        rows = kept_table(edges.withColumn("month", F.substring("from_text", 1, 7)), os.path.join(out, "new_hours"))
        merged = merge_partitions(rows, hourly_path, "month", partial(first_landing_per_hour, zone="Europe/Oslo"),
                                  deals=True)
        if merged is None:
            return
        lengths = length_rows(merged).withColumn("month", F.substring("from_text", 1, 7))
        write_partitions(lengths.select("npra_id", "time", "length", "volume", "coverage", "month"),
                         length_path, "month")
        daily = daily_totals_from_hours(merged).withColumn("month", F.date_format("day", "yyyy-MM"))
        replace_partitions(daily, daily_path, "month")

    progress = os.path.join(out, "_progress")
    run_available(landed_stream(spark, source, like, max_files), handle, progress)


def traffic_incremental_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly totals kept current from the landed responses under ``root``."""
    out = out or output_dir(spark, "traffic_stream", root)
    ingest_traffic(spark, _source(root, "road_payloads"), out)
    return (spark.read.parquet(os.path.join(out, "hourly"))
            .select("npra_id", "time", "volume", "coverage"))


def traffic_daily_totals_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily totals kept current, including days that receive late hours."""
    out = out or output_dir(spark, "traffic_stream", root)
    ingest_traffic(spark, _source(root, "road_payloads"), out)
    return (spark.read.parquet(os.path.join(out, "daily"))
            .select("npra_id", "day", "hours", "volume", "hours_full"))


def ingest_outages(spark: SparkSession, source: str, out: str, max_files: int = BATCH_FILES) -> DataFrame:
    """Keep the outages of each counting point current and return them.

    ``hourly`` holds each hour's earliest landing and ``months`` the outages
    inside each month; a batch rewrites only the months that it touches. Outages
    across months are joined from one row per point and month, so hours that
    land late shorten, split, join or remove outages reported before.
    """
    use_utc(spark)
    like = spark.read.parquet(source)
    months_path = os.path.join(out, "months")

    def handle(batch: DataFrame, epoch: int) -> None:
        edges = traffic_edges(spread_for_parsing(batch, "request_id"))
        hours = kept_table(edges.withColumn("month", F.date_format("time", "yyyy-MM")), os.path.join(out, "new_hours"))
        merged = merge_partitions(hours, os.path.join(out, "hourly"), "month", first_landing_per_hour,
                                  deals=True)
        if merged is not None:
            replace_partitions(month_outages_from_hours(merged), months_path, "month")

    run_available(landed_stream(spark, source, like, max_files), handle, os.path.join(out, "_progress"))
    if table_exists(spark, months_path):
        months = spark.read.parquet(months_path)
    else:
        months = month_outages_from_hours(first_landing_per_hour(traffic_edges(like.limit(0))))
    return publish(join_month_outages(months), os.path.join(out, "outages"))


def traffic_outages_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outages of each counting point, kept current as responses land."""
    return ingest_outages(spark, _source(root, "road_payloads"), out or output_dir(spark, "traffic_outages", root))


# ---------------------------------------------------------------- electricity

def _latest_landing(rows: DataFrame) -> DataFrame:
    return pick_per_key(rows, REQUEST_KEYS, ["fetched_at", "doc_id"], latest=True)


def ingest_generation(spark: SparkSession, source: str, out: str,
                      max_files: int = BATCH_FILES) -> None:
    """Upsert realised generation by request as documents land.

    ``requests`` holds the latest counting landing per request; ``rows``
    holds the points of exactly those landings. A newer landing replaces a
    request's rows; an older or non-counting landing changes nothing. Both
    tables are partitioned by the month of the request's period start.
    """
    use_utc(spark)
    like = spark.read.parquet(source)
    req_path = os.path.join(out, "requests")
    rows_path = os.path.join(out, "rows")

    def handle(batch: DataFrame, epoch: int) -> None:
        latest = latest_counting_documents(spread_for_parsing(batch, "doc_id"), "A75", ["A16"])
        latest = (latest.withColumn("pmonth", F.date_format("period_start", "yyyy-MM"))
                        .persist(StorageLevel.MEMORY_AND_DISK))
        reqs = merge_partitions(latest.select(*REQUEST_KEYS, "fetched_at", "doc_id", "pmonth"),
                                req_path, "pmonth", _latest_landing)
        if reqs is None:
            latest.unpersist()
            return
        pts = market_points(latest, [*REQUEST_KEYS, "fetched_at", "doc_id"])
        point_rows = pts.select(*REQUEST_KEYS, "fetched_at", "doc_id",
                                F.col("area").alias("bzn"),
                                psr_short_name(F.col("psr_type")).alias("prodtype"),
                                "timestamp", "quantity", F.lit(False).alias("marker"))
        # One marker row per landing keeps every touched month non-empty, so
        # the overwrite also clears rows superseded by a landing without points.
        markers = latest.select(*REQUEST_KEYS, "fetched_at", "doc_id",
                                F.col("area").alias("bzn"),
                                F.lit(None).cast("string").alias("prodtype"),
                                F.lit(None).cast("timestamp").alias("timestamp"),
                                F.lit(None).cast("double").alias("quantity"),
                                F.lit(True).alias("marker"))
        new_rows = point_rows.unionByName(markers).withColumn(
            "pmonth", F.date_format("period_start", "yyyy-MM"))
        winners = reqs.select(*REQUEST_KEYS, "fetched_at", "doc_id")
        touched = reqs.select("pmonth").distinct()
        combined = new_rows
        if table_exists(spark, rows_path):
            current = (spark.read.option("basePath", rows_path).parquet(rows_path)
                       .withColumn("pmonth", F.col("pmonth").cast("string"))
                       .join(touched, "pmonth", "left_semi"))
            combined = current.select(*new_rows.columns).unionByName(new_rows)
        merged = (combined.join(winners, [*REQUEST_KEYS, "fetched_at", "doc_id"], "left_semi")
                          .checkpoint(eager=True))
        replace_partitions(merged, rows_path, "pmonth")
        latest.unpersist()

    progress = os.path.join(out, "_progress")
    run_available(landed_stream(spark, source, like, max_files), handle, progress)


def generation_upsert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "generation_stream", root)
    ingest_generation(spark, _source(root, "grid_documents"), out)
    return (spark.read.parquet(os.path.join(out, "rows")).filter(~F.col("marker"))
            .select("bzn", "prodtype", "timestamp", "quantity"))


# ----------------------------------------------------------------- air quality

def _first_landing_blocks(df: DataFrame) -> DataFrame:
    first = df.groupBy("station_id", "year").agg(F.min("fetched_at").alias("fetched_at"))
    return df.join(first, ["station_id", "year", "fetched_at"], "left_semi").distinct()


def ingest_air(spark: SparkSession, stations_path: str, source: str, out: str,
               max_files: int = BATCH_FILES) -> None:
    """Keep the counting blocks (earliest landing per station-year, identical
    rows once) current, partitioned by year, and refresh the failure ledger."""
    use_utc(spark)
    like = spark.read.parquet(source)
    blocks_path = os.path.join(out, "blocks")

    def handle(batch: DataFrame, epoch: int) -> None:
        # Every block is kept, also those of station-years that the station
        # table does not list yet. All landed columns stay, so that only rows
        # identical in every column collapse.
        merge_partitions(batch, blocks_path, "year", _first_landing_blocks)

    progress = os.path.join(out, "_progress")
    run_available(landed_stream(spark, source, like, max_files), handle, progress)
    stations = spark.read.parquet(stations_path)
    if table_exists(spark, blocks_path):
        produced = (current_blocks(spark, stations_path, blocks_path).filter(F.size("values") > 0)
                    .select("station_id", F.col("year").cast("int").alias("year")).distinct())
        ledger = air_plans.manifest_from(stations).join(produced, ["station_id", "year"], "left_anti")
    else:
        ledger = air_plans.manifest_from(stations)
    write_csv(ledger, os.path.join(out, "failure_ledger"))


def current_blocks(spark: SparkSession, stations_path: str, blocks_path: str) -> DataFrame:
    """Stored blocks of the station-years that the station table lists now."""
    manifest = air_plans.manifest_from(spark.read.parquet(stations_path))
    return spark.read.parquet(blocks_path).join(manifest, ["station_id", "year"], "left_semi")


def air_incremental_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "air_stream", root)
    ingest_air(spark, _source(root, "aq_stations"), _source(root, "aq_blocks"), out)
    blocks = current_blocks(spark, _source(root, "aq_stations"), os.path.join(out, "blocks"))
    return air_plans.readings_from_blocks(blocks).select(*air_plans.READING_COLUMNS)
