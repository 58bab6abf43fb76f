"""Air-quality jobs: the station dimension, the station-year download
manifest, readings flattened from landed component blocks, the failure
ledger, checkpointing and compaction, and concentration indicators.

A station-year is expected for each UTC year from a station's first to its
last measurement date. Per station-year only the earliest landing counts
(a later re-download never changes loaded readings), and a response landed
twice as identical rows counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, \
    StructType, TimestampType

from nordlys.functions import count_where, day_at_offset, parse_timestamp, safe_ratio
from nordlys.operators.timeseries import expand_years, runs_of_days, trailing_means
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import compact_checkpoints, done_partitions, publish, read_payloads, read_table, write_csv, \
    write_parquet, write_partitioned_checkpoints, write_ranges

READING_COLUMNS = ["value", "qualityControlled", "component", "id", "time"]
STATION_COLUMNS = ["id", "station", "firstMeasurment", "lastMeasurment", "zone", "municipality",
                   "area", "eoi", "type", "latitude", "longitude", "timestep", "isVisible"]
LIMIT_COMPONENT, LIMIT_VALUE = "PM10", 50.0

# Readings as stored in a per station-year checkpoint (partition columns last).
CHECKPOINT_SCHEMA = StructType([
    StructField("value", DoubleType()), StructField("qualityControlled", BooleanType()),
    StructField("component", StringType()), StructField("time", TimestampType()),
    StructField("id", LongType()), StructField("year", LongType()),
])


def air_stations_from(aq_stations: DataFrame) -> DataFrame:
    """Stations with parsed first and last measurement instants."""
    return (aq_stations
            .withColumn("firstMeasurment", parse_timestamp("firstMeasurment"))
            .withColumn("lastMeasurment", parse_timestamp("lastMeasurment"))
            .select(*STATION_COLUMNS))


def manifest_from(aq_stations: DataFrame) -> DataFrame:
    """Expected station-years ``station_id, year`` (stations with both dates)."""
    st = air_stations_from(aq_stations).filter(
        F.col("firstMeasurment").isNotNull() & F.col("lastMeasurment").isNotNull())
    years = expand_years(F.year("firstMeasurment"), F.year("lastMeasurment"))
    return st.select(F.col("id").alias("station_id"), F.explode(years).alias("year"))


def counting_blocks_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    """Blocks of the earliest landing of each manifest station-year, once each.

    Blocks are wide, so they are shuffled and sorted once: all steps work on the
    blocks of one station-year, which stay together in one task. Of landed rows
    identical in every column the first is kept.
    """
    unit = ["station_id", "year"]
    blocks = aq_blocks.repartition(*unit).join(manifest_from(aq_stations), unit, "left_semi")
    columns = [*unit, "fetched_at", *[c for c in blocks.columns if c not in (*unit, "fetched_at")]]
    same = Window.partitionBy(*columns).orderBy("fetched_at")
    return (blocks.withColumn("_copy", F.lag(F.lit(True)).over(same))
                  .withColumn("_first", F.min("fetched_at").over(Window.partitionBy(*unit)))
                  .filter(F.col("_copy").isNull() & (F.col("fetched_at") == F.col("_first")))
                  .select("station_id", "year", "fetched_at", "component", "values"))


def readings_from_blocks(blocks: DataFrame, keep_year: bool = False) -> DataFrame:
    """One row per element of ``values``; ``time`` from ``fromTime``, or
    ``toTime`` when ``fromTime`` is NULL; unparsable text gives NULL."""
    extra = ["year"] if keep_year else []
    rows = blocks.select("station_id", "component", *extra, F.explode("values").alias("v"))
    time = F.when(F.col("v.fromTime").isNotNull(), parse_timestamp(F.col("v.fromTime"))) \
        .otherwise(parse_timestamp(F.col("v.toTime")))
    # Adding 0.0 turns a negative zero into the plain one.
    return rows.select((F.col("v.value") + F.lit(0.0)).alias("value"),
                       F.col("v.qualityControlled").alias("qualityControlled"),
                       "component", F.col("station_id").alias("id"), time.alias("time"), *extra)


def air_measurements_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    return readings_from_blocks(counting_blocks_from(aq_stations, aq_blocks))


def pending_units_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    """Manifest station-years with no landed block at all."""
    landed = aq_blocks.select("station_id", "year")
    return manifest_from(aq_stations).join(landed, ["station_id", "year"], "left_anti")


def failure_ledger_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    """Manifest station-years that give no readings: their earliest landing has
    none. Only landing times are compared, so no readings are shuffled."""
    filled = F.when(F.size("values") > 0, F.col("fetched_at"))
    produced = (aq_blocks.groupBy("station_id", "year")
                .agg(F.min("fetched_at").alias("_first"), F.min(filled).alias("_filled"))
                .filter(F.col("_first") == F.col("_filled")))
    return manifest_from(aq_stations).join(produced, ["station_id", "year"], "left_anti")


# ----------------------------------------------------------- indicators

def _valid_readings(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    return air_measurements_from(aq_stations, aq_blocks).filter(
        F.col("time").isNotNull() & F.col("value").isNotNull())


def daily_means_from_readings(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("id", "component", day_at_offset("time").alias("day"))
                    .agg(F.avg("value").alias("mean_value"),
                         F.count(F.lit(1)).alias("n_values"),
                         count_where(F.col("qualityControlled")).alias("n_qc")))


def air_daily_means_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    return daily_means_from_readings(_valid_readings(aq_stations, aq_blocks))


def eight_hour_peaks_from_readings(readings: DataFrame) -> DataFrame:
    """Highest 8-hour mean per station, component and day at UTC+01:00.

    A mean needs 6 readings and belongs to the day in which its 8 hours end.
    ``readings`` have a time and a value; repeated times count as their mean.
    """
    points = readings.groupBy("id", "component", "time").agg(F.avg("value").alias("value"))
    means = trailing_means(points, ["id", "component"], hours=8, at_least=6)
    return (means.groupBy("id", "component", day_at_offset("time").alias("day"))
                 .agg(F.max("mean").alias("peak"), F.count(F.lit(1)).alias("n_means")))


def pollution_episodes_from(daily: DataFrame, component: str = LIMIT_COMPONENT,
                            threshold: float = LIMIT_VALUE) -> DataFrame:
    """Runs of days on which a station's daily mean is above the limit:
    ``id, episode_start, episode_end``."""
    over = daily.filter((F.col("component") == component) & (F.col("mean_value") > threshold))
    return runs_of_days(over, ["id"], "day", "episode_start", "episode_end")


def limit_exceedances_from(daily: DataFrame, component: str = LIMIT_COMPONENT,
                           threshold: float = LIMIT_VALUE) -> DataFrame:
    return (daily.filter(F.col("component") == component)
                 .groupBy("id", F.year("day").alias("year"))
                 .agg(F.count(F.lit(1)).alias("days_with_data"),
                      count_where(F.col("mean_value") > threshold).alias("days_over")))


def monthly_component_stats_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    return monthly_stats_from_readings(aq_stations, air_measurements_from(aq_stations, aq_blocks))


def monthly_stats_from_readings(aq_stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Monthly statistics per municipality and component over its stations."""
    readings = readings.filter(F.col("time").isNotNull() & F.col("value").isNotNull())
    muni = aq_stations.select("id", "municipality")
    month = F.trunc(day_at_offset("time"), "month")
    return (readings.join(muni, "id", "left")
                    .groupBy("municipality", "component", month.alias("month"))
                    .agg(F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
                         F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n_values"),
                         F.count_distinct("id").alias("n_stations")))


def component_quantiles_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    return quantiles_from_readings(air_measurements_from(aq_stations, aq_blocks))


def quantiles_from_readings(readings: DataFrame) -> DataFrame:
    """Approximate median and 98th percentile per component and year
    (``percentile_approx``, rank error at most 0.1% of the group)."""
    readings = readings.filter(F.col("time").isNotNull() & F.col("value").isNotNull())
    return (readings.groupBy("component", F.year(day_at_offset("time")).alias("year"))
                    .agg(F.count(F.lit(1)).alias("n_values"),
                         F.percentile_approx("value", 0.5, 1000).alias("p50"),
                         F.percentile_approx("value", 0.98, 1000).alias("p98")))


def data_capture_from(aq_stations: DataFrame, aq_blocks: DataFrame) -> DataFrame:
    return data_capture_from_readings(aq_stations, air_measurements_from(aq_stations, aq_blocks))


def data_capture_from_readings(aq_stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings received against readings expected at the station's time step."""
    readings = readings.filter(F.col("time").isNotNull() & F.col("value").isNotNull())
    counts = (readings.groupBy("id", "component", F.year(day_at_offset("time")).alias("year"))
                      .agg(F.count(F.lit(1)).alias("n_values")))
    steps = aq_stations.select("id", "timestep")
    days = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                      F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    expected = F.when(F.col("timestep") > 0,
                      F.floor(days.cast("bigint") * 86400 / F.col("timestep"))).cast("bigint")
    return (counts.join(steps, "id", "left")
                  .select("id", "component", "year", "n_values", expected.alias("expected"))
                  .withColumn("capture", safe_ratio("n_values", "expected")))


def no2_traffic_correlation_from(aq_stations: DataFrame, aq_blocks: DataFrame,
                                 traffic_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Pearson correlation of daily NO2 and daily traffic per municipality-year.

    ``traffic_daily`` holds ``npra_id, day, volume`` (days at UTC+01:00);
    ``stations`` maps ``npra_id`` to its municipality number.
    """
    daily = daily_means_from_readings(_valid_readings(aq_stations, aq_blocks)
                                      .filter(F.col("component") == "NO2"))
    no2 = (daily.join(aq_stations.select("id", "municipality"), "id", "inner")
                .groupBy("municipality", "day").agg(F.avg("mean_value").alias("no2")))
    muni = (stations.filter(F.col("municipality").isNotNull())
            .select("npra_id", F.lpad(F.col("municipality").cast("string"), 4, "0")
                    .alias("municipality")))
    traffic = (traffic_daily.join(muni, "npra_id", "inner")
               .groupBy("municipality", "day").agg(F.sum("volume").alias("traffic")))
    both = no2.join(traffic, ["municipality", "day"], "inner")
    agg = (both.groupBy("municipality", F.year("day").alias("year"))
               .agg(F.count(F.lit(1)).alias("n_days"), F.corr("no2", "traffic").alias("_r"),
                    F.stddev_pop("no2").alias("_s1"), F.stddev_pop("traffic").alias("_s2")))
    r = F.when((F.col("n_days") >= 3) & (F.col("_s1") > 0) & (F.col("_s2") > 0)
               & ~F.isnan("_r"), F.col("_r"))
    return agg.select("municipality", "year", "n_days", r.alias("r"))


# ------------------------------------------------ entry points (spark, root)

def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return (read_table(spark, root, "aq_stations"),
            read_payloads(spark, root, "aq_blocks", "station_id", "year"))


def air_stations(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the station table."""
    use_utc(spark)
    return publish(air_stations_from(read_table(spark, root, "aq_stations")),
                   output_dir(spark, "air_stations", root))


def air_measurements(spark: SparkSession, root: str) -> DataFrame:
    """All readings, through the station-year checkpoints of the air job."""
    return air_full_run(spark, root)


def air_pending_units(spark: SparkSession, root: str) -> DataFrame:
    return pending_units_from(*_tables(spark, root))


def air_failure_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the station-years without readings."""
    return publish(failure_ledger_from(*_tables(spark, root)), output_dir(spark, "air_failure_ledger", root))


def air_daily_means(spark: SparkSession, root: str) -> DataFrame:
    return air_daily_means_from(*_tables(spark, root))


def air_eight_hour_peaks(spark: SparkSession, root: str) -> DataFrame:
    return eight_hour_peaks_from_readings(_valid_readings(*_tables(spark, root)))


def air_limit_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return limit_exceedances_from(air_daily_means(spark, root))


def air_monthly_component_stats(spark: SparkSession, root: str) -> DataFrame:
    return monthly_component_stats_from(*_tables(spark, root))


def air_component_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return component_quantiles_from(*_tables(spark, root))


def air_data_capture(spark: SparkSession, root: str) -> DataFrame:
    return data_capture_from(*_tables(spark, root))


def air_traffic_correlation(spark: SparkSession, root: str) -> DataFrame:
    from nordlys.plans.traffic import daily_volume_at_offset, traffic_stations_from

    stations, blocks = _tables(spark, root)
    payloads = read_payloads(spark, root, "road_payloads", "request_id")
    points = traffic_stations_from(read_table(spark, root, "road_points"))
    return no2_traffic_correlation_from(stations, blocks, daily_volume_at_offset(payloads), points)


# -------------------------------------------------------------- job runs

def write_checkpoints(spark: SparkSession, aq_stations: DataFrame, aq_blocks: DataFrame,
                      path: str) -> None:
    """One gzip CSV per station-year, skipping station-years already written."""
    done = done_partitions(spark, path, ["id", "year"], CHECKPOINT_SCHEMA)
    if done is not None:
        aq_blocks = aq_blocks.join(done.withColumnRenamed("id", "station_id"), ["station_id", "year"], "left_anti")
    # The counting blocks of a station-year are in one task, and so are its readings.
    readings = readings_from_blocks(counting_blocks_from(aq_stations, aq_blocks), keep_year=True).select(
        "value", "qualityControlled", "component", "time", "id", F.col("year").cast("bigint"))
    write_partitioned_checkpoints(readings, path, ["id", "year"], fmt="csv", together=True)


def compact(spark: SparkSession, checkpoints: str, out: str) -> DataFrame:
    """Consolidate all checkpoints into one Parquet table and one CSV table."""
    merged = compact_checkpoints(spark, checkpoints, CHECKPOINT_SCHEMA,
                                 os.path.join(out, "readings_parquet"),
                                 os.path.join(out, "readings_csv"), ["id", "year", "time"])
    return merged.select(*READING_COLUMNS)


def air_compaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checkpoint every station-year, then rebuild the consolidated table."""
    stations, blocks = _tables(spark, root)
    out = out or output_dir(spark, "air_compaction", root)
    ckpt = os.path.join(out, "checkpoints")
    write_checkpoints(spark, stations, blocks, ckpt)
    return compact(spark, ckpt, out)


def air_readings_by_station(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All readings, stored so that those of one station and period lie in few files."""
    path = os.path.join(out or output_dir(spark, "air_readings_by_station", root), "readings")
    write_ranges(air_measurements_from(*_tables(spark, root)), path, ["id", "time", "component"])
    return spark.read.parquet(path)


def air_full_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Station table, pending station-years, checkpoints, failure ledger and
    consolidated readings. Station-years already checkpointed are skipped,
    so a run after a stop finishes the rest and a rerun changes nothing."""
    stations, blocks = _tables(spark, root)
    out = out or output_dir(spark, "air", root)
    write_parquet(air_stations_from(stations), os.path.join(out, "stations"))
    write_parquet(pending_units_from(stations, blocks), os.path.join(out, "pending_units"))
    ckpt = os.path.join(out, "checkpoints")
    write_checkpoints(spark, stations, blocks, ckpt)
    write_csv(failure_ledger_from(stations, blocks), os.path.join(out, "failure_ledger"))
    return compact(spark, ckpt, out)


# --------------------------------------------------------- station groups

CLUSTERS = 3
# Hours, weekdays and months of a station's profile.
PROFILE_PARTS = (("_h", 24), ("_d", 7), ("_m", 12))


def station_profiles(readings: DataFrame) -> DataFrame:
    """Shape of each station's concentrations: for every component, the mean
    by local hour (24 values), weekday (7) and month (12), each divided by the
    station-component mean so that only the shape remains. Missing slots
    are 1 (the mean). One row per (id, component) with ``features``, from a
    single aggregation pass over the readings."""
    from pyspark.ml.functions import array_to_vector

    local = F.from_utc_timestamp("time", "+01:00")
    valid = (readings.filter(F.col("time").isNotNull() & F.col("value").isNotNull())
                     .withColumns({"_h": F.hour(local), "_d": (F.dayofweek(local) + 5) % 7,
                                   "_m": F.month(local) - 1}))
    slots = [F.avg(F.when(F.col(part) == i, F.col("value"))).alias(f"{part}{i}")
             for part, size in PROFILE_PARTS for i in range(size)]
    agg = valid.groupBy("id", "component").agg(F.avg("value").alias("_mean"),
                                                F.count(F.lit(1)).alias("n_values"), *slots)
    names = [f"{part}{i}" for part, size in PROFILE_PARTS for i in range(size)]
    shape = F.array(*[F.coalesce(F.try_divide(F.col(n), F.when(F.col("_mean") != 0, F.col("_mean"))),
                                 F.lit(1.0)) for n in names])
    return agg.select("id", "component", "n_values", array_to_vector(shape).alias("features"))


def station_clusters_from(aq_stations: DataFrame, aq_blocks: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Group all stations with readings by the shape of their daily, weekly and
    seasonal profiles.

    A station's shape is the mean of its component shapes, weighted by reading count, so that
    stations measuring different components remain comparable. k-means
    (Spark ML, distributed) assigns each station to one of ``k`` groups.
    Returns ``id, cluster, n_components, n_values, profile``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    profiles = (station_profiles(air_measurements_from(aq_stations, aq_blocks))
                .withColumn("p", vector_to_array("features")))
    dims = sum(size for _, size in PROFILE_PARTS)
    weighted = [F.sum(F.col("p")[i] * F.col("n_values")) / F.sum("n_values") for i in range(dims)]
    per_station = (profiles.groupBy("id")
                   .agg(F.array(*weighted).alias("profile"),
                        F.count(F.lit(1)).alias("n_components"),
                        F.sum("n_values").alias("n_values"))
                   .withColumn("features", array_to_vector("profile")))
    # One row per station: cut the lineage so the k-means passes and the
    # final assignment do not recompute the readings.
    per_station = stored(per_station)
    fitted = KMeans(k=k, seed=11, predictionCol="cluster").fit(per_station)
    return fitted.transform(per_station).select(
        "id", F.col("cluster").cast("int").alias("cluster"), "n_components", "n_values", "profile")


def air_station_clusters(spark: SparkSession, root: str) -> DataFrame:
    return station_clusters_from(*_tables(spark, root))
