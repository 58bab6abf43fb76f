"""Jobs whose output is a learned estimate, checked on held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_root
from nordlys.plans import air, electricity, traffic


def _hours(spark, scale="sf0.01"):
    payloads = spark.read.parquet(f"{data_root(scale)}/road_payloads.parquet")
    return traffic.hourly_rows_from(payloads).cache()


def test_anomaly_flags_find_injected_faults(spark):
    hours = _hours(spark)
    # Made-up counter faults: every 97th known hour is multiplied by 8, and
    # every 89th hour whose slot is busy reads 0.
    h = F.xxhash64("npra_id", "time")
    faulty = (hours.withColumn("_k", F.pmod(h, F.lit(97)) == 0)
                   .withColumn("_z", F.pmod(h, F.lit(89)) == 0)
                   .withColumn("volume", F.when(F.col("volume").isNull(), None)
                               .when(F.col("_k"), F.col("volume") * 8 + 200)
                               .when(F.col("_z"), F.lit(0)).otherwise(F.col("volume"))))
    # Hours reported with volume 0 and coverage 0 are outages already in the
    # landed data; they count as faults, not as clean hours.
    faulty = faulty.withColumn("_z", F.col("_z") | ((F.col("volume") == 0) & (F.col("coverage") == 0)))
    flags = traffic.anomaly_flags_from_hours(faulty).join(
        faulty.select("npra_id", "time", "_k", "_z"), ["npra_id", "time"])
    stats = flags.agg(
        F.sum(F.when(F.col("_k"), F.col("flagged").cast("int"))).alias("hit"),
        F.sum(F.col("_k").cast("int")).alias("spikes"),
        F.sum(F.when(~F.col("_k") & ~F.col("_z"), F.col("flagged").cast("int"))).alias("false"),
        F.sum((~F.col("_k") & ~F.col("_z")).cast("int")).alias("clean")).first()
    assert stats.spikes > 20
    assert stats.hit / stats.spikes >= 0.9
    assert stats.false / stats.clean <= 0.01


def test_imputation_beats_point_mean_on_held_out_hours(spark):
    hours = _hours(spark).select("npra_id", "time", "volume")
    stations = traffic.traffic_stations(spark, data_root("sf0.01"))
    held = F.pmod(F.xxhash64("npra_id", "time"), F.lit(10)) == 0
    masked = hours.withColumn("_held", held & F.col("volume").isNotNull())
    truth = masked.filter("_held").select("npra_id", "time", F.col("volume").alias("truth"))
    inp = masked.withColumn("volume", F.when(F.col("_held"), None).otherwise(F.col("volume"))) \
        .drop("_held")
    filled = traffic.volume_imputation_from_hours(inp, stations)
    point_mean = inp.groupBy("npra_id").agg(F.avg("volume").alias("pm"))
    scored = truth.join(filled, ["npra_id", "time"]).join(point_mean, "npra_id")
    res = scored.agg(F.avg(F.abs(F.col("volume_imputed") - F.col("truth"))).alias("mae"),
                     F.avg(F.abs(F.col("pm") - F.col("truth"))).alias("base"),
                     F.count(F.lit(1)).alias("n")).first()
    assert res.n > 100
    assert res.mae < 0.6 * res.base
    observed = filled.filter(F.col("method") == "observed")
    assert observed.filter(F.col("volume_imputed") != F.col("volume")).count() == 0


def test_load_model_scores_every_point(spark):
    root = data_root("sf0.1")
    scored = electricity.load_forecast_model(spark, root).cache()
    actual = electricity.total_load(spark, root).filter(F.col("Actual").isNotNull()).count()
    assert scored.count() == actual
    res = scored.groupBy("split").agg(
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("base")).collect()
    by = {r.split: r for r in res}
    assert set(by) == {"train", "test"}
    assert all(math.isfinite(r.mae) for r in res)
    assert by["test"].mae < 1.3 * by["test"].base


def test_station_clusters_cover_stations(spark):
    root = data_root("sf0.1")
    out = air.air_station_clusters(spark, root).collect()
    assert len(out) >= 3
    assert {r.cluster for r in out} <= {0, 1, 2}
    assert len({r.id for r in out}) == len(out)
    assert all(len(r.profile) == 43 for r in out)


def test_load_model_learns_a_daily_pattern(spark):
    """Made-up load with a clear daily curve: the zone mean cannot follow it."""
    load = spark.sql("""
        SELECT 'Z' AS bzn, timestamp '2023-01-01' + make_interval(0, 0, 0, 0, cast(id AS int)) AS datetime,
               cast(null AS double) AS DayAhead, 1000 + 300 * sin(pi() * (id % 24) / 12) + id % 7 AS Actual
        FROM range(24 * 60)""")
    scored = electricity.load_forecast_model_from(load).filter("split = 'test'")
    res = scored.agg(F.avg(F.abs("error")).alias("mae"),
                     F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("base")).first()
    assert res.mae < 0.3 * res.base


def test_stations_with_the_same_day_shape_share_a_cluster(spark):
    """Made-up stations that peak in the morning, in the evening, or at night,
    one of them with a single day of readings."""
    stations = spark.range(9).selectExpr("id", "'2023-01-01T00:00:00Z' AS firstMeasurment",
                                         "'2023-12-31T00:00:00Z' AS lastMeasurment", *[
        f"cast(null AS {t}) AS {c}" for c, t in [
            ("station", "string"), ("zone", "string"), ("municipality", "string"), ("area", "string"),
            ("eoi", "string"), ("type", "string"), ("latitude", "double"), ("longitude", "double"),
            ("timestep", "int"), ("isVisible", "boolean")]])
    blocks = spark.sql("""
        SELECT id AS station_id, 2023 AS year, timestamp '2024-01-01' AS fetched_at, 'NO2' AS component,
               transform(sequence(0, if(id = 8, 23, 24 * 20 - 1)), h -> named_struct(
                   'fromTime', date_format(timestamp '2023-02-01' + make_interval(0, 0, 0, 0, h), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                   'toTime', cast(null AS string),
                   'value', cast(if(h % 24 BETWEEN (id % 3) * 8 AND (id % 3) * 8 + 3, 50, 5) AS double),
                   'qualityControlled', true)) AS `values`
        FROM range(9)""")
    groups = {r.id: r.cluster for r in air.station_clusters_from(stations, blocks).collect()}
    assert len(groups) == 9 and len(set(groups.values())) == 3
    assert all(groups[i] == groups[i % 3] for i in groups)
