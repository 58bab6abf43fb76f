"""Road-traffic jobs: the counting-point dimension, hourly volumes (total and
by vehicle length), request planning, gap handling and traffic indicators.

Hourly rows come from landed GraphQL responses. A response counts when its
status is 200 and its body is well-formed JSON. Each (point, hour) is taken
from the earliest landing that reports it, so later re-downloads never
change a loaded hour. Hours are UTC instants; the local date and clock time
of an hour are the ones written in its ``from`` text (Norwegian time, with
the summer-time offset).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.functions import count_where, day_at_offset, format_hour_at_offset, \
    local_date_of_iso, local_wall_time_of_iso, parse_timestamp, safe_ratio
from nordlys.operators.payloads import LONG_RANGE, SHORT_RANGE, edges_type, first_landing_per_hour, \
    length_rows, parse_traffic, response_rows, traffic_edges
from nordlys.operators.relational import global_rank, pick_per_key
from nordlys.operators.timeseries import chunk_intervals, interpolate_linear
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import kept_table, merge_partitions, publish, read_payloads, read_table, table_exists, \
    write_csv, write_parquet, write_partitions

AS_OF = "2025-01-01 00:00:00"
WINDOW_HOURS = 100
RESUME_AFTER = 100

STATION_COLUMNS = ["id", "npra_id", "name", "municipality", "road_ref", "lat", "lon",
                   "firsttime", "lasthour", "lastday", "bike", "periodic", "retired", "tempout"]


# --------------------------------------------------------------- stations

def traffic_stations_from(road_points: DataFrame) -> DataFrame:
    """Flatten the point listing into the station dimension.

    Repeated listings collapse to the one with the smallest ``listed_pos``;
    ``id`` is the 0-based rank of ``listed_pos`` among the kept points.
    """
    kept = pick_per_key(road_points, ["id"], ["listed_pos"], latest=False)
    loc, span = F.col("location"), F.col("dataTimeSpan")
    flat = kept.select(
        F.col("listed_pos"),
        F.col("id").alias("npra_id"),
        F.col("name"),
        loc["municipality"]["number"].cast("int").alias("municipality"),
        loc["roadReference"]["shortForm"].alias("road_ref"),
        loc["coordinates"]["latLon"]["lat"].alias("lat"),
        loc["coordinates"]["latLon"]["lon"].alias("lon"),
        parse_timestamp(span["firstData"]).alias("firsttime"),
        parse_timestamp(span["latestData"]["volumeByHour"]).alias("lasthour"),
        parse_timestamp(span["latestData"]["volumeByDay"]).alias("lastday"),
        F.col("trafficRegistrationType").eqNullSafe("BICYCLE").alias("bike"),
        F.col("registrationFrequency").eqNullSafe("PERIODIC").alias("periodic"),
        F.col("operationalStatus").eqNullSafe("RETIRED").alias("retired"),
        F.col("operationalStatus").eqNullSafe("TEMPORARILY_OUT_OF_SERVICE").alias("tempout"),
    )
    return global_rank(flat, "listed_pos", "id").select(*STATION_COLUMNS)


# ---------------------------------------------------------- hourly tables

def hourly_rows_from(road_payloads: DataFrame, with_lengths: bool = False) -> DataFrame:
    """Hourly rows ``npra_id, time, volume, coverage, from_text[, lengths]``,
    each from the earliest counting landing of that hour."""
    edges = traffic_edges(road_payloads, with_lengths)
    return first_landing_per_hour(edges).drop("request_id", "fetched_at", "pos")


def traffic_volume_from(road_payloads: DataFrame) -> DataFrame:
    return hourly_rows_from(road_payloads).select("npra_id", "time", "volume", "coverage")


def traffic_volume_by_length_from(road_payloads: DataFrame) -> DataFrame:
    hours = hourly_rows_from(road_payloads, with_lengths=True)
    return length_rows(hours).select("npra_id", "time", "length", "volume", "coverage")


# ------------------------------------------------------ request planning

def request_windows_from(stations: DataFrame, as_of: str = AS_OF,
                         hours: int = WINDOW_HOURS) -> DataFrame:
    """Cut each point's ``[firsttime, lasthour or as_of)`` into request windows."""
    end = F.coalesce(F.col("lasthour"), F.to_timestamp(F.lit(as_of)))
    starts = stations.filter(F.col("firsttime").isNotNull()).select(
        "npra_id", F.explode(chunk_intervals(F.col("firsttime"), end, hours)).alias("window_start"))
    w_end = F.col("window_start") + F.expr(f"INTERVAL {hours} HOURS")
    return starts.select("npra_id", "window_start", w_end.alias("window_end"),
                         format_hour_at_offset(F.col("window_start")).alias("window_from"),
                         format_hour_at_offset(w_end).alias("window_to"))


def pending_windows_from(windows: DataFrame, road_payloads: DataFrame) -> DataFrame:
    """Windows that still lack a usable landed response.

    A landing is usable when its status is 200 and its body well-formed JSON
    (an empty edge list still counts as done).
    """
    landed = parse_traffic(road_payloads.select("npra_id", "window_from", "status", "body")
                           .filter(F.col("status") == 200))
    return unsettled_windows(windows, landed.filter(F.col("well_formed")))


def unsettled_windows(windows: DataFrame, usable: DataFrame) -> DataFrame:
    """Windows without any of the ``usable`` landings (npra_id, window_from)."""
    done = usable.select("npra_id", parse_timestamp("window_from").alias("window_start"))
    return (windows.join(done, ["npra_id", "window_start"], "left_anti")
                   .select("npra_id", "window_start", "window_end"))


def resume_slice_from(stations: DataFrame, n: int = RESUME_AFTER) -> DataFrame:
    """Eligible points (with a first data time) after the first ``n`` by id."""
    eligible = stations.filter(F.col("firsttime").isNotNull()).select("id", "npra_id")
    ranked = global_rank(eligible, "id", "_pos")
    return ranked.filter(F.col("_pos") >= n).select("id", "npra_id")


# --------------------------------------------------------------- gaps

def hourly_complete_from(road_payloads: DataFrame) -> DataFrame:
    return hourly_complete_from_hours(traffic_volume_from(road_payloads))


def hourly_complete_from_hours(hours: DataFrame) -> DataFrame:
    """Each point's hours on a complete hourly spine; missing hours are explicit.

    Every hour brings along the missing ones up to the point's next hour, so
    the hourly rows are computed once. The window holds the hours of one point.
    """
    step = F.expr("INTERVAL 1 HOUR")
    following = F.lead("time").over(Window.partitionBy("npra_id").orderBy("time"))
    own = F.struct("time", "volume", "coverage", F.lit(True).alias("present"))
    missing = F.when(F.col("_next") > F.col("time") + step, F.transform(
        F.sequence(F.col("time") + step, F.col("_next") - step, step),
        lambda t: F.struct(t.alias("time"), F.lit(None).cast("bigint").alias("volume"),
                           F.lit(None).cast("double").alias("coverage"), F.lit(False).alias("present"))))
    return (hours.select("npra_id", "time", "volume", "coverage", following.alias("_next"))
                 .select("npra_id", F.inline(F.concat(F.array(own), F.coalesce(missing, F.array())))))


def gap_interpolation_from(road_payloads: DataFrame) -> DataFrame:
    return gap_interpolation_from_hours(traffic_volume_from(road_payloads))


def gap_interpolation_from_hours(hours: DataFrame) -> DataFrame:
    """Linear interpolation of missing hourly volumes between known hours."""
    complete = hourly_complete_from_hours(hours)
    filled = interpolate_linear(complete, ["npra_id"], "time", "volume", "volume_filled",
                                x_numeric=F.unix_seconds(F.col("time")))
    return filled.select("npra_id", "time", "volume", "volume_filled")


def month_outages_from_hours(hours: DataFrame) -> DataFrame:
    """One row per point and UTC month of its hourly rows.

    An hour counts when its row has a volume and a coverage other than 0.
    ``gaps`` are the outages between two counted hours of the month. Counted
    hours at either end, ``first_good`` and ``last_good``, and the month's whole
    extent, ``first_hour`` and ``last_hour``, let ``join_month_outages`` find the
    outages that reach beyond the month.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    good = F.when(F.col("volume").isNotNull() & ~F.col("coverage").eqNullSafe(0.0), F.col("time"))
    following = F.min(good).over(Window.partitionBy("npra_id", "month").orderBy(F.col("time").desc())
                                       .rowsBetween(Window.unboundedPreceding, -1))
    rows = hours.select("npra_id", "time", F.date_format("time", "yyyy-MM").alias("month"), "volume", "coverage") \
        .select("npra_id", "month", "time", good.alias("_good"), following.alias("_next"))
    gap = F.struct((F.col("_good") + hour).alias("outage_start"), F.col("_next").alias("outage_end"))
    return rows.groupBy("npra_id", "month").agg(
        F.min("time").alias("first_hour"), F.max("time").alias("last_hour"),
        F.min("_good").alias("first_good"), F.max("_good").alias("last_good"),
        F.collect_list(F.when(F.col("_next") > F.col("_good") + hour, gap)).alias("gaps"))


def join_month_outages(months: DataFrame) -> DataFrame:
    """Every unbroken run of hours in which a counting point was out.

    Between two months with counted hours lies one more gap; outages before the
    first and after the last counted hour end with the point's hourly rows. The
    window sees one row per month of a point.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    extent = months.groupBy("npra_id").agg((F.min("first_hour") - hour).alias("_before"),
                                           (F.max("last_hour") + hour).alias("_after"))
    counted = (months.select("npra_id", F.col("first_good").alias("_from"), F.col("last_good").alias("_to"))
                     .where("_from is not null")
                     .unionByName(extent.select("npra_id", F.col("_before").alias("_from"), F.col("_before").alias("_to")))
                     .unionByName(extent.select("npra_id", F.col("_after").alias("_from"), F.col("_after").alias("_to"))))
    following = F.lead("_from").over(Window.partitionBy("npra_id").orderBy("_from"))
    between = counted.select("npra_id", (F.col("_to") + hour).alias("outage_start"), following.alias("outage_end")) \
        .where("outage_end > outage_start")
    hours = (F.unix_seconds("outage_end") - F.unix_seconds("outage_start")) / 3600
    return (months.select("npra_id", F.inline("gaps")).unionByName(between)
                  .withColumn("hours", hours.cast("bigint")))


def outages_from_hours(hours: DataFrame) -> DataFrame:
    """Outages ``npra_id, outage_start, outage_end, hours`` of hourly rows."""
    return join_month_outages(month_outages_from_hours(hours))


def payload_rerun_audit_from(road_payloads: DataFrame) -> DataFrame:
    """Request windows landed more than once, and whether the bodies differ.

    Bodies are compared through their SHA-256 digest, so the shuffle carries
    32 bytes per landing instead of the body.
    """
    landed = parse_traffic(road_payloads.select("npra_id", "window_from", "fetched_at",
                                                "status", "body"))
    usable = (F.col("status") == 200) & F.col("well_formed")
    return (landed.groupBy("npra_id", "window_from")
                  .agg(F.count(F.lit(1)).alias("landings"),
                       count_where(usable).alias("usable"),
                       F.count_distinct(F.when(usable, F.sha2("body", 256))).alias("distinct_bodies"),
                       F.min("fetched_at").alias("first_fetched"),
                       F.max("fetched_at").alias("last_fetched"))
                  .filter(F.col("landings") > 1))


# -------------------------------------------------------------- indicators

def _local_hours(hours: DataFrame) -> DataFrame:
    """Hourly rows with the local date written in their ``from`` text."""
    return hours.withColumn("day", local_date_of_iso("from_text"))


def daily_totals_from_hours(hours: DataFrame) -> DataFrame:
    """Daily totals from hourly rows carrying ``from_text``."""
    return (hours.withColumn("day", local_date_of_iso("from_text"))
                 .groupBy("npra_id", "day")
                 .agg(F.count(F.lit(1)).alias("hours"),
                      F.sum("volume").cast("bigint").alias("volume"),
                      count_where(F.col("coverage") == 1.0).alias("hours_full")))


def daily_totals_from(road_payloads: DataFrame) -> DataFrame:
    return daily_totals_from_hours(hourly_rows_from(road_payloads))


def _hours_in_local_day(day) -> F.Column:
    """23, 24 or 25: European summer time starts/ends on the last Sundays of
    March/October at 01:00 UTC."""
    last_sunday = (F.dayofweek(day) == 1) & (F.dayofmonth(day) > 24)
    return (F.when((F.month(day) == 3) & last_sunday, F.lit(23))
             .when((F.month(day) == 10) & last_sunday, F.lit(25))
             .otherwise(F.lit(24)))


def aadt_from(road_payloads: DataFrame) -> DataFrame:
    return aadt_from_hours(hourly_rows_from(road_payloads))


def aadt_from_hours(hourly: DataFrame) -> DataFrame:
    """Annual average daily traffic over complete local days."""
    hours = _local_hours(hourly)
    good = F.col("volume").isNotNull() & (F.col("coverage") == 1.0)
    days = (hours.groupBy("npra_id", "day")
                 .agg(count_where(good).alias("good"), F.count(F.lit(1)).alias("n"),
                      F.sum("volume").alias("volume")))
    complete = days.filter((F.col("good") == _hours_in_local_day(F.col("day")))
                           & (F.col("n") == F.col("good")))
    return (complete.groupBy("npra_id", F.year("day").alias("year"))
                    .agg(F.count(F.lit(1)).alias("n_days"), F.avg("volume").alias("aadt")))


def heavy_vehicle_share_from(road_payloads: DataFrame) -> DataFrame:
    return heavy_vehicle_share_from_lengths(length_rows(hourly_rows_from(road_payloads,
                                                                         with_lengths=True)))


def heavy_vehicle_share_from_lengths(rows: DataFrame) -> DataFrame:
    """Monthly share of vehicles of 5.6 m and over (complementary ranges only).

    ``rows`` are length-range rows with ``npra_id, time, from_text, length,
    volume``."""
    two = rows.filter(F.col("length").isin(SHORT_RANGE, LONG_RANGE))
    per_hour = (two.groupBy("npra_id", "time", "from_text")
                   .agg(F.sum(F.when(F.col("length") == SHORT_RANGE, F.col("volume"))).alias("s"),
                        F.sum(F.when(F.col("length") == LONG_RANGE, F.col("volume"))).alias("l"))
                   .filter(F.col("s").isNotNull() & F.col("l").isNotNull()))
    month = F.trunc(local_date_of_iso("from_text"), "month")
    agg = (per_hour.groupBy("npra_id", month.alias("month"))
                   .agg(F.count(F.lit(1)).alias("n_hours"),
                        F.sum("s").cast("bigint").alias("short_volume"),
                        F.sum("l").cast("bigint").alias("long_volume")))
    return agg.withColumn("share", safe_ratio("long_volume",
                                              F.col("short_volume") + F.col("long_volume")))


def per_capita_from(road_points: DataFrame, road_payloads: DataFrame,
                    region_cells: DataFrame) -> DataFrame:
    return per_capita_from_hours(traffic_stations_from(road_points),
                                 hourly_rows_from(road_payloads), region_cells)


def per_capita_from_hours(stations: DataFrame, hourly: DataFrame,
                          region_cells: DataFrame) -> DataFrame:
    """Yearly traffic volume per municipality against its population."""
    stations = (stations.filter(F.col("municipality").isNotNull())
                .select("npra_id", F.lpad(F.col("municipality").cast("string"), 4, "0").alias("code")))
    hours = _local_hours(hourly).withColumn("year", F.year("day"))
    per_point = (hours.groupBy("npra_id", "year").agg(F.sum("volume").alias("v"))
                      .join(stations, "npra_id", "inner"))
    traffic = per_point.groupBy("code", "year").agg(
        F.sum("v").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("n_points"))
    population = (region_cells.filter(F.col("table_id") == "07459")
                  .select(F.col("Region").alias("code"),
                          F.col("Tid").try_cast("int").alias("year"),
                          F.when(F.col("value").rlike(r"^\s*[+-]?[0-9]+\s*$"),
                                 F.trim("value").try_cast("bigint")).alias("value"))
                  .groupBy("code", "year").agg(F.sum("value").alias("population")))
    return (traffic.join(population, ["code", "year"], "left")
                   .select("code", "year", "volume", "n_points",
                           F.col("population").cast("bigint").alias("population"),
                           safe_ratio("volume", "population").alias("volume_per_capita")))


def region_totals_from(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Monthly totals of every point, municipality, county and the country.

    Hours are first added up per point and month, so the four levels are formed
    from one small table. The grouping tells a missing code (points without a
    municipality, kept as a municipality and county of their own) from a total.
    """
    monthly = (_local_hours(hourly).groupBy("npra_id", F.trunc("day", "month").alias("month"))
               .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("hours")))
    code = F.lpad(F.col("municipality").cast("string"), 4, "0")
    where = stations.select("npra_id", F.substring(code, 1, 2).alias("county"), code.alias("municipality"))
    month, county, municipality, point = (F.col(c) for c in ("month", "county", "municipality", "npra_id"))
    level = (F.when(F.grouping("county") == 1, "country").when(F.grouping("municipality") == 1, "county")
              .when(F.grouping("npra_id") == 1, "municipality").otherwise("point"))
    return (monthly.join(where, "npra_id", "left")
            .groupingSets([[month], [month, county], [month, county, municipality],
                           [month, county, municipality, point]], month, county, municipality, point)
            .agg(level.alias("level"), F.sum("volume").cast("bigint").alias("volume"),
                 F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("n_points"))
            .select("level", "month", "county", "municipality", "npra_id", "volume", "hours", "n_points"))


def hourly_quantiles_from(road_payloads: DataFrame) -> DataFrame:
    return hourly_quantiles_from_hours(hourly_rows_from(road_payloads))


def hourly_quantiles_from_hours(hourly: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of hourly volume.

    ``percentile_approx`` at accuracy 1000 bounds the rank error by 0.1% of
    the group size; it aggregates partially on the map side, so large groups
    are merged from sketches instead of being sorted in one task.
    """
    hours = _local_hours(hourly).filter(F.col("volume").isNotNull())
    return (hours.groupBy("npra_id", F.year("day").alias("year"))
                 .agg(F.count(F.lit(1)).alias("n_hours"),
                      F.percentile_approx("volume", 0.5, 1000).cast("bigint").alias("p50"),
                      F.percentile_approx("volume", 0.95, 1000).cast("bigint").alias("p95")))


def distinct_points_approx_from(road_points: DataFrame, road_payloads: DataFrame) -> DataFrame:
    return distinct_points_from_hours(traffic_stations_from(road_points),
                                      hourly_rows_from(road_payloads))


def distinct_points_from_hours(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Approximate distinct reporting points per municipality and month.

    HLL++ at 2% relative standard deviation keeps the 5% bound at 2.5 sigma
    with a 4096-register sketch per group; small counts use linear counting,
    which is exact in practice.
    """
    stations = (stations.filter(F.col("municipality").isNotNull())
                .select("npra_id", F.lpad(F.col("municipality").cast("string"), 4, "0").alias("code")))
    hours = (_local_hours(hourly).filter(F.col("volume").isNotNull())
             .select("npra_id", F.trunc("day", "month").alias("month")))
    return (hours.join(stations, "npra_id", "inner")
                 .groupBy("code", "month")
                 .agg(F.approx_count_distinct("npra_id", 0.02).alias("points_approx")))


def completeness_from(road_payloads: DataFrame) -> DataFrame:
    return completeness_from_hours(hourly_rows_from(road_payloads))


def completeness_from_hours(hours: DataFrame) -> DataFrame:
    """Span of each point's hourly data and the share of its hours present."""
    agg = hours.groupBy("npra_id").agg(F.min("time").alias("first_time"),
                                       F.max("time").alias("last_time"),
                                       F.count(F.lit(1)).alias("hours_present"))
    span = ((F.unix_seconds("last_time") - F.unix_seconds("first_time")) / 3600).cast("bigint") + 1
    return (agg.withColumn("hours_span", span)
               .withColumn("share", safe_ratio("hours_present", "hours_span")))


def weekly_profile_from(road_payloads: DataFrame) -> DataFrame:
    return weekly_profile_from_hours(hourly_rows_from(road_payloads))


def weekly_profile_from_hours(hourly: DataFrame) -> DataFrame:
    """Mean hourly volume by local weekday (1 = Monday) and clock hour."""
    hours = hourly.filter(F.col("volume").isNotNull())
    wall = local_wall_time_of_iso("from_text")
    staged = hours.select("npra_id", "volume",
                          F.year(wall).alias("year"),
                          ((F.dayofweek(wall) + 5) % 7 + 1).alias("weekday"),
                          F.hour(wall).alias("hour"))
    return (staged.groupBy("npra_id", "year", "weekday", "hour")
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("volume").alias("mean_volume")))


def daily_volume_at_offset(road_payloads: DataFrame) -> DataFrame:
    return daily_volume_from_hours(hourly_rows_from(road_payloads))


def daily_volume_from_hours(hourly: DataFrame) -> DataFrame:
    """Daily sum of non-null volume per point, days at UTC+01:00."""
    hours = hourly.filter(F.col("volume").isNotNull())
    return (hours.groupBy("npra_id", day_at_offset("time").alias("day"))
                 .agg(F.sum("volume").alias("volume")))


# ------------------------------------------------ entry points (spark, root)

def _stations(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return traffic_stations_from(read_table(spark, root, "road_points"))


def _landed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_payloads(spark, root, "road_payloads", "request_id")


def traffic_stations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return the station table."""
    return publish(_stations(spark, root), os.path.join(out or output_dir(spark, "traffic_stations", root)))


def traffic_volume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add landed hours to the hourly table and return it."""
    return load_hourly_tables(spark, root, out or output_dir(spark, "traffic_hours", root))[0]


def traffic_volume_by_length(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add landed hours to the length-range table and return it."""
    return load_hourly_tables(spark, root, out or output_dir(spark, "traffic_hours", root))[1]


def traffic_request_windows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return request_windows_from(_stations(spark, root))


def traffic_pending_windows(spark: SparkSession, root: str) -> DataFrame:
    return pending_windows_from(traffic_request_windows(spark, root), _landed(spark, root))


def traffic_resume_slice(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return resume_slice_from(_stations(spark, root))


def traffic_hourly_complete(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return hourly_complete_from(read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return gap_interpolation_from(read_payloads(spark, root, "road_payloads", "request_id"))


def payload_rerun_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return payload_rerun_audit_from(read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return daily_totals_from(read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_aadt(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return aadt_from(read_payloads(spark, root, "road_payloads", "request_id"))


def heavy_vehicle_share(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return heavy_vehicle_share_from(read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_region_totals(spark: SparkSession, root: str) -> DataFrame:
    return region_totals_from(_stations(spark, root), hourly_rows_from(_landed(spark, root)))


def traffic_per_capita(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return per_capita_from(read_table(spark, root, "road_points"),
                           read_payloads(spark, root, "road_payloads", "request_id"),
                           read_table(spark, root, "region_cells"))


def traffic_hourly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return hourly_quantiles_from(read_payloads(spark, root, "road_payloads", "request_id"))


def distinct_points_approx(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return distinct_points_approx_from(read_table(spark, root, "road_points"),
                                       read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_completeness(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return completeness_from(read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return weekly_profile_from(read_payloads(spark, root, "road_payloads", "request_id"))


# --------------------------------------------------------------- job run

def load_hourly_tables(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Load landed responses that are not loaded yet; return the hourly totals
    and the length-range rows.

    ``landings`` records every response already taken in and whether it was
    usable; only new ones are parsed, once. The hourly table keeps the landing
    that each hour comes from, so an earlier landing that arrives later still
    replaces it. It also keeps the hour's ``from`` text, so the ``*_from_hours``
    indicators run on it. Both tables are partitioned by month, and only the
    months that new responses touch are rewritten. The record is written last:
    after a stop in between, the same responses are taken again and change nothing.
    """
    totals_path, lengths_path, landings_path = (
        os.path.join(out, name) for name in ("hourly_volume", "hourly_volume_by_length", "landings"))
    landed = _landed(spark, root).select("request_id", "npra_id", "window_from", "fetched_at", "status", "body")
    if table_exists(spark, landings_path):
        landed = landed.join(spark.read.parquet(landings_path).select("request_id"), "request_id", "left_anti")
    usable = ((F.col("status") == 200) & F.col("well_formed")).alias("usable")
    month = F.date_format("time", "yyyy-MM")
    parsed = parse_traffic(landed, edges_type(with_lengths=True)).select("*", usable)
    rows = kept_table(response_rows(parsed, with_lengths=True, keep=("window_from", "usable")),
                      os.path.join(out, "new_responses"))
    hours = rows.filter(F.col("time").isNotNull()).drop("window_from", "usable").withColumn("month", month)
    length_table = lambda h: length_rows(h).withColumn("month", month)
    merged = merge_partitions(hours, totals_path, "month", first_landing_per_hour, deals=True)
    if merged is not None:
        write_partitions(length_table(merged), lengths_path, "month")
    elif not table_exists(spark, totals_path):
        write_parquet(hours.limit(0), totals_path)
        write_parquet(length_table(hours).limit(0), lengths_path)
    responses = rows.filter(F.coalesce("pos", F.lit(0)) == 0)
    write_parquet(responses.select("request_id", "npra_id", "window_from", "usable"), landings_path, mode="append")
    read = lambda path, like: spark.read.schema(like.drop("month").schema).parquet(path)
    return (read(totals_path, hours).select("npra_id", "time", "volume", "coverage"),
            read(lengths_path, length_table(hours)).select("npra_id", "time", "length", "volume", "coverage"))


def traffic_full_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh stations, load both hourly tables and plan what is left to fetch.

    Writes the station table (with its id), the request windows, the hourly
    totals and length-range rows, their CSV exports, and the windows that
    still lack a usable response, from which the next download resumes.
    Responses of earlier runs are not parsed again: a rerun on the same input
    changes nothing, a run after more responses land gives what one run over
    all of them gives. Returns the hourly total table.
    """
    use_utc(spark)
    out = out or output_dir(spark, "traffic", root)
    stations = publish(_stations(spark, root), os.path.join(out, "stations"))
    write_parquet(request_windows_from(stations), os.path.join(out, "request_windows"))
    windows = spark.read.parquet(os.path.join(out, "request_windows"))
    totals, lengths = load_hourly_tables(spark, root, out)
    usable = spark.read.parquet(os.path.join(out, "landings")).where("usable")
    write_parquet(unsettled_windows(windows, usable), os.path.join(out, "pending_windows"))
    # Labels such as "[5.6,7.6)" contain the separator and are quoted.
    write_csv(totals, os.path.join(out, "csv", "hourly_volume"))
    write_csv(lengths, os.path.join(out, "csv", "hourly_volume_by_length"))
    return totals


# ------------------------------------------------------ learned patterns

ANOMALY_SCORE = 6.0
STUCK_MIN_EXPECTED = 50


def _local_slots(hours: DataFrame) -> DataFrame:
    wall = local_wall_time_of_iso("from_text")
    return hours.withColumn("weekday", ((F.dayofweek(wall) + 5) % 7 + 1)) \
                .withColumn("hour", F.hour(wall))


def weekly_pattern(hours: DataFrame) -> DataFrame:
    """Robust normal level per point, local weekday and hour: the median
    volume and the median absolute deviation from it (both by sketch)."""
    slots = _local_slots(hours.filter(F.col("volume").isNotNull()))
    med = (slots.groupBy("npra_id", "weekday", "hour")
                .agg(F.percentile_approx("volume", 0.5, 1000).alias("expected")))
    dev = (slots.join(med, ["npra_id", "weekday", "hour"])
                .withColumn("_d", F.abs(F.col("volume") - F.col("expected")))
                .groupBy("npra_id", "weekday", "hour")
                .agg(F.percentile_approx("_d", 0.5, 1000).alias("mad")))
    return med.join(dev, ["npra_id", "weekday", "hour"])


def anomaly_flags_from_hours(hours: DataFrame, threshold: float = ANOMALY_SCORE,
                             stuck_min: int = STUCK_MIN_EXPECTED) -> DataFrame:
    """Score each hourly count against its point's weekly pattern.

    ``score`` is the distance from the slot median in robust standard
    deviations: 1.4826 x MAD, but at least the square root of the median
    (the counting noise of a Poisson count) and at least 1 vehicle, so that
    a very regular slot is not flagged for ordinary variation. An hour is
    flagged when
    the score exceeds ``threshold``, or when it reads 0 where the slot
    normally carries at least ``stuck_min`` vehicles (a stuck counter).
    """
    slots = _local_slots(hours.filter(F.col("volume").isNotNull()))
    scored = slots.join(weekly_pattern(hours), ["npra_id", "weekday", "hour"])
    spread = F.greatest(F.col("mad") * 1.4826, F.sqrt(F.col("expected")), F.lit(1.0))
    score = F.abs(F.col("volume") - F.col("expected")) / spread
    flag = (score > threshold) | ((F.col("volume") == 0) & (F.col("expected") >= stuck_min))
    return scored.select("npra_id", "time", "weekday", "hour", "volume", "expected",
                         F.col("mad").cast("double").alias("mad"), score.alias("score"),
                         flag.alias("flagged"))


def anomaly_flags_from(road_payloads: DataFrame) -> DataFrame:
    return anomaly_flags_from_hours(stored(hourly_rows_from(road_payloads)))


def volume_imputation_from_hours(hours: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill missing hourly volumes from similar hours and neighbouring points.

    On each point's complete hourly spine a missing hour gets the point's
    weekly profile (mean volume of that local weekday and hour) scaled by a
    day factor: the ratio of observed volume to profile volume over the
    observed hours of the same local day. When the day has no observed hour,
    the mean day factor of the other points in the same municipality on
    that day is used, else 1. Observed volumes are kept as they are.
    ``method`` says which source filled the hour.
    """
    local = F.from_utc_timestamp("time", "Europe/Oslo")
    complete = hourly_complete_from_hours(hours.withColumn("coverage", F.lit(None).cast("double")))
    grid = stored(complete.select("npra_id", "time", "volume")
                  .withColumn("day", F.to_date(local))
                  .withColumn("weekday", ((F.dayofweek(local) + 5) % 7 + 1))
                  .withColumn("hour", F.hour(local)))
    profile = (grid.filter(F.col("volume").isNotNull())
                   .groupBy("npra_id", "weekday", "hour").agg(F.avg("volume").alias("profile")))
    grid = grid.join(profile, ["npra_id", "weekday", "hour"], "left")
    obs = grid.filter(F.col("volume").isNotNull() & F.col("profile").isNotNull())
    day_factor = (obs.groupBy("npra_id", "day")
                     .agg(F.try_divide(F.sum("volume").cast("double"), F.sum("profile"))
                          .alias("day_factor")))
    muni = (stations.filter(F.col("municipality").isNotNull())
            .select("npra_id", "municipality"))
    muni_factor = (day_factor.join(muni, "npra_id")
                   .groupBy("municipality", "day").agg(F.avg("day_factor").alias("muni_factor"),
                                                       F.count(F.lit(1)).alias("muni_n")))
    staged = (grid.join(day_factor, ["npra_id", "day"], "left")
                  .join(muni, "npra_id", "left")
                  .join(muni_factor, ["municipality", "day"], "left"))
    own_point_only = F.col("muni_n") == 1
    neighbour = F.when(F.col("day_factor").isNull() & ~own_point_only, F.col("muni_factor"))
    factor = F.coalesce(F.col("day_factor"), neighbour, F.lit(1.0))
    method = (F.when(F.col("volume").isNotNull(), F.lit("observed"))
               .when(F.col("profile").isNull(), F.lit("none"))
               .when(F.col("day_factor").isNotNull(), F.lit("profile_day"))
               .when(neighbour.isNotNull(), F.lit("profile_neighbours"))
               .otherwise(F.lit("profile")))
    filled = F.when(F.col("volume").isNotNull(), F.col("volume").cast("double")) \
        .otherwise(F.col("profile") * factor)
    return staged.select("npra_id", "time", "volume", filled.alias("volume_imputed"),
                         method.alias("method"))


def volume_imputation_from(road_points: DataFrame, road_payloads: DataFrame) -> DataFrame:
    hours = hourly_rows_from(road_payloads)
    return volume_imputation_from_hours(hours.select("npra_id", "time", "volume"),
                                        traffic_stations_from(road_points))


def traffic_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return anomaly_flags_from(read_payloads(spark, root, "road_payloads", "request_id"))


def traffic_volume_imputation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return volume_imputation_from(read_table(spark, root, "road_points"),
                                  read_payloads(spark, root, "road_payloads", "request_id"))
