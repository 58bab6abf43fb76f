"""Jobs that put several feeds side by side: the municipality-year research
panel, air quality next to road traffic, and the catalogue of all datasets."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.functions import clean_int, year_start
from nordlys.operators.crosswalk import apply_crosswalk
from nordlys.operators.intervals import join_overlapping
from nordlys.operators.nearest import nearest_place, valid_place
from nordlys.operators.payloads import edge_rows, edges_type, first_landing_per_hour, length_rows, parse_market, \
    parse_traffic
from nordlys.plans import air, electricity, statistics, traffic
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import kept_table, publish, read_payloads, read_table


# ------------------------------------------------------- municipality panel

def municipal_traffic_from(points: DataFrame, daily: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Yearly volume ``traffic_volume`` of the counting points of each municipality."""
    where = (points.filter(F.col("municipality").isNotNull())
             .select("npra_id", F.lpad(F.col("municipality").cast("string"), 4, "0").alias("code")))
    yearly = daily.groupBy("npra_id", F.year("day").alias("year")).agg(F.sum("volume").alias("volume"))
    return (yearly.join(apply_crosswalk(where, crosswalk, "code", "code_anchor"), "npra_id")
            .groupBy("year", "munid").agg(F.sum("volume").cast("bigint").alias("traffic_volume")))


def municipal_no2_from(stations: DataFrame, daily_means: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Yearly ``no2_mean`` of each municipality: the mean of its stations' means."""
    where = stations.groupBy("id").agg(F.min("municipality").alias("code"))
    yearly = (daily_means.filter(F.col("component") == "NO2")
              .groupBy("id", F.year("day").alias("year")).agg(F.avg("mean_value").alias("mean_value")))
    return (yearly.join(apply_crosswalk(where, crosswalk, "code", "code_anchor"), "id")
            .groupBy("year", "munid").agg(F.avg("mean_value").alias("no2_mean")))


def municipality_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write and return population, households, real income, centrality, traffic
    and air quality per year and anchor-date municipality.

    The population panel decides which rows there are; every other source has
    at most one row for each and leaves its columns NULL where it has none.
    """
    use_utc(spark)
    table = lambda name: read_table(spark, root, name)
    cells, changes, stations = table("region_cells"), table("code_changes"), table("aq_stations")
    crosswalk = stored(statistics.changed_codes_from(changes))
    population = (statistics.harmonise_population_cells(statistics.population_cells_from(cells), crosswalk)
                  .groupBy("year", "munid").agg(F.sum("population").cast("bigint").alias("population")))
    income = stored(statistics.income_harmonised_from(cells, changes, crosswalk=crosswalk))
    real = statistics.income_real_terms_from(income, statistics.cpi_yearly_from(table("macro_cells")))
    classes = (statistics.centrality_from(table("class_items")).groupBy(F.col("munid").alias("_code"))
               .agg(F.max("centrality").alias("centrality")))
    daily = traffic.daily_totals_from(read_payloads(spark, root, "road_payloads", "request_id"))
    volumes = municipal_traffic_from(traffic.traffic_stations_from(table("road_points")), daily, crosswalk)
    means = air.air_daily_means_from(stations, read_payloads(spark, root, "aq_blocks", "station_id", "year"))
    keys = ["year", "munid"]
    panel = (population.join(income.select(*keys, "nhouseholds"), keys, "left")
             .join(real.select(*keys, "real_income"), keys, "left")
             .join(classes, clean_int("munid") == F.col("_code"), "left").drop("_code")
             .join(volumes, keys, "left")
             .join(municipal_no2_from(stations, means, crosswalk), keys, "left"))
    return publish(panel, output_dir(spark, "municipality_year_panel", root))


# ------------------------------------------- outages in pollution episodes

def episode_outages_from(stations: DataFrame, episodes: DataFrame, points: DataFrame,
                         outages: DataFrame) -> DataFrame:
    """Counter outages that share some time with a pollution episode in the same
    municipality, with the hours shared. Days are those at UTC+01:00."""
    midnight = lambda day: F.to_utc_timestamp(day, "+01:00")
    polluted = episodes.join(stations.select("id", "municipality"), "id").select(
        "*", midnight("episode_start").alias("_from"), midnight(F.date_add("episode_end", 1)).alias("_to"))
    out = outages.join(points.select("npra_id", F.lpad(F.col("municipality").cast("string"), 4, "0")
                                     .alias("municipality")), "npra_id")
    pairs = join_overlapping(polluted, out, ["municipality"], ("_from", "_to"), ("outage_start", "outage_end"))
    shared = (F.unix_seconds(F.least("_to", "outage_end")) - F.unix_seconds(F.greatest("_from", "outage_start"))) / 3600
    return pairs.select("id", "episode_start", "episode_end", "npra_id", "outage_start", "outage_end",
                        shared.cast("bigint").alias("overlap_hours"))


def pollution_episode_outages(spark: SparkSession, root: str) -> DataFrame:
    """Traffic counters that were out while particle pollution was high nearby."""
    episodes = air.pollution_episodes_from(air.air_daily_means(spark, root))
    hours = traffic.traffic_volume_from(read_payloads(spark, root, "road_payloads", "request_id"))
    points = traffic.traffic_stations_from(read_table(spark, root, "road_points"))
    return episode_outages_from(read_table(spark, root, "aq_stations"), episodes, points,
                                traffic.outages_from_hours(hours))


# ------------------------------------------------------- air beside traffic

def roadside_air_from(daily_means: DataFrame, stations: DataFrame, points: DataFrame,
                      daily_totals: DataFrame) -> DataFrame:
    """Daily concentrations beside the motor traffic at the nearest counting
    point of each station, whether or not that point has data for the day."""
    places = (stations.filter(valid_place("latitude", "longitude")).groupBy("id")
              .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
              .select("id", F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon")))
    motor = points.filter(~F.col("bike")).select(F.col("npra_id").alias("target"), "lat", "lon")
    match = nearest_place(places, motor).withColumnRenamed("target", "npra_id")
    return (daily_means.select("id", "component", "day", "mean_value").join(match, "id", "left")
            .join(daily_totals.select("npra_id", "day", "volume", "hours"), ["npra_id", "day"], "left")
            .select("id", "component", "day", "mean_value", "npra_id", "distance_km", "volume", "hours"))


def roadside_air_panel(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return roadside_air_from(
        air.air_daily_means(spark, root), read_table(spark, root, "aq_stations"),
        traffic.traffic_stations_from(read_table(spark, root, "road_points")),
        traffic.traffic_daily_totals(spark, root))


# ---------------------------------------------------------------- catalogue

def catalogue_entry(name: str, table: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Size of a dataset and the period from its least ``start`` to its greatest
    ``end`` (by default ``start`` too). An empty dataset has an entry as well."""
    start = F.lit(None) if start is None else start
    end = start if end is None else end
    return table.agg(F.count(F.lit(1)).alias("n_rows"), F.min(start.cast("timestamp")).alias("period_from"),
                     F.max(end.cast("timestamp")).alias("period_to")).select(
        F.lit(name).alias("dataset"), "n_rows", F.lit(len(table.columns)).alias("n_columns"),
        "period_from", "period_to")


def dataset_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the catalogue of all datasets, counted from the current
    inputs. Landed responses are parsed once for all datasets made of them."""
    use_utc(spark)
    table = lambda name: read_table(spark, root, name)
    cells, changes, classes, macro = map(table, ("region_cells", "code_changes", "class_items", "macro_cells"))
    docs = stored(parse_market(read_payloads(spark, root, "grid_documents", "doc_id").select(
        *electricity.REQUEST_KEYS, "doc_id", "fetched_at", "status", "body")))
    landed = read_payloads(spark, root, "road_payloads", "request_id").where("status = 200").select(
        "request_id", "npra_id", "fetched_at", "status", "body")
    out = output_dir(spark, "dataset_catalogue", root)
    hours = kept_table(first_landing_per_hour(edge_rows(
        parse_traffic(landed, edges_type(with_lengths=True)), with_lengths=True)), os.path.join(out, "hours"))
    crosswalk = stored(statistics.changed_codes_from(changes))
    population = statistics.harmonise_population_cells(statistics.population_cells_from(cells), crosswalk)
    income = statistics.income_harmonised_from(cells, changes, crosswalk=crosswalk)
    readings = air.air_measurements_from(table("aq_stations"), read_payloads(
        spark, root, "aq_blocks", "station_id", "year"))
    measures = ("npra_id", "time", "volume", "coverage")
    time, date, year = F.col("time"), F.col("date"), year_start("year")
    entries = [
        catalogue_entry("area_codes", electricity.area_codes_from(table("grid_areas"))),
        catalogue_entry("generation_by_type", electricity.generation_by_type_from(docs), F.col("timestamp")),
        catalogue_entry("installed_capacity", electricity.installed_capacity_from(docs), F.col("timestamp")),
        catalogue_entry("generation_forecast", electricity.generation_forecast_from(docs), F.col("timestamp")),
        catalogue_entry("total_load", electricity.total_load_from(docs), F.col("datetime")),
        catalogue_entry("traffic_stations", traffic.traffic_stations_from(table("road_points")),
                        F.col("firsttime"), F.col("lasthour")),
        catalogue_entry("traffic_volume", hours.select(*measures), time),
        catalogue_entry("traffic_volume_by_length", length_rows(hours).select(*measures, "length"), time),
        catalogue_entry("air_stations", air.air_stations_from(table("aq_stations")),
                        F.col("firstMeasurment"), F.col("lastMeasurment")),
        catalogue_entry("air_measurements", readings, time),
        catalogue_entry("centrality", statistics.centrality_from(classes)),
        catalogue_entry("code_history", statistics.code_history_from(changes), date),
        catalogue_entry("population_harmonised", population, year),
        catalogue_entry("income_harmonised", income, year),
        catalogue_entry("cpi_monthly", statistics.cpi_monthly_from(macro), date),
        catalogue_entry("cpi_yearly", statistics.cpi_yearly_from(macro), year),
        catalogue_entry("gdp_population", statistics.gdp_population_from(macro), time),
    ]
    return publish(reduce(DataFrame.unionByName, entries), out)
