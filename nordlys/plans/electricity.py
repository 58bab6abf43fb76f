"""Electricity-market jobs: the area dimension, request planning, and the
generation, capacity, forecast and load tables flattened from landed XML
documents, plus indicators built on them.

A landed document counts when its status is 200, its body is well-formed
XML and its root is not an acknowledgement ("no data") document. Element
names are matched without namespace or prefix. For each request (area,
document and process type, period) only the latest counting landing is
used (ties: the larger ``doc_id``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.dimensions import AREA_TAGS, REQUEST_PAIRS, psr_short_name
from nordlys.functions import clean_double, count_where, day_at_offset, parse_timestamp, \
    safe_ratio, split_unit_label, utc_text, year_start
from nordlys.operators.payloads import COUNT_ONLY, market_points, parse_market, parse_series, parse_traffic
from nordlys.operators.relational import lookup_required
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import publish, read_market_archive, read_payloads, read_table, write_csv, write_monthly_csv

REQUEST_KEYS = ["area", "document_type", "process_type", "period_start", "period_end"]
MANIFEST_YEARS = (2015, 2024)
LATE_AFTER_DAYS = 30

GENERATION_COLUMNS = ["bzn", "prodtype", "timestamp", "quantity"]


# ------------------------------------------------------------ area table

def area_codes_from(grid_areas: DataFrame) -> DataFrame:
    """One column per area role from the tagged description.

    The description is split on ``", "``; an item with ``|`` is
    ``TAG|value`` and an item without it is the country name. The last
    occurrence of a tag wins; unknown tags are dropped; a NULL description
    gives NULL roles. Runs as a projection (no shuffle).
    """
    items = F.split(F.col("description"), ", ")
    parsed = F.transform(items, lambda x: F.struct(
        F.when(F.instr(x, "|") > 0, F.substring_index(x, "|", 1)).alias("tag"),
        F.regexp_replace(x, r"^[^|]*\|", "").alias("value")))
    staged = grid_areas.select("code", parsed.alias("_items"))

    def last_value(pred):
        return F.try_element_at(F.filter("_items", pred), F.lit(-1))["value"]

    cols = [F.col("code"), last_value(lambda it: it["tag"].isNull()).alias("countryarea")]
    def has_tag(tag):
        return lambda it: it["tag"] == F.lit(tag)

    cols += [last_value(has_tag(t)).alias(t) for t in AREA_TAGS]
    return staged.select(*cols)


def request_manifest_from(grid_areas: DataFrame, years: tuple[int, int] = MANIFEST_YEARS,
                          pairs=REQUEST_PAIRS) -> DataFrame:
    """Requests to issue: bidding zone x year x (document, process) pair.

    Years and pairs are parameters expanded with ``explode`` (a generator),
    so the zone table is never joined to a parameter table.
    """
    zones = area_codes_from(grid_areas).filter(F.col("BZN").isNotNull()) \
        .select(F.col("BZN").alias("bzn"), F.col("code").alias("in_domain"))
    pair_arr = F.array(*[F.struct(F.lit(d).alias("document_type"), F.lit(p).alias("process_type"))
                         for d, p in pairs])
    grid = (zones.withColumn("year", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))))
                 .withColumn("_pair", F.explode(pair_arr)))
    start, end = year_start(F.col("year")), year_start(F.col("year") + 1)
    return grid.select("bzn", "in_domain", F.col("year").cast("int").alias("year"),
                       "_pair.document_type", "_pair.process_type",
                       start.alias("period_start"), end.alias("period_end"),
                       utc_text(start).alias("period_start_text"),
                       utc_text(end).alias("period_end_text"))


# ------------------------------------------------------- market documents

def latest_counting_documents(docs: DataFrame, document_type: str,
                              process_types: list[str], *extra: str) -> DataFrame:
    """Parsed counting documents, the latest landing per request, with the
    ``extra`` columns. ``docs`` may be parsed already.

    Selection is an aggregate (``max_by`` on (fetched_at, doc_id)), which
    combines on the map side, so a request landed many times is reduced
    before the shuffle.
    """
    sel = docs.filter((F.col("document_type") == document_type)
                      & F.col("process_type").isin(*process_types) & (F.col("status") == 200))
    parsed = sel if "counting" in sel.columns else parse_market(
        sel.select(*REQUEST_KEYS, "doc_id", "fetched_at", "status", "body"))
    rank = F.when(F.col("counting"), F.struct("fetched_at", "doc_id"))
    picked = (parsed.groupBy(*REQUEST_KEYS)
                    .agg(F.max_by(F.struct("doc_id", "fetched_at", "doc", *extra), rank).alias("_r")))
    return (picked.filter(F.col("_r").isNotNull())
                  .select(*REQUEST_KEYS, "_r.doc_id", "_r.fetched_at", "_r.doc", *[f"_r.{c}" for c in extra]))


def document_points(docs: DataFrame, document_type: str, process_types: list[str],
                    fixed_step_minutes: int | None = None) -> DataFrame:
    """Points of the latest counting documents with ``bzn``, ``prodtype`` and
    the document order columns."""
    latest = latest_counting_documents(docs, document_type, process_types)
    pts = market_points(latest, ["area", "process_type", "doc_id", "period_start"],
                        fixed_step_minutes=fixed_step_minutes)
    return (pts.withColumnRenamed("area", "bzn")
               .withColumn("prodtype", psr_short_name(F.col("psr_type"))))


def generation_table(docs: DataFrame, document_type: str, process_type: str,
                     fixed_step_minutes: int | None = None) -> DataFrame:
    return document_points(docs, document_type, [process_type],
                           fixed_step_minutes).select(*GENERATION_COLUMNS)


def generation_by_type_from(docs: DataFrame, fixed_step_minutes: int | None = None) -> DataFrame:
    """Realised generation per zone, production type and time (A75, A16).

    Each period uses its own resolution; ``fixed_step_minutes=60`` instead
    reads every point as hourly, as series built under that assumption do.
    """
    return generation_table(docs, "A75", "A16", fixed_step_minutes)


def installed_capacity_from(docs: DataFrame) -> DataFrame:
    """Year-ahead installed capacity per zone and production type (A68, A33)."""
    return generation_table(docs, "A68", "A33")


def generation_forecast_from(docs: DataFrame) -> DataFrame:
    """Generation forecast rows (A71, A33); a type listed twice stays twice."""
    return generation_table(docs, "A71", "A33")


def total_load_from(docs: DataFrame) -> DataFrame:
    """Day-ahead (A01) and actual (A16) total load side by side (A65).

    One aggregate per (zone, time) replaces a full outer join: each side is
    a filtered ``max_by`` on document order, so the later point in a
    document wins when a time repeats.
    """
    pts = document_points(docs, "A65", ["A01", "A16"]).withColumnRenamed("timestamp", "datetime")
    order = F.struct("period_start", "doc_id", "ts_pos", "period_pos", "point_pos")
    pts = pts.withColumn("_o", order)
    return (pts.groupBy("bzn", "datetime")
               .agg(F.max_by(F.when(F.col("process_type") == "A01", F.col("quantity")),
                             F.when(F.col("process_type") == "A01", F.col("_o"))).alias("DayAhead"),
                    F.max_by(F.when(F.col("process_type") == "A16", F.col("quantity")),
                             F.when(F.col("process_type") == "A16", F.col("_o"))).alias("Actual")))


# ------------------------------------------------------------ unit frames

def poisoned_batches_from(unit_frames: DataFrame) -> DataFrame:
    """Per-unit download batches with an error message in some cell."""
    bad = F.size(F.filter("cells", lambda c: F.lower(c["value"]).contains("error")))
    return (unit_frames.groupBy("batch_id")
                       .agg(F.min("country").alias("country"),
                            F.min("datetime").alias("first_hour"),
                            F.count(F.lit(1)).alias("hours"),
                            F.sum(bad).cast("bigint").alias("bad_cells"))
                       .filter(F.col("bad_cells") > 0))


# First and last day of the unit table.
UNIT_DAYS = ("2015-01-01", "2024-12-31")
UNIT_COLUMNS = ["datetime", "country", "Type", "Generation Unit", "generation_MW"]


def unit_readings_from(unit_frames: DataFrame) -> DataFrame:
    """Per-unit hourly readings from the download batches, with their ``day``.

    Batches with an error message in any cell are discarded whole. Each cell
    label splits into production type and unit; values are parsed strictly
    (``NaN``, ``n/e`` and empty text become NULL, the row is kept). An hour of
    a unit that was downloaded again counts once, with the latest reading.
    """
    bad = F.exists("cells", lambda c: F.lower(c["value"]).contains("error"))
    # A batch covers one country and day, so its window is small.
    poisoned = F.bool_or(F.coalesce(bad, F.lit(False))).over(Window.partitionBy("batch_id"))
    good = unit_frames.withColumn("_bad", poisoned).filter(~F.col("_bad"))
    cells = good.select("country", "datetime", "fetched_at", "batch_id", F.explode("cells").alias("c"))
    kind, unit = split_unit_label(F.col("c.label"))
    latest = F.max_by(F.struct(clean_double(F.col("c.value")).alias("v")), F.struct("fetched_at", "batch_id"))
    return (cells.groupBy("datetime", "country", kind.alias("Type"), unit.alias("Generation Unit"))
                 .agg(latest.alias("_r"))
                 .select("datetime", "country", "Type", "Generation Unit", F.col("_r.v").alias("generation_MW"),
                         _unit_day("datetime").alias("day")))


def _unit_day(ts) -> F.Column:
    """The delivery day of an instant; days run from 23:00 UTC."""
    return day_at_offset(ts)


# A unit of a per-unit document, at any depth and with any prefix.
_RESOURCE = (r"(?s)<(?:[\w.-]+:)?RegisteredResource(?:\s[^>]*)?>(.*?)"
             r"</(?:[\w.-]+:)?RegisteredResource\s*>")


def unit_rosters_from_documents(docs: DataFrame) -> DataFrame:
    """Units ``country, day, Type, Generation Unit`` listed in the latest
    counting per-unit document of each country-day. A missing name or type
    becomes ``Unknown``; a unit with neither is skipped."""
    best = latest_counting_documents(docs, "A73", ["A16"], "body")
    body = F.regexp_replace("body", r"(?s)<!--.*?-->", "")
    found = best.select(F.col("area").alias("country"), _unit_day("period_start").alias("day"),
                        F.explode(F.regexp_extract_all(body, F.lit(_RESOURCE), F.lit(1))).alias("text"))
    plain = F.concat(F.lit("<unit>"), F.regexp_replace("text", r"<(/?)[\w.-]+:", "<$1"), F.lit("</unit>"))
    units = found.select("country", "day", F.from_xml(plain, "name string, productionType string").alias("u"))
    return (units.filter(F.col("u.name").isNotNull() | F.col("u.productionType").isNotNull())
                 .select("country", "day",
                         F.coalesce("u.productionType", F.lit("Unknown")).alias("Type"),
                         F.coalesce("u.name", F.lit("Unknown")).alias("Generation Unit"))
                 .distinct())


def filled_units_from(unit_frames: DataFrame, docs: DataFrame, first_day: str = UNIT_DAYS[0],
                      last_day: str = UNIT_DAYS[1]) -> DataFrame:
    """The unit table with ``day`` and ``filled``.

    Every day from ``first_day`` to ``last_day`` of every country is present.
    A day without usable readings has 24 hours of NULL readings for the units
    of the latest earlier day of the same country-month that had readings;
    failing that, for the units listed in that day's per-unit document;
    failing that, for one NULL unit.
    """
    readings = stored(unit_readings_from(unit_frames))
    unit = F.struct("Type", "Generation Unit")
    reported = readings.groupBy("country", "day").agg(F.collect_set(unit).alias("units"))
    listed = (unit_rosters_from_documents(docs).groupBy("country", "day")
              .agg(F.collect_set(unit).alias("listed")))
    requested = docs.filter(F.col("document_type") == "A73").select(F.col("area").alias("country"))
    span = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    days = (unit_frames.select("country").unionByName(requested).distinct()
            .select("country", F.explode(span).alias("day")))
    earlier = (Window.partitionBy("country", F.trunc("day", "month")).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    nobody = F.array(F.struct(F.lit(None).cast("string").alias("Type"),
                              F.lit(None).cast("string").alias("Generation Unit")))
    missing = (days.join(reported, ["country", "day"], "left").join(listed, ["country", "day"], "left")
               .withColumn("before", F.last("units", True).over(earlier)).filter(F.col("units").isNull())
               .select("country", "day", F.explode(F.coalesce("before", "listed", nobody)).alias("u")))
    start = F.to_timestamp(F.date_sub("day", 1)) + F.expr("INTERVAL 23 HOURS")
    hours = F.sequence(start, start + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    filled = missing.select(F.explode(hours).alias("datetime"), "country", "u.*",
                            F.lit(None).cast("double").alias("generation_MW"), "day", F.lit(True).alias("filled"))
    return readings.withColumn("filled", F.lit(False)).unionByName(filled)


def unit_generation_from(unit_frames: DataFrame, docs: DataFrame, first_day: str = UNIT_DAYS[0],
                         last_day: str = UNIT_DAYS[1]) -> DataFrame:
    """Hourly generation per unit and country, with missing days filled."""
    return filled_units_from(unit_frames, docs, first_day, last_day).select(*UNIT_COLUMNS)


def unit_daily_energy_from(units: DataFrame) -> DataFrame:
    """Energy in MWh per unit, country and delivery day, with the hours that had a
    value and those that were filled. ``units`` come from ``filled_units_from``.

    Energy is NULL where no hour had a value, so an outage of the download does
    not read as a unit that stood still.
    """
    return (units.groupBy("country", "day", "Type", "Generation Unit")
                 .agg(F.sum("generation_MW").alias("energy_mwh"), F.count("generation_MW").alias("hours_reported"),
                      F.count_if("filled").alias("hours_filled")))


def unit_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return unit_daily_energy_from(filled_units_from(read_table(spark, root, "unit_frames"), _docs(spark, root)))


def archived_generation(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Generation per zone, type and time from an archive of market documents:
    folders ``area=<zone>`` of XML files of any size."""
    use_utc(spark)
    points = market_points(parse_series(read_market_archive(spark, path, prefix)), ["area"])
    return points.select(F.col("area").alias("bzn"), psr_short_name(F.col("psr_type")).alias("prodtype"),
                         "timestamp", "quantity")


def unit_generation_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the unit table as one sorted CSV file per month, and report days
    reported and filled, rows and discarded batches per country and month."""
    frames, docs = read_table(spark, root, "unit_frames"), _docs(spark, root)
    out = out or output_dir(spark, "unit_generation", root)
    table = stored(filled_units_from(frames, docs))
    write_monthly_csv(table.select(*UNIT_COLUMNS), os.path.join(out, "months"), "datetime",
                      ["datetime", "country", "Type", "Generation Unit"])
    month = F.trunc("day", "month").alias("month")
    distinct = lambda filled: F.count_distinct(F.when(F.col("filled") == filled, F.col("day")))
    report = table.groupBy("country", month).agg(distinct(False).alias("days_reported"),
                                                 distinct(True).alias("days_filled"),
                                                 F.count(F.lit(1)).alias("n_rows"))
    bad = (poisoned_batches_from(frames)
           .groupBy("country", F.trunc(_unit_day("first_hour"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("bad_batches")))
    return report.join(bad, ["country", "month"], "left").withColumn(
        "bad_batches", F.coalesce("bad_batches", F.lit(0)).cast("bigint"))


# --------------------------------------------------------- landed payloads

def _is_acknowledgement() -> F.Column:
    return F.col("body").contains("<Acknowledgement_MarketDocument") & F.col("status").isin(200, 400)


def _document_class() -> F.Column:
    """Label of a parsed market document."""
    return (F.when(_is_acknowledgement(), "no_data").when(F.col("status") != 200, "http_error")
             .when(~F.col("well_formed"), "malformed")
             .when(F.coalesce(F.size("doc.TimeSeries"), F.lit(0)) <= 0, "no_data")
             .otherwise("ok"))


def document_classes_from(grid_documents: DataFrame) -> DataFrame:
    """Label landed market documents, parsed already or not."""
    parsed = grid_documents if "counting" in grid_documents.columns else parse_market(
        grid_documents.select("doc_id", "status", "body"))
    return parsed.select(F.lit("grid").alias("feed"), F.col("doc_id").cast("bigint").alias("response_id"),
                         "status", _document_class().alias("class"))


# Span over which electricity series are kept complete.
REQUEST_SPAN = ("2015-01-01 00:00:00", "2025-01-01 00:00:00")


def pending_requests_from(grid_areas: DataFrame, grid_documents: DataFrame, zones: list[str] | None = None,
                          span: tuple[str, str] = REQUEST_SPAN) -> DataFrame:
    """Stretches of each electricity series that no landed response settles.

    A response with data, or one saying that there is none, settles its period.
    ``zones`` limits the series to some bidding zones; naming one without an
    area code fails the job. The window holds the distinct periods of one
    series, which the span bounds.
    """
    first, last = (F.to_timestamp(F.lit(t)) for t in span)
    series = (request_manifest_from(grid_areas).where(F.col("in_domain").isNotNull())
              .select("bzn", "in_domain", "document_type", "process_type").distinct())
    if zones is not None:
        asked = grid_areas.sparkSession.createDataFrame([(z,) for z in sorted(set(zones))], "bzn string")
        series = lookup_required(asked, series, "bzn", "bidding zone").select(*series.columns)
    keys = ["in_domain", "document_type", "process_type"]
    landed = grid_documents.where(
        F.col("status").isin(200, 400) & (F.col("period_end") > F.col("period_start"))
        & (F.col("period_end") > first) & (F.col("period_start") < last))
    parsed = parse_market(landed.select(*keys, "period_start", "period_end", "status", "body"))
    settled = (parsed.groupBy(*keys, "period_start", "period_end")
               .agg(F.bool_or(_document_class().isin("ok", "no_data")).alias("_done")).where("_done"))
    # The end of the span closes the last gap.
    bounds = (series.join(settled, keys).select(*series.columns, "period_start", "period_end")
              .unionByName(series.select("*", last.alias("period_start"), last.alias("period_end"))))
    before = (Window.partitionBy(*series.columns).orderBy("period_start", "period_end")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest(first, F.max("period_end").over(before))
    return (bounds.select(*series.columns, reached.alias("gap_start"), F.col("period_start").alias("gap_end"))
                  .where("gap_start < gap_end"))


def payload_classification_from(grid_documents: DataFrame, road_payloads: DataFrame) -> DataFrame:
    """Label every landed response ok, no_data, http_error or malformed."""
    road = parse_traffic(road_payloads.select("request_id", "status", "body"), edges=COUNT_ONLY)
    label = (F.when(_is_acknowledgement(), "no_data").when(F.col("status") != 200, "http_error")
              .when(~F.col("well_formed"), "malformed")
              .when(F.coalesce(F.size("edges"), F.lit(0)) <= 0, "no_data")
              .otherwise("ok"))
    return document_classes_from(grid_documents).unionByName(
        road.select(F.lit("traffic").alias("feed"), F.col("request_id").cast("bigint").alias("response_id"),
                    "status", label.alias("class")))


def ingest_row_counts_from(grid_documents: DataFrame, road_payloads: DataFrame) -> DataFrame:
    """Parsed rows per landed response, before any cross-response selection."""
    parsed = parse_market(grid_documents.select("doc_id", "status", "body")
                          .filter(F.col("status") == 200))
    pts = market_points(parsed, ["doc_id"], only_counting=True)
    per_doc = pts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    grid = (grid_documents.select("doc_id").join(per_doc, "doc_id", "left")
            .select(F.lit("grid").alias("feed"), F.col("doc_id").alias("response_id"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")))
    road = parse_traffic(road_payloads.select("request_id", "status", "body"),
                         edges=COUNT_ONLY)
    road = road.select(F.lit("traffic").alias("feed"), F.col("request_id").alias("response_id"),
                       F.coalesce(F.size("edges"), F.lit(0)).cast("bigint").alias("rows"))
    road = road.withColumn("rows", F.greatest("rows", F.lit(0)).cast("bigint"))
    return grid.unionByName(road)


def ingest_totals_from(counts: DataFrame) -> DataFrame:
    """Total parsed rows and responses per feed."""
    return counts.groupBy("feed").agg(F.count(F.lit(1)).alias("responses"),
                                      F.sum("rows").cast("bigint").alias("rows"))


def landing_lag_report_from(grid_documents: DataFrame, road_payloads: DataFrame,
                            aq_blocks: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Responses landed per feed and day, and how many landed long after
    the period they cover."""
    grid = grid_documents.select(F.lit("grid").alias("feed"), "fetched_at",
                                 F.col("period_end").alias("_end"))
    road = road_payloads.select(F.lit("traffic").alias("feed"), "fetched_at",
                                parse_timestamp("window_to").alias("_end"))
    air = (aq_blocks.select("station_id", "year", "fetched_at").distinct()
           .select(F.lit("air").alias("feed"), "fetched_at",
                   year_start(F.col("year") + 1).alias("_end")))
    lag = (F.unix_micros("fetched_at") - F.unix_micros("_end")) / F.lit(86_400_000_000.0)
    rows = grid.unionByName(road).unionByName(air).withColumn("lag", lag)
    return (rows.groupBy("feed", F.to_date("fetched_at").alias("landed_on"))
                .agg(F.count(F.lit(1)).alias("responses"),
                     count_where(F.col("lag") > late_days).alias("late"),
                     F.max("lag").alias("max_lag_days")))


# ---------------------------------------------------------------- indicators

def generation_daily_energy_from(docs: DataFrame) -> DataFrame:
    """Daily energy per zone and type; each point weighs by its step."""
    pts = document_points(docs, "A75", ["A16"])
    energy = F.col("quantity") * F.col("step_minutes") / F.lit(60.0)
    return (pts.groupBy("bzn", "prodtype", day_at_offset("timestamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_points"), F.sum(energy).alias("energy_mwh")))


def generation_mix_share_from(generation: DataFrame) -> DataFrame:
    """Daily share of each production type in a zone's generation.

    The window runs over (zone, day) on the daily aggregate, whose groups
    hold one row per production type.
    """
    daily = (generation.groupBy("bzn", day_at_offset("timestamp").alias("day"), "prodtype")
                       .agg(F.sum("quantity").alias("quantity")))
    total = F.sum("quantity").over(Window.partitionBy("bzn", "day"))
    return daily.withColumn("share", safe_ratio(F.col("quantity"), total))


def load_forecast_error_from(load: DataFrame) -> DataFrame:
    both = load.filter(F.col("DayAhead").isNotNull() & F.col("Actual").isNotNull())
    err = F.col("DayAhead") - F.col("Actual")
    ape = F.when(F.col("Actual") != 0, F.abs(err) / F.abs(F.col("Actual")))
    return (both.groupBy("bzn", F.trunc(day_at_offset("datetime"), "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                     F.avg(err).alias("bias"), F.avg(ape).alias("mape")))


def capacity_factor_from(generation: DataFrame, capacity: DataFrame) -> DataFrame:
    year = F.year(day_at_offset("timestamp"))
    gen = (generation.filter(F.col("prodtype").isNotNull())
           .groupBy("bzn", "prodtype", year.alias("year")).agg(F.avg("quantity").alias("mean_mw")))
    cap = (capacity.groupBy("bzn", "prodtype", year.alias("year"))
           .agg(F.max("quantity").alias("capacity_mw")))
    return (gen.join(cap, ["bzn", "prodtype", "year"], "left")
               .select("bzn", "prodtype", F.col("year").cast("int").alias("year"), "mean_mw",
                       "capacity_mw", safe_ratio("mean_mw", "capacity_mw").alias("capacity_factor")))


def forecast_vs_actual_from(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean forecast and actual per (zone, type, time) in one aggregate."""
    rows = (forecast.filter(F.col("prodtype").isNotNull()).withColumn("_f", F.lit(True))
            .unionByName(actual.filter(F.col("prodtype").isNotNull()).withColumn("_f", F.lit(False))))
    agg = rows.groupBy("bzn", "prodtype", "timestamp").agg(
        F.avg(F.when(F.col("_f"), F.col("quantity"))).alias("forecast"),
        F.avg(F.when(~F.col("_f"), F.col("quantity"))).alias("actual"))
    return agg.withColumn("error", F.col("forecast") - F.col("actual"))


def zone_hourly_balance_from(docs: DataFrame) -> DataFrame:
    """Generation, mean load and net export of each bidding zone and UTC hour.

    Points weigh by their step. A side without points is NULL, and so is the
    net export then. Both sides meet in one aggregate instead of a join.
    """
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    nothing = F.lit(None).cast("double")
    energy = F.col("quantity") * F.col("step_minutes") / F.lit(60.0)
    made = document_points(docs, "A75", ["A16"]).select(
        "bzn", hour("timestamp"), energy.alias("made"), nothing.alias("used"))
    used = total_load_from(docs).where(F.col("Actual").isNotNull()).select(
        "bzn", hour("datetime"), nothing.alias("made"), F.col("Actual").alias("used"))
    return (made.unionByName(used).groupBy("bzn", "hour")
            .agg(F.sum("made").alias("generation_mwh"), F.avg("used").alias("load_mwh"))
            .withColumn("net_export_mwh", F.col("generation_mwh") - F.col("load_mwh")))


def load_peaks_from(load: DataFrame) -> DataFrame:
    """Per bidding zone and month (at UTC+01:00), the hour of the highest
    actual load and that load; ties go to the earliest hour."""
    actual = load.filter(F.col("Actual").isNotNull())
    month = F.trunc(day_at_offset("datetime"), "month")
    peak = F.max_by(F.struct("Actual", F.col("datetime")),
                    F.struct(F.col("Actual"), F.unix_micros("datetime") * -1))
    return (actual.groupBy("bzn", month.alias("month")).agg(peak.alias("_p"))
                  .select("bzn", "month", F.col("_p.datetime").alias("peak_time"),
                          F.col("_p.Actual").alias("peak_mw")))


def zone_hourly_load_profile_from(load: DataFrame) -> DataFrame:
    local = F.from_utc_timestamp("datetime", "+01:00")
    return (load.filter(F.col("Actual").isNotNull())
                .groupBy("bzn", F.month(local).alias("month"), F.hour(local).alias("hour"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg("Actual").alias("mean_actual"),
                     F.max("Actual").alias("max_actual")))


# ------------------------------------------------ entry points (spark, root)

def _docs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_payloads(spark, root, "grid_documents", "doc_id")


def area_codes(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the area table."""
    use_utc(spark)
    return publish(area_codes_from(read_table(spark, root, "grid_areas")), output_dir(spark, "area_codes", root))


def grid_request_manifest(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return request_manifest_from(read_table(spark, root, "grid_areas"))


def generation_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the realised generation table."""
    return publish(generation_by_type_from(_docs(spark, root)), output_dir(spark, "generation_by_type", root))


def installed_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the installed capacity table."""
    return publish(installed_capacity_from(_docs(spark, root)), output_dir(spark, "installed_capacity", root))


def generation_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the generation forecast table."""
    return publish(generation_forecast_from(_docs(spark, root)), output_dir(spark, "generation_forecast", root))


def total_load(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the total load table."""
    return publish(total_load_from(_docs(spark, root)), output_dir(spark, "total_load", root))


def poisoned_batches(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return poisoned_batches_from(read_table(spark, root, "unit_frames"))


def payload_classification(spark: SparkSession, root: str) -> DataFrame:
    return payload_classification_from(_docs(spark, root),
                                       read_payloads(spark, root, "road_payloads", "request_id"))


def ingest_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the totals per feed and return the counts per response."""
    out = output_dir(spark, "ingest_row_counts", root)
    counts = publish(ingest_row_counts_from(_docs(spark, root), read_payloads(
        spark, root, "road_payloads", "request_id")), os.path.join(out, "responses"))
    write_csv(ingest_totals_from(counts), os.path.join(out, "totals"))
    return counts


def landing_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return landing_lag_report_from(_docs(spark, root),
                                   read_payloads(spark, root, "road_payloads", "request_id"),
                                   read_table(spark, root, "aq_blocks"))


def generation_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return generation_daily_energy_from(_docs(spark, root))


def generation_mix_share(spark: SparkSession, root: str) -> DataFrame:
    return generation_mix_share_from(generation_by_type_from(_docs(spark, root)))


def load_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    return load_forecast_error_from(total_load_from(_docs(spark, root)))


def capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    return capacity_factor_from(generation_by_type_from(docs), installed_capacity_from(docs))


def forecast_vs_actual_generation(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    return forecast_vs_actual_from(generation_forecast_from(docs), generation_by_type_from(docs))


def unit_generation(spark: SparkSession, root: str) -> DataFrame:
    return unit_generation_from(read_table(spark, root, "unit_frames"), _docs(spark, root))


def zone_hourly_balance(spark: SparkSession, root: str) -> DataFrame:
    return zone_hourly_balance_from(_docs(spark, root))


def grid_pending_requests(spark: SparkSession, root: str, zones: list[str] | None = None) -> DataFrame:
    return pending_requests_from(read_table(spark, root, "grid_areas"), _docs(spark, root), zones)


def load_peaks(spark: SparkSession, root: str) -> DataFrame:
    return load_peaks_from(total_load_from(_docs(spark, root)))


def zone_hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return zone_hourly_load_profile_from(total_load_from(_docs(spark, root)))


# ----------------------------------------------------------------- job run

def electricity_full_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Area table, request manifest, classification of every landed
    document, and the generation, capacity, forecast and load tables.

    Documents are parsed once. Every output replaces its previous version
    whole, so a rerun on the same input gives identical outputs. Returns the
    realised generation table.
    """
    out = out or output_dir(spark, "electricity", root)
    docs = stored(parse_market(_docs(spark, root).select(*REQUEST_KEYS, "doc_id", "fetched_at", "status", "body")))
    areas = read_table(spark, root, "grid_areas")
    write_csv(area_codes_from(areas), os.path.join(out, "area_codes"))
    write_csv(request_manifest_from(areas), os.path.join(out, "request_manifest"))
    write_csv(document_classes_from(docs), os.path.join(out, "document_classes"))
    write_csv(installed_capacity_from(docs), os.path.join(out, "installed_capacity"))
    write_csv(generation_forecast_from(docs), os.path.join(out, "generation_forecast"))
    write_csv(total_load_from(docs), os.path.join(out, "total_load"))
    return publish(generation_by_type_from(docs), os.path.join(out, "generation_by_type"))


# ------------------------------------------------------------ load model

FORECAST_TEST_SHARE = 0.2


def load_features(load: DataFrame) -> DataFrame:
    """Calendar features and past load for each actual load point.

    ``lag_day`` is the actual load 24 hours earlier and ``lag_week`` 168
    hours earlier (NULL when not landed). Local time is UTC+01:00.
    """
    actual = load.filter(F.col("Actual").isNotNull()).select("bzn", "datetime", "Actual")
    local = F.from_utc_timestamp("datetime", "+01:00")
    base = actual.select("bzn", "datetime", "Actual", F.to_date(local).alias("day"),
                         F.hour(local).alias("hour"), ((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"),
                         F.month(local).alias("month"))

    def lagged(hours: int, name: str) -> DataFrame:
        return actual.select("bzn", (F.col("datetime") + F.expr(f"INTERVAL {hours} HOURS"))
                             .alias("datetime"), F.col("Actual").alias(name))

    return (base.join(lagged(24, "lag_day"), ["bzn", "datetime"], "left")
                .join(lagged(168, "lag_week"), ["bzn", "datetime"], "left"))


def load_forecast_model_from(load: DataFrame, test_share: float = FORECAST_TEST_SHARE) -> DataFrame:
    """Train a next-day hourly load model per zone and score it on held-out days.

    Days are split by time: the last ``test_share`` of each zone's days are
    held out. A shallow gradient-boosted tree model (Spark ML) learns actual
    load from the zone's mean load and its mean at that local hour (both
    over training days), the load 24 and 168 hours earlier where landed
    (else the zone-hour mean, with a flag), and hour, weekday and month.
    Returns one row per point with the prediction, the split, and the
    zone-mean baseline for comparison.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    feats = load_features(stored(load))
    day_rank = F.percent_rank().over(Window.partitionBy("bzn").orderBy("day"))
    days = feats.select("bzn", "day").distinct().withColumn("_q", day_rank)
    feats = feats.join(days, ["bzn", "day"]).withColumn(
        "split", F.when(F.col("_q") >= 1 - test_share, F.lit("test")).otherwise(F.lit("train")))
    train = feats.filter(F.col("split") == "train")
    zone_hour = train.groupBy("bzn", "hour").agg(F.avg("Actual").alias("zone_hour_mean"))
    zone = train.groupBy("bzn").agg(F.avg("Actual").alias("zone_mean"))
    feats = (feats.join(zone_hour, ["bzn", "hour"], "left").join(zone, "bzn", "inner")
                  .withColumn("zone_hour_mean", F.coalesce("zone_hour_mean", "zone_mean"))
                  .withColumn("has_lag", F.col("lag_day").isNotNull().cast("int"))
                  .withColumn("lag_day_f", F.coalesce("lag_day", "zone_hour_mean"))
                  .withColumn("lag_week_f", F.coalesce("lag_week", "zone_hour_mean")))
    assembler = VectorAssembler(
        inputCols=["zone_mean", "zone_hour_mean", "lag_day_f", "lag_week_f", "has_lag",
                   "hour", "weekday", "month"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="Actual", maxIter=20, maxDepth=2, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(feats.filter(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select("bzn", "datetime", "split", F.col("Actual").alias("actual"),
                         F.col("prediction").alias("predicted"),
                         F.col("zone_mean").alias("baseline"),
                         (F.col("prediction") - F.col("Actual")).alias("error"))


def load_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    return load_forecast_model_from(total_load_from(_docs(spark, root)))
