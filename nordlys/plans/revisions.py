"""How repeated downloads revised the values published before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.dimensions import psr_short_name
from nordlys.operators.payloads import edge_rows, edges_type, market_points, parse_market, parse_traffic
from nordlys.plans.electricity import REQUEST_KEYS, document_classes_from
from nordlys.session import stored, use_utc
from nordlys.sources import read_payloads

POINT = ["response_id", "series", "time", "value"]


def landed_again(landings: DataFrame, request: list[str]) -> DataFrame:
    """The landings of requests that landed more than once."""
    repeated = landings.groupBy(*request).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return landings.join(repeated, request, "left_semi")


def changed_values(responses: DataFrame, request: list[str], points: DataFrame) -> DataFrame:
    """Compare each response with the one to the same request before it.

    ``responses`` has ``response_id, fetched_at`` and the ``request`` columns;
    ``points`` has ``response_id, series, time, value``. A point counts once for
    its own response and once, as the earlier state, for the next one, so a single
    aggregate finds every value that occurs a different number of times in the
    two. The window holds the downloads of one request.
    """
    order = Window.partitionBy(*request).orderBy("fetched_at", "response_id")
    links = responses.select("response_id", F.lag("response_id").over(order).alias("_before"),
                             F.lead("response_id").over(order).alias("_after"))
    side = lambda response, previous, n_before, n_after: F.when(
        response.isNotNull() & previous.isNotNull(),
        F.struct(response.alias("response_id"), previous.alias("previous_id"),
                 F.lit(n_before).alias("n_before"), F.lit(n_after).alias("n_after")))
    own, before, after = F.col("response_id"), F.col("_before"), F.col("_after")
    sides = F.filter(F.array(side(own, before, 0, 1), side(after, own, 1, 0)), lambda s: s.isNotNull())
    return (points.join(links, "response_id").select("series", "time", "value", F.inline(sides))
            .groupBy("response_id", "previous_id", "series", "time", "value")
            .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
            .where("n_before <> n_after"))


def grid_revisions_from(grid_documents: DataFrame) -> DataFrame:
    """Revised points of market documents; the series of a per-unit document is
    its unit, otherwise its production type."""
    parsed = stored(parse_market(landed_again(grid_documents, REQUEST_KEYS)
                                 .select("doc_id", "fetched_at", *REQUEST_KEYS, "status", "body")))
    usable = document_classes_from(parsed).where(F.col("class") == "ok").select(F.col("response_id").alias("doc_id"))
    usable = parsed.join(usable, "doc_id", "left_semi")
    series = F.when(F.col("document_type") == "A73", F.col("unit")).otherwise(psr_short_name(F.col("psr_type")))
    points = market_points(usable, ["doc_id", "document_type"]).select(
        F.col("doc_id").alias("response_id"), series.alias("series"), F.col("timestamp").alias("time"),
        F.col("quantity").alias("value"))
    return changed_values(usable.withColumnRenamed("doc_id", "response_id"), REQUEST_KEYS, points)


def traffic_revisions_from(road_payloads: DataFrame) -> DataFrame:
    """Revised hourly volumes of traffic responses."""
    request = ["npra_id", "window_from"]
    landed = landed_again(road_payloads.where("status = 200"), request)
    parsed = stored(parse_traffic(landed.select("request_id", "fetched_at", *request, "status", "body"), edges_type())
                    .drop("body"))
    points = edge_rows(parsed).select(
        F.col("request_id").alias("response_id"), F.lit(None).cast("string").alias("series"), "time",
        F.col("volume").cast("double").alias("value"))
    usable = parsed.where(F.size("edges") > 0).withColumnRenamed("request_id", "response_id")
    return changed_values(usable, request, points)


def landing_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every electricity and traffic value that a repeated download added,
    removed or changed, with its count before and after."""
    use_utc(spark)
    grid = grid_revisions_from(read_payloads(spark, root, "grid_documents", "doc_id"))
    road = traffic_revisions_from(read_payloads(spark, root, "road_payloads", "request_id"))
    columns = ["response_id", "previous_id", "series", "time", "value", "n_before", "n_after"]
    return (grid.select(F.lit("grid").alias("feed"), *columns)
                .unionByName(road.select(F.lit("traffic").alias("feed"), *columns)))
