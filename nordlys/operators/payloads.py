"""Landed payload parsing: JSON traffic responses and XML market documents.

A landed payload table has one row per response with its request keys,
``status`` and ``body``. Bodies are parsed with ``try_parse_json`` or
``from_xml`` into a declared, minimal type, followed by ``explode``; nothing
runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.functions import parse_timestamp, percent_to_fraction

# ------------------------------------------------------------------- JSON

_MEASURE = "struct<volumeNumbers: struct<volume: bigint>, coverage: struct<percentage: double>>"
_LENGTHS = f"array<struct<lengthRange: struct<representation: string>, total: {_MEASURE}>>"


_EDGES = "$.data.trafficData.volume.byHour.edges"
COUNT_ONLY = "array<variant>"


def edges_type(with_lengths: bool = False) -> str:
    """Type of the edges of an hourly-volume response (fields we read only)."""
    lengths = f", byLengthRange: {_LENGTHS}" if with_lengths else ""
    return f"array<struct<node: struct<`from`: string, total: {_MEASURE}{lengths}>>>"


# Vehicle-length ranges reported when a response carries no length breakdown
# (labels exactly as the feed writes them).
DEFAULT_LENGTH_RANGES = [
    "[...,5.6)", "[5.6,...)", "[5.6,7.6)", "[7.6,12.5)", "[12.5,16.0)", "[16.0,24.0)", "[24.0,..)",
]
SHORT_RANGE, LONG_RANGE = "[...,5.6)", "[5.6,...)"


def parse_traffic(payloads: DataFrame, edges: str | None = None) -> DataFrame:
    """Add ``well_formed`` and, with the type ``edges``, the column ``edges``
    (NULL unless status 200 and well-formed).

    Well-formedness is a matter of JSON alone: a value of another type than
    expected becomes NULL and leaves its neighbours as they are. The body is
    parsed once per row. Callers filter on plain columns (such as ``status``)
    before calling, so those filters reach the scan, and keep filters on the
    parsed columns after any ``explode``: a filter placed on them directly
    would be pushed below the parse and evaluate it again.
    """
    staged = payloads.withColumn("_j", F.try_parse_json("body"))
    parsed = staged.withColumn("well_formed", F.col("_j").isNotNull())
    if edges:
        parsed = parsed.withColumn("edges", F.when(
            F.col("status") == 200, F.try_variant_get("_j", _EDGES, edges)))
    return parsed.drop("_j")


def traffic_edges(payloads: DataFrame, with_lengths: bool = False) -> DataFrame:
    """One row per edge of every counting response (status 200, well-formed)."""
    landed = payloads.select("request_id", "npra_id", "fetched_at", "status", "body") \
        .filter(F.col("status") == 200)
    return edge_rows(parse_traffic(landed, edges_type(with_lengths)), with_lengths)


def edge_rows(parsed: DataFrame, with_lengths: bool = False) -> DataFrame:
    """One row per edge of parsed responses.

    Columns: ``request_id, npra_id, fetched_at, pos, from_text, time, volume,
    coverage`` and ``lengths`` when requested. ``time`` is the instant of
    ``node.from`` (offset honoured); edges whose ``from`` does not parse are
    dropped.
    """
    return response_rows(parsed, with_lengths).filter(F.col("pos").isNotNull() & F.col("time").isNotNull())


def response_rows(parsed: DataFrame, with_lengths: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``edge_rows`` and ``keep`` for every edge, usable or not.

    A response without edges has one row without ``pos``; any other has exactly
    one row with ``pos`` 0. ``lengths`` holds one array per measure, which takes
    less than half the room of an array of nested ranges.
    """
    exploded = parsed.select("request_id", "npra_id", "fetched_at", *keep,
                             F.posexplode_outer("edges").alias("pos", "e"))
    node = F.col("e.node")
    cols = [
        "request_id", "npra_id", "fetched_at", *keep, "pos",
        node["from"].alias("from_text"),
        parse_timestamp(node["from"]).alias("time"),
        node["total"]["volumeNumbers"]["volume"].alias("volume"),
        percent_to_fraction(node["total"]["coverage"]["percentage"]).alias("coverage"),
    ]
    if with_lengths:
        ranges = node["byLengthRange"]
        cols.append(F.struct(ranges["lengthRange"]["representation"].alias("length"),
                             ranges["total"]["volumeNumbers"]["volume"].alias("volume"),
                             ranges["total"]["coverage"]["percentage"].alias("percentage")).alias("lengths"))
    return exploded.select(*cols)


def first_landing_per_hour(edges: DataFrame, tasks: int | None = None, slices: int = 1, zone: str = "UTC") -> DataFrame:
    """Per (npra_id, time) keep the edge from the earliest landing.

    Order: ``fetched_at``, then the smaller ``request_id``, then document
    order. An hour lands a few times at most, so partial aggregation would sort
    all rows of a scan task in memory and reduce next to nothing. The rows go
    straight into the shuffle instead and are sorted once, in tasks whose size
    does not follow that of the landed files.

    With ``tasks``, that many tasks take the rows. Each month of ``zone`` lies in at
    most ``slices`` of them, as tables that are stored by month need it.
    """
    others = [c for c in edges.columns if c not in ("npra_id", "time")]
    place = []
    if tasks:
        month = F.trunc(F.from_utc_timestamp("time", zone), "month")
        place_of = F.xxhash64(month, F.pmod(F.xxhash64("npra_id"), F.lit(slices)))
        edges = edges.withColumn("_place", place_of).repartition(tasks, "_place")
        place = ["_place"]
    landings = Window.partitionBy(*place, "npra_id", "time").orderBy("fetched_at", "request_id", "pos")
    return (edges.withColumn("_earlier", F.lag("pos").over(landings)).filter(F.col("_earlier").isNull())
                 .select("npra_id", "time", *others))


def length_rows(hours: DataFrame) -> DataFrame:
    """One row per length range of each hour; 7 default ranges when none.

    A partial list is kept as it is. Expects ``lengths`` from
    ``traffic_edges(..., with_lengths=True)``.
    """
    labels = F.col("lengths.length")
    labels = F.when(F.size(labels) > 0, labels).otherwise(F.array(*map(F.lit, DEFAULT_LENGTH_RANGES)))
    rows = hours.select("npra_id", "time", "from_text", "lengths", F.posexplode(labels).alias("_i", "length"))
    return rows.select(
        "npra_id", "time", "from_text", "length",
        F.get("lengths.volume", "_i").alias("volume"),
        percent_to_fraction(F.get("lengths.percentage", "_i")).alias("coverage"))


# -------------------------------------------------------------------- XML

SERIES_FIELDS = (
    "MktPSRType struct<psrType: string, RegisteredResource: "
    "array<struct<name: string, productionType: string>>>, "
    "Period array<struct<timeInterval: struct<start: string>, resolution: string, "
    "Point: array<struct<position: string, quantity: string>>>>")
MARKET_SCHEMA = f"TimeSeries array<struct<{SERIES_FIELDS}>>, _corrupt_record string"

_XML_OPTS = {"ignoreNamespace": "true", "mode": "PERMISSIVE",
             "columnNameOfCorruptRecord": "_corrupt_record"}

# Root element of an acknowledgement ("no data") document, with or without a
# namespace prefix. Declarations, comments and a document type may stand before
# it. The pattern is anchored at the start of the body, so the match over the
# whole text stops right after the root tag.
_ACK_ROOT = (r"^\uFEFF?\s*(?:(?:<\?[\s\S]*?\?>|<!--[\s\S]*?-->|<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>)\s*)*"
             r"<(?:[A-Za-z_][\w.-]*:)?Acknowledgement_MarketDocument[\s/>]")


def parse_market(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document), ``well_formed``, ``is_ack`` and
    ``counting`` (status 200, well-formed, not an acknowledgement).

    The body is parsed once per row as long as no filter on the parsed
    columns sits directly above: select with ``counting`` as an ordering
    (``max_by`` skips NULL orderings) or in ``market_points``, not with a
    filter.
    """
    staged = docs.withColumn("doc", F.from_xml(F.col("body"), MARKET_SCHEMA, _XML_OPTS))
    well_formed = (F.length(F.trim("body")) > 0) & F.col("doc._corrupt_record").isNull()
    return (staged.withColumn("well_formed", well_formed)
                  .withColumn("is_ack", F.col("body").rlike(_ACK_ROOT))
                  .withColumn("counting", (F.col("status") == 200) & F.col("well_formed")
                              & ~F.col("is_ack")))


def parse_series(pieces: DataFrame, text: str = "value") -> DataFrame:
    """Add ``doc``, as ``parse_market`` does, for text that holds one series each.

    What stands before the series is skipped, so a piece may begin with the head
    of its document. Element names may carry a prefix. A piece without a whole
    series gives no points.
    """
    plain = F.regexp_replace(text, r"<(/?)[A-Za-z_][\w.-]*:", "<$1")
    series = F.from_xml(F.regexp_extract(plain, r"(?s)<TimeSeries[\s>].*", 0), SERIES_FIELDS, _XML_OPTS)
    return pieces.withColumn("doc", F.struct(F.array(series).alias("TimeSeries")))


def _to_int(c: Column) -> Column:
    return F.when(F.trim(c).rlike(r"^[+-]?[0-9]+$"), F.trim(c).try_cast("int"))


def _to_double(c: Column) -> Column:
    return F.when(F.trim(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  F.trim(c).try_cast("double"))


def market_points(parsed: DataFrame, keep: list[str], only_counting: bool = False,
                  fixed_step_minutes: int | None = None) -> DataFrame:
    """One row per Point of the parsed documents.

    Each Period uses its own start and step (``PT15M`` is 15 minutes, any
    other resolution one hour). Periods without a parsable start and points
    without position or quantity are skipped. Adds ``psr_type``, ``unit`` (the
    series' last registered unit), ``step_minutes``, ``timestamp``, ``quantity`` and the document order
    ``ts_pos, period_pos, point_pos``. ``fixed_step_minutes`` forces one
    step for every period whatever its resolution (for comparisons with
    series built under that assumption). With ``only_counting`` the points
    of non-counting documents are left out. Outer explodes with filters
    after them keep Catalyst from inferring filters that would re-run the
    parse below the generators.
    """
    ts_arr = F.col("doc.TimeSeries")
    if only_counting:
        ts_arr = F.when(F.col("counting"), ts_arr)
    series = (parsed.select(*keep, F.posexplode_outer(ts_arr).alias("ts_pos", "ts"))
                    .filter(F.col("ts_pos").isNotNull()))
    units = F.col("ts.MktPSRType.RegisteredResource")
    periods = (series.select(*keep, "ts_pos", F.col("ts.MktPSRType.psrType").alias("psr_type"),
                             F.try_element_at(units, F.lit(-1))["name"].alias("unit"),
                             F.posexplode_outer("ts.Period").alias("period_pos", "p"))
                     .filter(F.col("period_pos").isNotNull()))
    periods = (periods
               .withColumn("start", parse_timestamp(F.trim(F.col("p.timeInterval.start"))))
               .withColumn("step_minutes",
                           F.lit(fixed_step_minutes) if fixed_step_minutes is not None else
                           F.when(F.trim(F.col("p.resolution")) == "PT15M", F.lit(15)).otherwise(60))
               .filter(F.col("start").isNotNull()))
    points = (periods.select(*keep, "ts_pos", "psr_type", "unit", "period_pos", "start", "step_minutes",
                             F.posexplode_outer("p.Point").alias("point_pos", "pt"))
                     .filter(F.col("point_pos").isNotNull()))
    points = (points.withColumn("position", _to_int(F.col("pt.position")))
                    .withColumn("quantity", _to_double(F.col("pt.quantity")))
                    .filter(F.col("position").isNotNull() & F.col("quantity").isNotNull()))
    return (points.withColumn("timestamp", F.timestamp_add(
                "MINUTE", (F.col("position") - 1) * F.col("step_minutes"), F.col("start")))
                  .drop("pt", "start"))


# ------------------------------------------------------ tables in payloads

def csv_payload_rows(payloads: DataFrame, body: str, columns: list[str],
                     keep: list[str] | None = None) -> DataFrame:
    """Rows of headed CSV text held in a payload column, all values as text.

    Published statistics come as CSV text (long form: dimension columns and
    a value column). Each line after the header becomes a row; the header
    names are replaced by ``columns``, so every value is read as a string
    (codes such as ``0301`` keep their zeros). Blank lines are skipped. The
    line position is kept as ``line`` to preserve the published order.
    """
    keep = keep or []
    schema = ", ".join(f"`{c}` string" for c in columns)
    lines = payloads.select(*keep, F.posexplode(F.split(F.col(body), r"\r?\n")).alias("line", "text"))
    rows = lines.filter((F.col("line") > 0) & (F.length(F.trim("text")) > 0))
    parsed = rows.select(*keep, "line", F.from_csv("text", schema).alias("r"))
    return parsed.select(*keep, "line", *[F.col(f"r.`{c}`").alias(c) for c in columns])


def json_records(payloads: DataFrame, body: str, record_schema: str, path: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per element of a JSON array, at the root or under ``path``.

    ``record_schema`` is the DDL of one element; ``path`` is a dotted path of
    object fields leading to the array (for example ``correspondenceItems``).
    """
    keep = keep or []
    array_type = f"array<struct<{record_schema}>>"
    if path:
        parts = path.split(".")
        inner = array_type
        for part in reversed(parts[1:]):
            inner = f"struct<`{part}`: {inner}>"
        parsed = F.from_json(F.col(body), f"`{parts[0]}` {inner}")
        arr = parsed
        for part in parts:
            arr = arr[part]
    else:
        arr = F.from_json(F.col(body), array_type)
    return payloads.select(*keep, F.inline(arr))
