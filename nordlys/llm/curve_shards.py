"""Shards along a Hilbert curve through document metadata.

Several metadata columns are cut into ranges of about equal weight, which
gives every document a cell in a grid. A Hilbert curve visits all cells and
moves to a neighbouring cell at each step, so cutting the documents, sorted by
their place on the curve, into equal runs gives shards that are compact in all
dimensions at once: a filter on any of them skips most files by their minimum
and maximum values. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.llm.common import durable, let
from nordlys.sources.io import read_table

RANGE_BITS = 5


def hilbert_index(cell: Column, dimensions: int, bits: int = RANGE_BITS) -> Column:
    """Place on the Hilbert curve of a grid cell (array of ``dimensions``
    integers below ``2 ** bits``), after Skilling's bit transposition."""
    axis_bits = lambda lowest: F.array(*[
        F.struct(F.lit(1 << b).alias("bit"), F.lit(a).alias("axis"))
        for b in range(bits - 1, lowest - 1, -1) for a in range(dimensions)])

    def turn(axes: Column, step: Column) -> Column:
        """Mirror or swap the lower bits, as the bit of one axis says."""
        bit, axis = step["bit"], step["axis"]
        first, own = F.get(axes, F.lit(0)), F.get(axes, axis)
        swap = first.bitwiseXOR(own).bitwiseAND(bit - 1)
        return F.transform(axes, lambda x, i: (
            F.when(own.bitwiseAND(bit) != 0, F.when(i == 0, x.bitwiseXOR(bit - 1)).otherwise(x))
            .when((axis > 0) & ((i == 0) | (i == axis)), x.bitwiseXOR(swap)).otherwise(x)))

    def gray(axes: Column) -> Column:
        return F.transform(axes, lambda _, i: F.aggregate(
            F.slice(axes, 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))

    def untangle(axes: Column) -> Column:
        last = F.get(axes, F.lit(dimensions - 1))
        flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(1, bits)]), F.lit(0), lambda t, bit: F.when(
            last.bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t))
        return let(flips, lambda f: F.transform(axes, lambda x: x.bitwiseXOR(f)))

    def interleave(axes: Column) -> Column:
        return F.aggregate(axis_bits(0), F.lit(0).cast("bigint"), lambda total, d: total * 2 + F.when(
            F.get(axes, d["axis"]).bitwiseAND(d["bit"]) != 0, 1).otherwise(0))

    turned = F.aggregate(axis_bits(1), cell.cast("array<int>"), turn)
    return let(turned, lambda t: let(gray(t), lambda g: let(untangle(g), interleave)))


def range_of(value: Column, borders: list) -> Column:
    """Number of borders at or below the value; 0 for NULL."""
    if not borders:
        return F.lit(0)
    array = F.array(*map(F.lit, borders))
    return F.when(value.isNull(), F.lit(0)).otherwise(F.size(F.filter(array, lambda b: b <= value)))


def text_borders(rows: DataFrame, column: str) -> list[str]:
    """Values that cut the rows, sorted by a string column, into ranges of about equal
    weight. Whole values are compared, so it does not matter how they begin.

    Each distinct value is counted once and sorted across tasks; only the borders
    come back.
    """
    counts = durable(rows.select(F.col(column).alias("value")).where("value is not null")
                     .groupBy("value").agg(F.count(F.lit(1)).alias("n"))
                     .repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    sizes = sorted((r["part"], r["n"]) for r in counts.groupBy("part").agg(F.sum("n").alias("n")).collect())
    if not sizes:
        return []
    before = [sum(n for _, n in sizes[:i]) for i in range(len(sizes))]
    total = before[-1] + sizes[-1][1]
    starts = rows.sparkSession.createDataFrame(
        [(part, first) for (part, _), first in zip(sizes, before)], "part int, first bigint")
    upto = F.col("first") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranges = lambda weight: F.floor(weight * 2 ** RANGE_BITS / total)
    crossing = (counts.join(starts, "part").select("value", "n", upto.alias("upto"))
                .where((ranges(F.col("upto") - F.col("n")) < ranges(F.col("upto"))) & (F.col("upto") > F.col("n"))))
    return sorted(r["value"] for r in crossing.select("value").collect())


def curve_shards(rows: DataFrame, dimensions: list[str], shards: int, tie_breakers: list[str]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, cut along the Hilbert curve.

    Shards hold equal numbers of rows, at most one apart, and slots count from
    0 without gaps. ``tie_breakers`` order rows inside a cell; rows equal in
    them are interchangeable. Keep ``rows`` narrow: they are sorted and stored
    once. NULL falls into the first range of its dimension.
    """
    kinds = dict(rows.dtypes)
    parts = [i / 2 ** RANGE_BITS for i in range(1, 2 ** RANGE_BITS)]
    # At most 32 borders per dimension come back.
    borders = {c: text_borders(rows, c) for c in dimensions if kinds[c] == "string"}
    numbers = {c: F.col(c).cast("double") for c in dimensions if c not in borders}
    if numbers:
        found = rows.select(*[F.percentile_approx(n, parts, 10_000) for n in numbers.values()]).first()
        borders |= {c: sorted(set(b or [])) for c, b in zip(numbers, found)}
    cell = F.array(*[range_of(numbers.get(c, F.col(c)), borders[c]) for c in dimensions])
    placed = rows.select(F.struct("*").alias("row"), hilbert_index(cell, len(dimensions)).alias("place"))
    order = ["place", *[F.col("row")[c] for c in tie_breakers]]
    part = F.shiftright(F.monotonically_increasing_id(), 33)
    offset = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = durable(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                      .select("row", "place", part.alias("part"), offset.alias("offset")))
    # One count per partition of the sorted table gives each its first rank.
    counts, before, starts = {r["part"]: r["count"] for r in ordered.groupBy("part").count().collect()}, 0, []
    for number in sorted(counts):
        starts.append((number, before))
        before += counts[number]
    total = max(before, 1)
    ordered = ordered.join(rows.sparkSession.createDataFrame(starts, "part bigint, first bigint"), "part")
    rank = F.col("first") + F.col("offset")
    return (ordered.select("row", "place", rank.alias("rank"))
            .withColumn("shard", F.expr(f"(rank * {shards}L) div {total}L"))
            .select("row.*", "place", F.col("shard").cast("int").alias("shard"),
                    (F.col("rank") - F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L"))
                    .alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, rows in slot order, for readers that prune files."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 40 shards that are compact in
    size, language and source."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    docs = read_table(spark, root, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "lang", "source")
    sharded = curve_shards(docs, ["size", "lang", "source"], 40, ["doc_id", "text_crc32"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
