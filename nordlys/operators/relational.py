"""Relational building blocks: per-key selection,
distributed ranking, pivots and weighted re-aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order``.

    Runs as an aggregate with map-side partial aggregation (a sort-based one,
    since the buffer holds a struct), so a key that holds a large share of
    the rows is reduced before the shuffle instead of landing whole in one
    task.
    """
    cols = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by if latest else F.min_by
    return (df.groupBy(*keys).agg(pick(payload, ordering).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def global_rank(df: DataFrame, order_col: str, name: str = "rank",
                bucket_width: int = 100_000) -> DataFrame:
    """0-based position of each row in the order of the integer ``order_col``.

    Rows fall into buckets of ``bucket_width`` consecutive values; a row's
    rank is the number of rows in lower buckets plus its row number inside
    its bucket. Buckets depend only on the values, so the result does not
    depend on partitioning or on re-execution, and no step gathers the table
    into one partition: windows run per bucket (at most ``bucket_width``
    distinct values), and the offsets are one row per non-empty bucket,
    which AQE broadcasts when small.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    staged = df.withColumn("_bucket", bucket)
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1)
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, "_bucket")
                 .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
                 .drop("_bucket", "_local", "_off"))


def pivot_strict(df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str,
                 values: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with one value per cell.

    Identical repeated cells count once; two different values for one cell
    raise an error at run time.
    """
    names = list(names or values)
    aggs = []
    for v, n in zip(values, names):
        cell = F.when(F.col(pivot_col) == v, F.col(value_col))
        aggs.append(F.when(F.count_distinct(cell) > 1,
                           F.raise_error(F.lit(f"conflicting values for {n}")).cast("double"))
                    .otherwise(F.max(cell)).alias(n))
    return df.groupBy(*keys).agg(*aggs)


def weighted_mean(df: DataFrame, keys: Sequence[str], weight: str, value: str,
                  weight_name: str, mean_name: str) -> DataFrame:
    """``sum(w * x) / sum(w)`` per key.

    Rows with a weight and no value still count in the denominator; rows
    without a weight add nothing; empty sums are 0 and a zero denominator
    gives NULL.
    """
    w, x = F.col(weight), F.col(value)
    num = F.coalesce(F.sum(w * x), F.lit(0.0))
    den = F.coalesce(F.sum(w), F.lit(0.0))
    return df.groupBy(*keys).agg(
        den.cast("bigint").alias(weight_name),
        F.try_divide(num, F.when(den != 0, den)).alias(mean_name))


def drop_zero_groups(df: DataFrame, group_keys: Sequence[str], value: str) -> DataFrame:
    """Drop groups whose values sum to 0 (an all-NULL group sums to 0).

    Uses a window over ``group_keys``; callers apply it where groups have a
    bounded size (one row per age or type), so no task gets an unbounded group.
    """
    total = F.coalesce(F.sum(value).over(Window.partitionBy(*group_keys)), F.lit(0))
    return df.withColumn("_group_total", total).filter(F.col("_group_total") != 0).drop("_group_total")


def content_digest(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key a ``digest`` of the rows' ``columns``: equal for equal rows in any
    order, repeats counted."""
    row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    total = F.sum(F.xxhash64(row).cast("decimal(20,0)"))
    return df.groupBy(*keys).agg(F.concat_ws(":", F.count(F.lit(1)), total, F.bit_xor(F.xxhash64(F.lit(1), row)))
                                  .alias("digest"))


def lookup_required(df: DataFrame, dim: DataFrame, key: str, what: str = "key") -> DataFrame:
    """Join ``dim`` on ``key`` and fail the job when a key has no match.

    For mappings that must be complete (a request naming an unknown zone is
    a configuration error, not missing data).
    """
    tagged = dim.withColumn("_found", F.lit(True))
    joined = df.join(tagged, key, "left")
    # The check replaces the key column itself, so it cannot be pruned away.
    checked = F.when(F.col("_found").isNull() & F.col(key).isNotNull(),
                     F.raise_error(F.concat(F.lit(f"unknown {what}: "), F.col(key).cast("string")))) \
        .otherwise(F.col(key))
    return joined.withColumn(key, checked).drop("_found")
