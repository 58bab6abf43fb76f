"""Time spines, request windows, gap filling and splicing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_intervals(start: Column, end: Column, hours: int = 100) -> Column:
    """Window starts ``start + k * hours`` while before ``end``.

    The last window is not clipped; ``start >= end`` (or a NULL bound) gives
    no windows. Use with ``explode``.
    """
    step = F.expr(f"INTERVAL {hours} HOURS")
    last = end - F.expr("INTERVAL 1 MICROSECOND")
    return F.when(start < end, F.sequence(start, last, step)).otherwise(F.array())


def expand_years(first_year: Column, last_year: Column) -> Column:
    """Years from first to last inclusive; reversed or NULL bounds give none."""
    return F.when(first_year <= last_year, F.sequence(first_year, last_year)).otherwise(F.array())


def interpolate_linear(df: DataFrame, series: Sequence[str], x: str, y: str,
                       out: str, x_numeric: Column | None = None,
                       chunk: Column | None = None) -> DataFrame:
    """Linear interpolation of ``y`` over ``x`` within each series.

    Between two known points a NULL becomes the straight-line value; NULLs
    after the last known point repeat it; NULLs before the first stay NULL.
    Known values never change. Uses two running frames (one ascending, one
    descending), so the cost is linear in the series length.

    With ``chunk`` (a column that grows with ``x``, such as the year), the
    windows run per (series, chunk): the last known point before a chunk
    and the first known point after it come from a small per-chunk
    aggregate, so a very long series is split into bounded pieces instead
    of being sorted in one task.
    """
    xn = x_numeric if x_numeric is not None else F.col(x)
    staged = df.withColumn("_xn", xn.cast("double")).withColumn("_yn", F.col(y).cast("double"))
    known = F.when(F.col("_yn").isNotNull(), F.struct(F.col("_xn").alias("x"), F.col("_yn").alias("y")))
    staged = staged.withColumn("_k", known)
    keys = list(series)
    if chunk is not None:
        staged = staged.withColumn("_chunk", chunk)
        keys = keys + ["_chunk"]
    part = Window.partitionBy(*keys)
    asc = part.orderBy(F.col(x).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = part.orderBy(F.col(x).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (staged.withColumn("_prev", F.last("_k", ignorenulls=True).over(asc))
                    .withColumn("_next", F.last("_k", ignorenulls=True).over(desc)))
    if chunk is not None:
        ends = staged.groupBy(*keys).agg(F.max_by("_k", F.when(F.col("_k").isNotNull(), F.col("_xn")))
                                          .alias("_last"),
                                          F.min_by("_k", F.when(F.col("_k").isNotNull(), F.col("_xn")))
                                          .alias("_first"))
        # One row per chunk: carry the nearest known point across chunks.
        earlier = (Window.partitionBy(*series).orderBy(F.col("_chunk").asc())
                   .rowsBetween(Window.unboundedPreceding, -1))
        later = (Window.partitionBy(*series).orderBy(F.col("_chunk").desc())
                 .rowsBetween(Window.unboundedPreceding, -1))
        ends = ends.select(
            *keys,
            F.last("_last", ignorenulls=True).over(earlier).alias("_carry_prev"),
            F.last("_first", ignorenulls=True).over(later).alias("_carry_next"))
        staged = (staged.join(ends, keys, "left")
                        .withColumn("_prev", F.coalesce("_prev", "_carry_prev"))
                        .withColumn("_next", F.coalesce("_next", "_carry_next"))
                        .drop("_carry_prev", "_carry_next", "_chunk"))
    p, n = F.col("_prev"), F.col("_next")
    between = p.y + (n.y - p.y) * (F.col("_xn") - p.x) / (n.x - p.x)
    filled = (F.when(F.col("_yn").isNotNull(), F.col("_yn"))
               .when(p.isNull(), F.lit(None).cast("double"))
               .when(n.isNull(), p.y)
               .when(n.x == p.x, p.y)
               .otherwise(between))
    return staged.withColumn(out, filled).drop("_k", "_prev", "_next", "_xn", "_yn")


def trailing_means(points: DataFrame, series: Sequence[str], hours: int, at_least: int) -> DataFrame:
    """Mean of the last ``hours`` before and at each point of a series.

    ``points`` has ``series, time, value``, one row per time. A mean covers the
    points later than ``time - hours`` and no later than ``time``, wherever they
    lie; with fewer than ``at_least`` it is left out. Adds ``mean``.

    Windows hold one year of a series. Points of a year's last hours are also
    given to the next year, whose first means reach back to them.
    """
    span = F.expr(f"INTERVAL {hours} HOURS")
    own, reaches = F.year("time"), F.year(F.col("time") + span)
    placed = points.select(*series, "time", "value", F.explode(F.sequence(own, reaches)).alias("_year"))
    micros = hours * 3_600_000_000
    frame = (Window.partitionBy(*series, "_year").orderBy(F.unix_micros("time")).rangeBetween(1 - micros, 0))
    means = placed.select(*series, "time", "value", "_year", F.avg("value").over(frame).alias("mean"),
                          F.count("value").over(frame).alias("_n"))
    return means.where((F.col("_n") >= at_least) & (F.col("_year") == F.year("time"))).drop("_year", "_n")


def runs_of_days(days: DataFrame, series: Sequence[str], day: str, start: str, end: str) -> DataFrame:
    """Longest runs of consecutive days per series, as first and last day."""
    order = Window.partitionBy(*series).orderBy(day)
    run = F.date_sub(day, F.row_number().over(order)).alias("_run")
    return (days.select(*series, day).distinct().select(*series, day, run).groupBy(*series, "_run")
                .agg(F.min(day).alias(start), F.max(day).alias(end)).drop("_run"))
