"""Joins of intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_overlapping(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str],
                     right_span: tuple[str, str], bucket_hours: int = 24 * 30) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose time spans share some time.

    Spans are half-open (start, end) columns. Every row goes to each time bucket
    that its span touches, so equal keys and buckets meet in an ordinary hash or
    sort-merge join, and a key with many spans is spread over its buckets. A pair
    counts only in the bucket in which the shared time begins, so it appears
    once. ``keys`` appear once in the result; other names must differ.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / (3600 * bucket_hours))

    def placed(rows: DataFrame, span: tuple[str, str]) -> DataFrame:
        start, end = F.col(span[0]), F.col(span[1])
        last = bucket(end - F.expr("INTERVAL 1 MICROSECOND"))
        return rows.where(start < end).select("*", F.explode(F.sequence(bucket(start), last)).alias("_bucket"))

    shared_from = F.greatest(F.col(left_span[0]), F.col(right_span[0]))
    pairs = placed(left, left_span).join(placed(right, right_span), [*keys, "_bucket"])
    return (pairs.where((F.col(left_span[0]) < F.col(right_span[1])) & (F.col(right_span[0]) < F.col(left_span[1]))
                        & (bucket(shared_from) == F.col("_bucket")))
                 .drop("_bucket"))
