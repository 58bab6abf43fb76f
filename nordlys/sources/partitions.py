"""Tables partitioned by a time key, kept current by rewriting only the
partitions that new rows touch."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nordlys.sources.io import table_exists

# Files written per time partition.
FILES_PER_PARTITION = 8
# Rows that a merging task sorts, and files that a writing task keeps open.
ROWS_PER_TASK = 100_000
OPEN_FILES = 64


def merge_partitions(new_rows: DataFrame, path: str, part_col: str, reduce: Callable[..., DataFrame],
                     deals: bool = False) -> DataFrame | None:
    """Rewrite the partitions of ``path`` that ``new_rows`` touches.

    Each becomes ``reduce`` of its stored and its new rows, so merging the same
    rows again changes nothing. ``new_rows`` is read twice; callers keep it in a
    table (``kept_table``) where it is costly to compute. The touched partition
    values (a short list of months or years) are the only thing brought to the
    driver. A dynamic overwrite replaces the old files once all new ones are
    written, so the merge can read the partitions that it rewrites. Returns the
    touched partitions as they are stored then, or None.

    With ``deals``, ``reduce`` also gets the number of tasks that the rows call for
    and the number of slices to make of each partition. It deals whole slices to the
    tasks, and the result is written from there without another shuffle.
    """
    spark = new_rows.sparkSession
    part_type = new_rows.schema[part_col].dataType
    touched = [r[0] for r in new_rows.select(part_col).distinct().collect()]
    if not touched:
        return None
    combined = new_rows
    if table_exists(spark, path):
        try:
            current = (spark.read.option("basePath", path).parquet(path)
                       .withColumn(part_col, F.col(part_col).cast(part_type))
                       .filter(F.col(part_col).isin(touched)))
            combined = current.select(*new_rows.columns).unionByName(new_rows)
        except AnalysisException:
            combined = new_rows
    if deals:
        tasks = max(FILES_PER_PARTITION, math.ceil(combined.count() / ROWS_PER_TASK))
        slices = math.ceil(2 * tasks / len(touched))
        write_partitions(reduce(combined, tasks, slices).select(*new_rows.columns), path, part_col)
    else:
        replace_partitions(reduce(combined).select(*new_rows.columns), path, part_col)
    return (spark.read.schema(new_rows.schema).parquet(path).select(*new_rows.columns)
            .filter(F.col(part_col).isin(touched)))


def replace_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Replace the partitions of ``path`` that ``df`` holds and leave the others.

    Each time partition is dealt to at most ``FILES_PER_PARTITION`` tasks, so that
    it is written as a few files by more than one task.
    """
    spread = F.pmod(F.xxhash64(*[c for c in df.columns[:2]]), F.lit(FILES_PER_PARTITION))
    (df.repartition(part_col, spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(part_col).parquet(path))


def write_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """``replace_partitions`` for rows whose tasks hold few partitions each.

    Every task writes its rows as they come, with a file open for each partition,
    so the rows are neither shuffled nor sorted.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(OPEN_FILES))
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(part_col).parquet(path))
    finally:
        conf.set(key, before)
