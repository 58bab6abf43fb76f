"""Table I/O.

Landed feeds are Parquet tables named ``<root>/<name>.parquet``. Outputs are
headed UTF-8 CSV (no byte-order mark, no index column) or Parquet. Per-unit
checkpoints are partitioned folders, so a rerun adds or replaces whole units
instead of duplicating them.
"""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from nordlys.functions import day_at_offset

PARSE_TASKS_KEY = "spark.nordlys.parseTasks"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_payloads(spark: SparkSession, root: str, name: str, *keys: str) -> DataFrame:
    """Read a landed payload table whose bodies are parsed downstream."""
    return spread_for_parsing(read_table(spark, root, name), *keys)


def spread_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to ``spark.nordlys.parseTasks`` tasks, if that option is set.

    Parsing XML or JSON costs far more CPU per byte than reading it. Landed
    tables of a few small files scan in a few tasks, so sessions that work on
    such tables set the option; large tables scan in many tasks as they are.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS_KEY, None)
    return df.repartition(int(tasks), *keys) if tasks else df


def publish(df: DataFrame, path: str, order: list[Column] | None = None) -> DataFrame:
    """Write a job's table, replacing its previous version, and return it.

    The rows are computed once into ``path``/parquet; the headed CSV beside it
    is written from that copy, sorted by ``order`` where given.
    """
    write_parquet(df, os.path.join(path, "parquet"))
    table = df.sparkSession.read.schema(df.schema).parquet(os.path.join(path, "parquet"))
    table = table.orderBy(*order) if order else table
    write_csv(table, os.path.join(path, "csv"))
    return table


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed UTF-8 CSV; values containing the separator are quoted."""
    (df.write.mode(mode).option("header", True).option("encoding", "UTF-8")
       .option("escapeQuotes", True).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def kept_table(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once into the Parquet table at ``path``, replacing its
    previous version, and read it from there.

    For large tables that later steps use more than once: columns are compressed
    and read only where needed, and no memory is held between the steps.
    """
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str, **totals: Column) -> dict[str, object]:
    """Replace the Parquet table at ``path`` and return ``totals`` of the rows written.

    The aggregates are taken by the tasks that write, so the rows are neither
    computed nor read a second time. No shuffle follows them: a task that is
    repeated after a lost executor counts once.
    """
    written = Observation()
    write_parquet(df.observe(written, *[total.alias(name) for name, total in totals.items()]), path)
    return written.get


def write_ranges(df: DataFrame, path: str, order: list[str], rows_per_file: int = 5_000_000) -> None:
    """Replace the Parquet table at ``path`` by files that each hold one range of ``order``.

    A filter on the first columns of ``order`` then skips most files by their
    statistics. All columns take part in the ranges, so a value that holds
    many rows spreads over several tasks.
    """
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
       .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path))


def read_market_archive(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Pieces ``value`` of large XML files, each ending with one market series.

    The end tag of a series serves as line separator, so Spark splits a file
    among tasks and no task holds a whole document. ``prefix`` is the namespace
    prefix of the elements, if any, with its colon. Folders named ``key=value``
    give columns.
    """
    end = f"</{prefix}TimeSeries>"
    pieces = spark.read.option("lineSep", end).text(path)
    return pieces.where(F.col("value").contains(f"<{prefix}TimeSeries")).withColumn(
        "value", F.concat("value", F.lit(end)))


def write_monthly_csv(df: DataFrame, path: str, time_col: str, sort_cols: list[str]) -> None:
    """One sorted CSV file per month of ``time_col`` at UTC+01:00.

    One file per month means one task per month, so this is for tables whose
    months stay small, such as the units of a few countries.
    """
    out = df.withColumn("month", F.date_format(day_at_offset(time_col), "yyyy-MM"))
    (out.repartition("month").sortWithinPartitions("month", *sort_cols)
        .write.mode("overwrite").option("header", True).partitionBy("month").csv(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def done_partitions(spark: SparkSession, path: str, keys: list[str],
                    schema: StructType | None = None) -> DataFrame | None:
    """Distinct partition values already written under ``path``.

    Uses the ``binaryFile`` source without its ``content`` column, so only
    the file listing is read (distributed), never the files themselves.
    ``schema`` gives the key types. Returns None when nothing is written yet.
    """
    if not table_exists(spark, path):
        return None
    try:
        listed = spark.read.format("binaryFile").option("basePath", path).load(path)
    except AnalysisException:
        return None
    if not set(keys) <= set(listed.columns):
        return None
    cols = [F.col(k).cast(schema[k].dataType).alias(k) if schema is not None else F.col(k)
            for k in keys]
    return listed.select(*cols).distinct()


def write_partitioned_checkpoints(df: DataFrame, path: str, keys: list[str],
                                  fmt: str = "csv", replace: bool = False, together: bool = False) -> None:
    """Write one compressed file per unit (distinct ``keys``) under ``path``.

    Without ``replace``, callers pass only units that are not written yet (see
    ``done_partitions``); they are appended as new unit folders and no existing
    folder is touched or renamed. With it, units written before are replaced.
    Rows of a unit go to one task, so each unit folder holds a single file;
    ``together`` says that they are in one task already. The commit protocol
    keeps the units of a failed job invisible; only ``write_unit_files``, used for
    CSV units that are together in a mounted folder, leaves those that are complete.
    """
    local = local_folder(df.sparkSession, path)
    if together and local and fmt == "csv" and not replace:
        write_unit_files(df, local, keys)
        return
    w = (df if together else df.repartition(*keys)).write.partitionBy(*keys)
    w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic") if replace else w.mode("append")
    if fmt == "csv":
        w.option("header", True).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").csv(path)
    else:
        w.parquet(path)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` without its scheme if it lies in a mounted file system, else None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_unit_files(df: DataFrame, folder: str, keys: list[str]) -> None:
    """One gzip CSV per unit in a mounted ``folder``, laid out as Spark's writer does.

    For many small units with whole numbers as ``keys``, each in one task. Spark's
    writer starts a process for every new file and folder there to set its
    permissions, which takes longer than writing the rows. A file gets its final name
    when it is complete, so a job that stops leaves whole units behind.
    """
    columns = [c for c in df.columns if c not in keys]
    lines = df.select(*[F.col(k).cast("bigint") for k in keys], F.to_csv(F.struct(*columns)).alias("line"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, out = None, None

        def finish() -> None:
            if out:
                out.close()
                os.replace(out.name, os.path.join(os.path.dirname(out.name), "part-0.csv.gz"))

        for batch in batches:
            values = np.array([batch.column(k).to_numpy() for k in keys])
            starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *starts], [*starts, len(batch)]):
                if start < end and unit != (unit := values[:, start].tolist()):
                    finish()
                    place = os.path.join(folder, *[f"{k}={v}" for k, v in zip(keys, unit)])
                    os.makedirs(place, exist_ok=True)
                    out = gzip.open(os.path.join(place, f".part-{os.urandom(8).hex()}"), "wb", compresslevel=1)
                    out.write((",".join(columns) + "\n").encode())
                if start < end:
                    out.write(("\n".join(batch.column("line")[start:end].to_pylist()) + "\n").encode())
        finish()
        yield from ()

    lines.sortWithinPartitions(*keys).mapInArrow(write, "unit bigint").write.format("noop").mode("overwrite").save()


def read_csv_parts(spark: SparkSession, path: str, schema: StructType,
                   glob: str | None = None) -> DataFrame:
    """Read headed CSV parts under ``path`` with a declared schema.

    Headers are checked against the schema by name (``enforceSchema`` off),
    so a part with different or reordered columns is an error instead of
    being realigned by position.
    """
    reader = (spark.read.schema(schema).option("header", True)
              .option("enforceSchema", False).option("mode", "FAILFAST"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def compact_checkpoints(spark: SparkSession, parts_path: str, schema: StructType,
                        parquet_path: str, csv_path: str, sort_cols: list[str]) -> DataFrame:
    """Consolidate all checkpoint parts into one Parquet and one CSV table.

    The union is written to Parquet first and the CSV is produced from that
    Parquet copy, so both hold exactly the same rows. ``sort_cols`` order
    the rows inside each output file.
    """
    parts = read_csv_parts(spark, parts_path, schema, glob="*.csv.gz")
    cols = [f.name for f in schema.fields]
    parts.select(*cols).sortWithinPartitions(*sort_cols).write.mode("overwrite").parquet(parquet_path)
    consolidated = spark.read.parquet(parquet_path)
    write_csv(consolidated, csv_path)
    return consolidated
