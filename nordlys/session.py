"""Session set-up and shared storage locations.

All timestamps in this library are UTC instants, so every job pins the
session time zone to UTC before it builds a plan.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.nordlys.outputDir"
# Version of the layout of job output tables; part of every output folder
# name, so tables written by an older layout are never appended to.
OUTPUT_LAYOUT = "layout5"


def build_session(master: str = "local[*]", app: str = "nordlys",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return use_utc(spark)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; all parsing and formatting relies on it.

    JSON objects that repeat a key are well-formed, so parsing must accept them.
    Landed responses take up to 100 KB each, so that a scan task would hold 400 MB
    of them at once with Spark's batches of 4096 rows.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "128")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist (it names shared storage). In local
    mode, where it is often unset, a fresh folder is created for this session.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    path = tempfile.mkdtemp(prefix="nordlys-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from
    there: for tables that later steps use more than once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Where a job writes its tables: ``spark.nordlys.outputDir``/<job>.

    With ``source`` (the landed-table folder the job reads), the folder is
    also keyed by that source, so checkpoints and progress of one input are
    never mixed with another's. Without that setting, outputs go to
    ``nordlys-output`` in the folder that ``spark.checkpoint.dir`` names,
    which stays the same from one session to the next: a job started in a new
    session goes on where the last one stopped.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        # Spark checkpoints of a session go to a new folder inside the named one.
        own = checkpoint_dir(spark).rstrip("/")
        named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or os.path.dirname(own)
        root = os.path.join(named.rstrip("/"), "nordlys-output")
    if source is None:
        return os.path.join(root, job)
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return os.path.join(root, job, f"{OUTPUT_LAYOUT}-{digest}")
