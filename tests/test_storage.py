"""Tables written with an account, in ranges, and read from large archives."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from nordlys.operators.payloads import market_points, parse_market
from nordlys.plans import electricity, snapshots
from nordlys.sources import read_market_archive, read_payloads, write_counted, write_ranges
from nordlys.sources.io import write_unit_files

START = dt.datetime(2023, 1, 1)


def test_counts_taken_while_writing(spark, scratch_dir):
    table = spark.range(1000).withColumn("v", F.when(F.col("id") % 4 > 0, F.col("id"))).repartition(7)
    counts = {"n": F.count(F.lit(1)), "n_v": F.count("v"), "last": F.max("id")}
    path = os.path.join(scratch_dir, "t")
    assert write_counted(table, path, **counts) == {"n": 1000, "n_v": 750, "last": 999}
    assert spark.read.parquet(path).count() == 1000
    assert write_counted(table.where("id < 0"), path, **counts) == {"n": 0, "n_v": 0, "last": None}
    assert spark.read.parquet(path).count() == 0


def test_snapshot_report_equals_the_written_tables(spark, scratch_dir):
    report = {r.series: r for r in snapshots.series_snapshot_run(spark, data_root("odd"), scratch_dir).collect()}
    times = {"total_load": ("datetime", "Actual"), "traffic_volume": ("time", "volume"), "air_readings": ("time", "value")}
    assert len(report) == 6
    for name, row in report.items():
        time, value = times.get(name, ("timestamp", "quantity"))
        written = spark.read.parquet(os.path.join(scratch_dir, "tables", name))
        want = written.agg(F.count(F.lit(1)), F.count_if(F.col(value).isNull()), F.min(time), F.max(time)).first()
        assert tuple(row)[1:] == tuple(want), name
        assert row.n_rows > 0


def test_one_station_lies_in_few_files(spark, scratch_dir):
    """One of 40 stations holds a third of the rows; two rows have no time."""
    rows = spark.range(12_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 40).alias("station"),
        F.when(F.col("id") > 1, F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(START))).alias("time"), "id")
    write_ranges(rows, scratch_dir, ["station", "time"], rows_per_file=500)
    table = spark.read.parquet(scratch_dir)
    assert_same_rows(table, rows.collect())
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min("station").alias("a"), F.max("station").alias("b"))
    ranges = [(r.a, r.b) for r in files.collect()]
    assert len(ranges) >= 24
    assert sum(a <= 20 <= b for a, b in ranges) <= 2
    assert sum(a <= 7 <= b for a, b in ranges) <= 12


def _archive(spark, path, documents):
    for area, text in documents.items():
        os.makedirs(os.path.join(path, f"area={area}"))
        with open(os.path.join(path, f"area={area}", "dump.xml"), "w", encoding="utf-8") as f:
            f.write(text)


def _series(kind, quantities, prefix=""):
    points = "".join(f"<Point><position>{i}</position><quantity>{q}</quantity></Point>" for i, q in enumerate(quantities, 1))
    text = (f"<TimeSeries><MktPSRType><psrType>{kind}</psrType></MktPSRType><Period><timeInterval><start>2023-01-01T00:00Z"
            f"</start></timeInterval><resolution>PT60M</resolution>{points}</Period></TimeSeries>")
    return text.replace("</", "<\0").replace("<", f"<{prefix}").replace(f"<{prefix}\0", f"</{prefix}")


def test_large_document_is_read_by_several_tasks(spark, scratch_dir):
    """Made-up documents: one of 400 series, one with a prefix, one cut off."""
    whole = "<?xml version='1.0'?>\n<Doc xmlns='u'><mRID>1</mRID>" + "\n".join(_series("B04", [i, 2]) for i in range(400)) + "</Doc>"
    _archive(spark, os.path.join(scratch_dir, "plain"), {"XA1": whole, "XA2": "<Doc>" + _series("B16", [5]) + _series("B16", [6])[:-60], "XA3": ""})
    _archive(spark, os.path.join(scratch_dir, "named"), {"XA1": "<n:Doc xmlns:n='u'>" + _series("B04", [3], "n:") + "</n:Doc>"})
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert read_market_archive(spark, os.path.join(scratch_dir, "plain")).rdd.getNumPartitions() > 3
        points = electricity.archived_generation(spark, os.path.join(scratch_dir, "plain")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(p.quantity for p in points if p.bzn == "XA1") == sorted([*map(float, range(400)), *[2.0] * 400])
    assert [(p.timestamp, p.quantity) for p in points if p.bzn == "XA2"] == [(START, 5.0)]
    named = electricity.archived_generation(spark, os.path.join(scratch_dir, "named"), "n:").collect()
    assert [(p.bzn, p.quantity) for p in named] == [("XA1", 3.0)]


def test_archive_gives_the_points_of_its_documents(spark, scratch_dir):
    docs = read_payloads(spark, data_root("sf0.001"), "grid_documents").where("document_type = 'A75' and status = 200")
    counting = parse_market(docs).where("counting").select("area", "doc_id", "body")
    counting.select("area", "body").write.partitionBy("area").text(os.path.join(scratch_dir, "dump"))
    want = market_points(parse_market(docs.join(counting, "doc_id", "left_semi")), ["area"]).select(
        "area", electricity.psr_short_name(F.col("psr_type")), "timestamp", "quantity")
    assert_same_rows(electricity.archived_generation(spark, os.path.join(scratch_dir, "dump")), want.collect())


def test_daily_energy_of_units(spark):
    day, unit = dt.date(2023, 1, 1), ("XA", "Gas", "North")
    rows = [(*unit, day, 5.0, False), (*unit, day, 2.5, False), (*unit, day, None, False),
            (*unit, dt.date(2023, 1, 2), None, True), ("XA", None, None, day, None, True)]
    units = spark.createDataFrame(rows, "country string, Type string, `Generation Unit` string, day date, generation_MW double, filled boolean")
    got = {tuple(r) for r in electricity.unit_daily_energy_from(units).collect()}
    assert got == {("XA", day, "Gas", "North", 7.5, 2, 0), ("XA", dt.date(2023, 1, 2), "Gas", "North", None, 0, 1),
                   ("XA", day, None, None, None, 0, 1)}


def test_unit_files_equal_those_of_the_table_writer(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(i / 3 if i % 5 else None, 'a,"b" c' if i % 7 else "", i % 2 == 0, i % 4, 2000 + i % 3) for i in range(30_000)],
        "value double, component string, checked boolean, id bigint, year bigint").repartition(3, "id", "year")
    direct, usual = os.path.join(scratch_dir, "direct"), os.path.join(scratch_dir, "usual")
    write_unit_files(rows, direct, ["id", "year"])
    rows.write.partitionBy("id", "year").option("header", True).option("compression", "gzip").csv(usual)

    def lines(path):
        files = glob.glob(os.path.join(path, "id=*", "year=*", "*"))
        return {os.path.relpath(os.path.dirname(f), path): sorted(gzip.open(f, "rt", newline="").read().split("\n")) for f in files}

    assert lines(direct) == lines(usual) and len(lines(direct)) == 12
    # One file for each unit, and none that is unfinished.
    assert all(os.listdir(folder) == ["part-0.csv.gz"] for folder in glob.glob(os.path.join(direct, "id=*", "year=*")))
