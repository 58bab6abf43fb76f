"""Unit tests of the reusable operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nordlys.functions import clean_double, clean_int, month_date, parse_timestamp, quarter_start, \
    top_coded_age
from nordlys.operators.crosswalk import code_crosswalk
from nordlys.operators.relational import global_rank, pick_per_key, weighted_mean
from nordlys.operators.timeseries import chunk_intervals, interpolate_linear


def _log(spark, rows):
    return spark.createDataFrame(
        [(o, f, t, dt.date.fromisoformat(d), None, None) for o, f, t, d in rows],
        "ord bigint, munid_from string, munid_to string, date date, oldName string, newName string")


def test_crosswalk_dated_substitution(spark):
    # 1>2 and 2>3 on one date do not chain; 3>4 later does; 5>6 and 5>7 on the
    # anchor date keep the higher ord; 8>9 after the anchor is undone.
    log = _log(spark, [(1, "1", "2", "1997-01-01"), (2, "2", "3", "1997-01-01"),
                       (3, "3", "4", "1998-01-01"), (4, "5", "6", "2000-01-01"),
                       (5, "5", "7", "2000-01-01"), (6, "8", "9", "2001-01-01")])
    codes = spark.createDataFrame([(c,) for c in "1 2 3 5 8 9 10".split()], "code string")
    got = {r.code: r.code_anchor for r in code_crosswalk(codes, log, "2000-01-01").collect()}
    assert got == {"1": "2", "2": "4", "3": "4", "5": "7", "8": "8", "9": "8", "10": "10"}


def test_crosswalk_follows_long_chains(spark):
    """A code that changes every year for 12 years ends at its last code."""
    log = _log(spark, [(i, f"{i:04d}", f"{i + 1:04d}", f"{1950 + i}-01-01") for i in range(12)])
    codes = spark.createDataFrame([("0000",), ("0011",), ("9999",)], "code string")
    got = {r.code: r.code_forward for r in code_crosswalk(codes, log, "2000-01-01").collect()}
    assert got == {"0000": "0012", "0011": "0012", "9999": "9999"}
    back = {r.code: r.code_anchor for r in code_crosswalk(
        spark.createDataFrame([("0012",)], "code string"), log, "1949-01-01").collect()}
    assert back == {"0012": "0000"}


def test_weighted_mean_rules(spark):
    df = spark.createDataFrame([("a", 100.0, 400.0), ("a", 300.0, 600.0), ("b", 100.0, 400.0),
                                ("b", 300.0, 600.0), ("b", 100.0, None), ("c", 0.0, 5.0),
                                ("d", None, 7.0)], "k string, h double, i double")
    got = {r.k: (r.n, r.m) for r in weighted_mean(df, ["k"], "h", "i", "n", "m").collect()}
    assert got["a"] == (400, 550.0)
    assert got["b"] == (500, 440.0)
    assert got["c"] == (0, None) and got["d"] == (0, None)


def test_interpolation_fills_between_and_after(spark):
    values = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "s string, x int, y double")
    out = interpolate_linear(df, ["s"], "x", "y", "f")
    got = [r.f for r in out.orderBy("x").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=12))
def test_interpolation_keeps_known_points(spark, values):
    df = spark.createDataFrame([("s", i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "s string, x int, y double")
    rows = interpolate_linear(df, ["s"], "x", "y", "f").orderBy("x").collect()
    known = [i for i, v in enumerate(values) if v is not None]
    for i, r in enumerate(rows):
        if values[i] is not None:
            assert r.f == float(values[i])
        elif not known or i < known[0]:
            assert r.f is None
        elif i > known[-1]:
            assert r.f == float(values[known[-1]])
        else:
            lo = max(k for k in known if k < i)
            hi = min(k for k in known if k > i)
            want = values[lo] + (values[hi] - values[lo]) * (i - lo) / (hi - lo)
            assert abs(r.f - want) < 1e-9


def test_windows_tile_the_span(spark):
    t0 = dt.datetime(2020, 1, 1)
    spans = [(0, 0), (1, 1), (2, 100), (3, 101), (4, -5)]
    df = spark.createDataFrame([(i, t0, t0 + dt.timedelta(hours=h)) for i, h in spans],
                               "id int, s timestamp, e timestamp")
    out = df.select("id", F.explode(chunk_intervals(F.col("s"), F.col("e"))).alias("w"))
    counts = {i: 0 for i, _ in spans}
    for r in out.collect():
        counts[r.id] += 1
    assert counts == {0: 0, 1: 1, 2: 1, 3: 2, 4: 0}


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    ranked = global_rank(df, "k", "r", bucket_width=300).collect()
    assert sorted((r.k, r.r) for r in ranked) == [(i, i) for i in range(5000)]
    sparse = spark.range(0, 3000).select((F.col("id") * 37 - 20000).alias("k")).repartition(5)
    got = sorted((r.k, r.r) for r in global_rank(sparse, "k", "r", bucket_width=1000).collect())
    assert [r for _, r in got] == list(range(3000)) and [k for k, _ in got] == sorted(k for k, _ in got)


def test_pick_per_key_takes_order_extreme(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, "w")],
                               "k string, o int, v string")
    latest = {r.k: r.v for r in pick_per_key(df, ["k"], ["o"]).collect()}
    first = {r.k: r.v for r in pick_per_key(df, ["k"], ["o"], latest=False).collect()}
    assert latest == {"a": "y", "b": "w"} and first == {"a": "x", "b": "w"}


def test_text_parsing(spark):
    df = spark.createDataFrame([("2020-01-01T23:00Z", "0054", "105+", "1997K4", "13", " 12.5 "),
                                ("2020-10-25T02:00:00+01:00", ".", "007", "1997Q4", "02", "NaN"),
                                ("garbage", ":", None, None, None, ".")],
                               "t string, c string, a string, q string, m string, v string")
    rows = df.select(parse_timestamp("t").alias("t"), clean_int("c").alias("c"),
                     top_coded_age("a").alias("a"), quarter_start("q").alias("q"),
                     month_date(F.lit("2020"), F.col("m")).alias("m"),
                     clean_double("v").alias("v")).collect()
    assert rows[0] == (dt.datetime(2020, 1, 1, 23, 0), 54, 105, dt.date(1997, 10, 1), None, 12.5)
    assert rows[1] == (dt.datetime(2020, 10, 25, 1, 0), None, 7, None, dt.date(2020, 2, 1), None)
    assert rows[2] == (None, None, None, None, None, None)


def test_lookup_required_fails_on_unknown_key(spark):
    import pytest

    from nordlys.operators.relational import lookup_required

    types = spark.createDataFrame([("B16", "Solar"), ("B19", "WindOn")], "code string, short_name string")
    ok = spark.createDataFrame([("B16",), ("B19",)], "code string")
    got = {r.code: r.short_name for r in lookup_required(ok, types, "code").collect()}
    assert got == {"B16": "Solar", "B19": "WindOn"}
    bad = spark.createDataFrame([("B16",), ("B99",)], "code string")
    with pytest.raises(Exception):
        lookup_required(bad, types, "code").collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=30),
       st.integers(1, 7))
def test_chunked_interpolation_matches_whole_series(spark, values, width):
    df = spark.createDataFrame([("s", i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "s string, x int, y double")
    whole = interpolate_linear(df, ["s"], "x", "y", "f").orderBy("x").collect()
    chunked = interpolate_linear(df, ["s"], "x", "y", "f",
                                 chunk=F.floor(F.col("x") / width)).orderBy("x").collect()
    for a, b in zip(whole, chunked):
        assert (a.f is None and b.f is None) or abs(a.f - b.f) < 1e-9


def test_csv_payload_rows_keep_codes_as_text(spark):
    from nordlys.operators.payloads import csv_payload_rows

    # Made-up statistics response in long CSV form.
    body = '"region","age","year","value"\r\n"0301","105+","2020","12"\n\n"03","000","2020","."\n'
    df = spark.createDataFrame([("07459", body)], "table_id string, body string")
    rows = csv_payload_rows(df, "body", ["Region", "Alder", "Tid", "value"], keep=["table_id"]).collect()
    assert [(r.Region, r.Alder, r.Tid, r.value) for r in rows] == [
        ("0301", "105+", "2020", "12"), ("03", "000", "2020", ".")]
    assert rows[0].line < rows[1].line


def test_json_records_under_path(spark):
    from nordlys.operators.payloads import json_records

    # Made-up correspondence document.
    body = '{"correspondenceItems": [{"sourceCode": "0301", "targetCode": "01"}, {"sourceCode": "1101"}]}'
    df = spark.createDataFrame([(1, body), (2, "[]")], "id int, body string")
    rows = json_records(df, "body", "sourceCode string, targetCode string", "correspondenceItems",
                        keep=["id"]).collect()
    assert [(r.id, r.sourceCode, r.targetCode) for r in rows] == [(1, "0301", "01"), (1, "1101", None)]
    root = spark.createDataFrame([(3, '[{"sourceCode": "5001"}]')], "id int, body string")
    assert [r.sourceCode for r in json_records(root, "body", "sourceCode string").collect()] == ["5001"]
