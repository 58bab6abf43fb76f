"""Hand-built cases for the traffic, air and statistics rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from nordlys.operators.payloads import DEFAULT_LENGTH_RANGES, parse_market
from nordlys.plans import air, electricity, statistics, traffic

ROAD_SCHEMA = ("request_id bigint, npra_id string, window_from string, window_to string, "
               "fetched_at timestamp, status int, body string")


def _road(rid, body, fetched="2025-01-01 00:00:00", status=200, point="P1"):
    return (rid, point, "2020-10-24T00:00:00+01:00", "2020-10-28T04:00:00+01:00",
            dt.datetime.fromisoformat(fetched), status, body)


def test_autumn_hour_and_default_lengths(spark):
    # Made-up response: the repeated autumn hour appears with both offsets.
    body = ('{"data": {"trafficData": {"volume": {"byHour": {"edges": ['
            '{"node": {"from": "2020-10-25T02:00:00+02:00", "total": {"coverage": {"percentage": 50},'
            ' "volumeNumbers": {"volume": 0}}, "byLengthRange": [{"lengthRange": {"representation":'
            ' "[5.6,7.6)"}, "total": {"coverage": null, "volumeNumbers": {"volume": 0}}}]}},'
            '{"node": {"from": "2020-10-25T02:00:00+01:00", "total": {"coverage": null,'
            ' "volumeNumbers": null}, "byLengthRange": []}}]}}}}}')
    later = body.replace('"volume": 0}}, "byLengthRange"', '"volume": 9}}, "byLengthRange"')
    payloads = spark.createDataFrame([
        _road(1, body),
        _road(2, later, fetched="2025-02-01 00:00:00"),       # later landing: ignored
        _road(3, body[:40]),                                   # cut off: not counting
        _road(4, "[]"),
        _road(5, body, status=503),
    ], ROAD_SCHEMA)
    t = dt.datetime
    assert_same_rows(traffic.traffic_volume_from(payloads),
                     [("P1", t(2020, 10, 25, 0), 0, 0.5), ("P1", t(2020, 10, 25, 1), None, None)],
                     "totals")
    lengths = traffic.traffic_volume_by_length_from(payloads).collect()
    assert len(lengths) == 8
    defaults = sorted(r.length for r in lengths if r.time == t(2020, 10, 25, 1))
    assert defaults == sorted(DEFAULT_LENGTH_RANGES)
    daily = traffic.daily_totals_from(payloads).collect()
    assert [(r.day, r.hours, r.volume, r.hours_full) for r in daily] == [(dt.date(2020, 10, 25), 2, 0, 0)]


def test_air_blocks_rules(spark):
    stations = spark.createDataFrame(
        [(1, "S1", "2020-01-01T00:00:00+01:00", "2021-06-01T00:00:00+01:00", None, None, None,
          None, None, None, None, 3600, True),
         (2, "S2", "bad", "2021-01-01T00:00:00Z", None, None, None, None, None, None, None, 3600, True)],
        "id bigint, station string, firstMeasurment string, lastMeasurment string, zone string, "
        "municipality string, area string, eoi string, type string, latitude double, longitude double, "
        "timestep int, isVisible boolean")
    v = "array<struct<fromTime: string, toTime: string, value: double, qualityControlled: boolean>>"
    schema = f"station_id bigint, station string, year int, fetched_at timestamp, component string, values {v}"
    f1, f2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)
    # Made-up station-year responses.
    blocks = spark.createDataFrame([
        (1, "S1", 2020, f1, "NO2", [("2020-01-01T00:00:00Z", None, 5.0, True),
                                    (None, "2020-01-01T01:00:00+01:00", None, False),
                                    ("garbage", "2020-01-01T02:00:00Z", 7.0, True)]),
        (1, "S1", 2020, f1, "NO2", [("2020-01-01T00:00:00Z", None, 5.0, True),
                                    (None, "2020-01-01T01:00:00+01:00", None, False),
                                    ("garbage", "2020-01-01T02:00:00Z", 7.0, True)]),
        (1, "S1", 2020, f1, "PM10", []),
        (1, "S1", 2020, f2, "NO2", [("2020-02-01T00:00:00Z", None, 99.0, True)]),
        (1, "S1", 2021, f1, "NO2", []),
        (2, "S2", 2021, f1, "NO2", [("2021-01-01T00:00:00Z", None, 1.0, True)]),
    ], schema)
    t = dt.datetime
    assert_same_rows(air.air_measurements_from(stations, blocks),
                     [(5.0, True, "NO2", 1, t(2020, 1, 1, 0)), (None, False, "NO2", 1, t(2020, 1, 1, 0)),
                      (7.0, True, "NO2", 1, None)], "readings")
    # The first date is 2019-12-31 23:00 UTC, so 2019 is expected as well.
    assert_same_rows(air.failure_ledger_from(stations, blocks), [(1, 2019), (1, 2021)], "ledger")
    assert_same_rows(air.pending_units_from(stations, blocks), [(1, 2019)], "pending")


def test_population_splice(spark):
    # Made-up national series: yearly 1997 and 1998, quarterly from 1997K4.
    cells = [("06913", "1997", "Folkemengde", None, None, "0", "100"),
             ("06913", "1998", "Folkemengde", None, None, "0", "999"),
             ("01222", "1997K4", "Folketallet11", None, None, "0", "140"),
             ("01222", "1998K1", "Folketallet11", None, None, "0", "150")]
    for q in ("1996K4", "1997K1", "1997K2", "1997K3", "1997K4", "1998K1"):
        cells.append(("09190", q, "Faste", None, "bnpb.nr23_9", None, "1"))
        cells.append(("09190", q, "Faste", None, "bnpb.nr23_9fn", None, "."))
    cells.append(("09190", "1998K1", "Faste", None, "bnpb.nr23_9", None, "1"))
    macro = spark.createDataFrame(cells, "table_id string, Tid string, ContentsCode string, "
                                         "Maaned string, Makrost string, Region string, value string")
    rows = statistics.gdp_population_from(macro).orderBy("time").collect()
    assert [r.population for r in rows] == [100.0, 110.0, 120.0, 130.0, 140.0, 150.0]
    assert rows[0].time == dt.date(1996, 10, 1) and rows[0].gdp_mainland is None


def test_air_rows_differing_in_any_column_both_count(spark):
    stations = spark.createDataFrame(
        [(1, "S1", "2020-06-01T00:00:00Z", "2020-07-01T00:00:00Z")],
        "id bigint, station string, firstMeasurment string, lastMeasurment string")
    v = "array<struct<fromTime: string, toTime: string, value: double, qualityControlled: boolean>>"
    schema = (f"station_id bigint, station string, year int, fetched_at timestamp, component string, "
              f"unit string, values {v}")
    fetched = dt.datetime(2025, 1, 1)
    reading = [("2020-06-02T00:00:00Z", None, 3.0, True)]
    # Made-up landing: two blocks equal except for the unit, and one exact copy.
    blocks = spark.createDataFrame([
        (1, "S1", 2020, fetched, "NO2", "ug/m3", reading),
        (1, "S1", 2020, fetched, "NO2", "ppb", reading),
        (1, "S1", 2020, fetched, "NO2", "ppb", reading),
    ], schema)
    stations = stations.selectExpr("*", "null as zone", "null as municipality", "null as area",
                                   "null as eoi", "null as type", "cast(null as double) as latitude",
                                   "cast(null as double) as longitude", "3600 as timestep",
                                   "true as isVisible")
    rows = air.air_measurements_from(stations, blocks).collect()
    assert len(rows) == 2


def test_a_mistyped_value_costs_only_itself(spark):
    node = '{"node": {"from": "2024-01-01T0%d:00:00+01:00", "total": {"volumeNumbers": {"volume": %s}, "coverage": {"percentage": %s}}}}'
    edges = ", ".join(node % (i, v, c) for i, (v, c) in enumerate(
        [("7", "100"), ('"n/a"', "100"), ("5.0", '"50"'), ("null", "{}")]))
    body = '{"data": {"trafficData": {"volume": {"byHour": {"edges": [%s]}}}}}' % edges
    landed = spark.createDataFrame([_road(1, body), _road(2, '{"data": []}'), _road(3, '{"data": ')], ROAD_SCHEMA)
    rows = traffic.traffic_volume_from(landed).orderBy("time").collect()
    assert [(r.volume, r.coverage) for r in rows] == [(7, 1.0), (None, 1.0), (5, 0.5), (None, None)]
    grid = spark.createDataFrame([], "doc_id bigint, status int, body string")
    classes = electricity.payload_classification_from(grid, landed).collect()
    assert {r.response_id: r["class"] for r in classes} == {1: "ok", 2: "no_data", 3: "malformed"}


def test_acknowledgement_behind_a_comment(spark):
    ack = "<Acknowledgement_MarketDocument><x/></Acknowledgement_MarketDocument>"
    bodies = [ack, "<?xml version='1.0'?><!-- a > b --> " + ack, "<!-- " + ack + " --><GL_MarketDocument/>"]
    parsed = parse_market(spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)],
                                                "doc_id bigint, status int, body string"))
    assert {r.doc_id: r.is_ack for r in parsed.collect()} == {0: True, 1: True, 2: False}


def test_unit_days_are_filled(spark):
    """A day with readings, a day whose only batch holds an error, a day with a
    listed unit only, and a day without anything."""
    cell = lambda v: [("Gas | North", v)]
    hour = lambda d: dt.datetime(2023, d[0], d[1], 12)
    frames = spark.createDataFrame(
        [(1, "XA", hour((1, 2)), hour((1, 2)), cell("5")), (2, "XA", hour((1, 3)), hour((1, 3)), cell("An Error"))],
        "batch_id bigint, country string, fetched_at timestamp, datetime timestamp, "
        "cells array<struct<label string, value string>>")
    body = ("<m:Doc xmlns:m='u'><m:TimeSeries><m:Deep><m:RegisteredResource><m:name>South &amp; East</m:name>"
            "</m:RegisteredResource></m:Deep></m:TimeSeries></m:Doc>")
    start = dt.datetime(2023, 1, 31, 23)
    docs = spark.createDataFrame(
        [(1, "XA", "A73", "A16", start, start + dt.timedelta(days=1), start, 200, body)],
        "doc_id bigint, area string, document_type string, process_type string, period_start timestamp, "
        "period_end timestamp, fetched_at timestamp, status int, body string")
    table = electricity.filled_units_from(frames, docs, "2023-01-01", "2023-02-01")
    days = {str(r.day): (r["Generation Unit"], r.filled, r.n) for r in table.groupBy(
        "day", "Generation Unit", "filled").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(days) == 32
    assert days["2023-01-01"] == (None, True, 24)
    assert days["2023-01-02"] == ("North", False, 1)
    assert days["2023-01-03"] == ("North", True, 24)
    assert days["2023-02-01"] == ("South & East", True, 24)
