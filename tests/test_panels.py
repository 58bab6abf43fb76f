"""Jobs on several feeds: rules that small made-up tables can show."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from conftest import data_root
from nordlys.operators.crosswalk import linked_codes
from nordlys.operators.nearest import nearest_place
from nordlys.plans import electricity, panels

DATA = ("<GL_MarketDocument><TimeSeries><MktPSRType><psrType>B04</psrType></MktPSRType>"
        "</TimeSeries></GL_MarketDocument>")
NOTHING = "<Acknowledgement_MarketDocument><Reason/></Acknowledgement_MarketDocument>"


def _km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_place_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    place = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    places = [(i, *place()) for i in range(60)] + [(60, 60.0, 179.99), (61, 90.0, 0.0), (62, 10.0, 10.0)]
    targets = [(f"t{i}", *place()) for i in range(40)] + [("b", 60.0, -179.99), ("a", 60.0, -179.99)]
    odd = [("x", None, 1.0), ("y", float("nan"), 1.0), ("z", 10.0, 200.0)]
    got = {r["id"]: (r["target"], r["distance_km"]) for r in nearest_place(
        spark.createDataFrame([*places, (63, None, 5.0), (64, 95.0, 5.0)], "id long, lat double, lon double"),
        spark.createDataFrame(targets + odd, "target string, lat double, lon double")).collect()}
    assert set(got) == {p[0] for p in places}
    for key, *at in places:
        km, name = min((_km(at, t[1:]), t[0]) for t in targets)
        assert got[key][0] == name and got[key][1] == pytest.approx(km, abs=1e-6)


def test_nearest_place_without_targets_is_empty(spark):
    places = spark.createDataFrame([(1, 5.0, 5.0)], "id long, lat double, lon double")
    targets = spark.createDataFrame([], "target string, lat double, lon double")
    assert nearest_place(places, targets).count() == 0


def test_codes_linked_in_any_direction_share_a_region(spark):
    chain = [(f"{i:04d}", f"{i + 1:04d}") for i in range(100, 140)]
    mixed = [b + a if i % 2 else a + b for i, (a, b) in enumerate((((x,), (y,)) for x, y in chain))]
    rows = mixed + mixed[:3] + [("0900", "0800"), ("0700", "0700"), (None, "0600")]
    got = dict(linked_codes(spark.createDataFrame(rows, "munid_from string, munid_to string")).collect())
    assert got == {c: "0100" for pair in chain for c in pair} | {"0900": "0800", "0800": "0800", "0700": "0700"}


def _requests(spark, landed, zones=None):
    areas = spark.createDataFrame([("C1", "BZN|Z1"), ("C1", "BZN|Z1"), ("C2", "CTA|Z2")],
                                  "code string, description string")
    day = lambda n: dt.datetime(2015, 1, 1) + dt.timedelta(days=n)
    docs = spark.createDataFrame(
        [(i, "C1", "A75", "A16", day(a), day(b), status, body) for i, (a, b, status, body) in enumerate(landed)],
        "doc_id long, in_domain string, document_type string, process_type string, period_start timestamp, "
        "period_end timestamp, status int, body string")
    found = electricity.pending_requests_from(areas, docs, zones, ("2015-01-01 00:00:00", "2015-01-11 00:00:00"))
    return sorted(((r["gap_start"] - day(0)).days, (r["gap_end"] - day(0)).days) for r in found.collect()
                  if r["document_type"] == "A75"), found


def test_pending_requests_are_the_unsettled_stretches(spark):
    landed = [(-3, 1, 200, DATA), (3, 5, 200, NOTHING), (3, 4, 200, DATA), (3, 4, 200, DATA), (5, 6, 400, NOTHING),
              (6, 7, 503, DATA), (7, 8, 200, DATA[:40]), (9, 9, 200, DATA), (9, 8, 200, DATA)]
    gaps, found = _requests(spark, landed)
    assert gaps == [(1, 3), (6, 10)]
    # Series without any response are open over the whole span.
    assert found.count() == 2 + 4
    assert _requests(spark, [(-1, 20, 200, DATA)])[0] == []


def test_pending_requests_refuse_an_unknown_zone(spark):
    assert _requests(spark, [], ["Z1"])[0] == [(0, 10)]
    with pytest.raises(Exception, match="unknown bidding zone"):
        _requests(spark, [], ["Z1", "Z2"])


def test_hourly_generation_adds_up_to_daily_energy(spark):
    root = data_root("sf0.001")
    balance = electricity.zone_hourly_balance(spark, root)
    balance.createOrReplaceTempView("balance")
    electricity.generation_daily_energy(spark, root).createOrReplaceTempView("energy")
    days = {(r[0], r[1]): r[2] for r in spark.sql(
        "select bzn, to_date(hour + interval 1 hour), sum(generation_mwh) from balance "
        "where generation_mwh is not null group by 1, 2").collect()}
    assert days
    assert days == pytest.approx({(r[0], r[1]): r[2] for r in spark.sql(
        "select bzn, day, sum(energy_mwh) from energy group by 1, 2").collect()})


def test_catalogue_counts_what_the_jobs_return(spark):
    root = data_root("sf0.001")
    rows = {r["dataset"]: r for r in panels.dataset_catalogue(spark, root).collect()}
    assert len(rows) == 17
    for name in ("area_codes", "generation_by_type", "total_load"):
        table = getattr(electricity, name)(spark, root)
        assert (rows[name]["n_rows"], rows[name]["n_columns"]) == (table.count(), len(table.columns))
    assert rows["area_codes"]["period_from"] is None
    assert rows["cpi_yearly"]["period_from"] == dt.datetime(1865, 1, 1)
