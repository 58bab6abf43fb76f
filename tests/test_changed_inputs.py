"""Jobs that keep tables follow their input: after a change they return what a
run from scratch returns."""

from __future__ import annotations

import json

import pytest

from conftest import assert_same_rows, data_root
from nordlys.plans import checks, electricity, revisions, statistics, traffic


def land(spark, root, name, table):
    table.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("job", [statistics.population_harmonised, statistics.municipal_panel_run])
def test_population_follows_cells_and_code_log(spark, tmp_path, job):
    source, root = data_root("sf0.001"), str(tmp_path)
    tables = {n: spark.read.parquet(f"{source}/{n}.parquet") for n in ("region_cells", "code_changes", "class_items")}

    def check():
        for name, table in tables.items():
            land(spark, root, name, table)
        fresh = statistics.population_harmonised_from(tables["region_cells"], tables["code_changes"])
        assert_same_rows(job(spark, root), fresh.collect())
        return {tuple(r) for r in fresh.collect()}

    seen = [check()]
    # A corrected cell, a renumbered municipality, and a year that is withdrawn.
    tables["region_cells"] = tables["region_cells"].selectExpr("* except (value)", """
        if(table_id = '07459' and Region = '0001' and Tid = '2010' and Alder = '030', '1000000', value) as value""")
    seen.append(check())
    tables["code_changes"] = tables["code_changes"].unionByName(spark.createDataFrame(
        [(99, "0001", "a", "0909", "b", "2011-01-01")], tables["code_changes"].schema))
    seen.append(check())
    tables["region_cells"] = tables["region_cells"].where("Tid <> '2012'")
    seen.append(check())
    assert len({frozenset(s) for s in seen}) == 4


def response(volume, hour="2024-01-01T10:00:00+01:00", extra=""):
    """A made-up traffic response with one hour."""
    node = {"from": hour, "total": {"volumeNumbers": {"volume": volume}, "coverage": {"percentage": 100}},
            "byLengthRange": [{"lengthRange": {"representation": "[..,5.6)"},
                               "total": {"volumeNumbers": {"volume": volume}, "coverage": {"percentage": 100}}}]}
    body = json.dumps({"data": {"trafficData": {"volume": {"byHour": {"edges": [{"node": node}]}}}}})
    return body[:-1] + extra + "}"


PAYLOADS = ("request_id bigint, npra_id string, window_from string, window_to string, fetched_at timestamp, "
            "status int, body string")


def payloads(spark, rows):
    window = ("2024-01-01T00:00:00+01:00", "2024-01-05T04:00:00+01:00")
    return spark.createDataFrame([(i, "p", *window, None, s, b) for i, _, s, b in rows], PAYLOADS) \
        .drop("fetched_at").join(spark.createDataFrame([(i, t) for i, t, *_ in rows], "request_id bigint, t string")
                                 .selectExpr("request_id", "cast(t as timestamp) fetched_at"), "request_id")


def test_an_earlier_landing_that_arrives_late_wins(spark, tmp_path):
    root, rows = str(tmp_path), [(1, "2024-02-02", 200, response(5)), (2, "2024-02-03", 200, response(6))]
    land(spark, root, "road_payloads", payloads(spark, rows))
    volume = lambda job: [r["volume"] for r in job(spark, root).collect()]
    assert volume(traffic.traffic_volume) == volume(traffic.traffic_volume_by_length) == [5]
    rows.append((3, "2024-02-01", 200, response(7)))
    land(spark, root, "road_payloads", payloads(spark, rows))
    assert volume(traffic.traffic_volume) == volume(traffic.traffic_volume_by_length) == [7]


def test_a_repeated_json_key_loses_no_response(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root, "road_payloads", payloads(spark, [(1, "2024-02-02", 200, response(5, extra=', "x": 1, "x": 2'))]))
    land(spark, root, "grid_documents", spark.read.parquet(f"{data_root('sf0.001')}/grid_documents.parquet"))
    assert [r["volume"] for r in traffic.traffic_volume(spark, root).collect()] == [5]
    classes = electricity.payload_classification(spark, root).where("feed = 'traffic'").collect()
    assert [r["class"] for r in classes] == ["ok"]


def test_revisions_count_every_changed_value(spark):
    two = response(5).replace('{"node"', response(5)[response(5).index('{"node"'):response(5).index("]}}}}}")] + ', {"node"', 1)
    rows = [(1, "2024-02-01", 200, response(5)), (2, "2024-02-02", 503, "busy"), (3, "2024-02-03", 200, response(5)),
            (4, "2024-02-04", 200, response(None)), (5, "2024-02-05", 200, two)]
    got = revisions.traffic_revisions_from(payloads(spark, rows)).select(
        "response_id", "previous_id", "value", "n_before", "n_after").collect()
    assert {tuple(r) for r in got} == {(4, 3, 5.0, 1, 0), (4, 3, None, 0, 1), (5, 4, None, 1, 0), (5, 4, 5.0, 0, 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revised_documents_equal_comparing_pairs(spark, scale):
    """Grid revisions against a plain comparison of parsed points per document."""
    from collections import Counter, defaultdict

    docs = spark.read.parquet(f"{data_root(scale)}/grid_documents.parquet")
    ok = {r[0] for r in electricity.document_classes_from(docs).where("class = 'ok'").select("response_id").collect()}
    from nordlys.operators.payloads import market_points, parse_market
    points = defaultdict(Counter)
    for r in market_points(parse_market(docs), ["doc_id"]).select("doc_id", "psr_type", "unit", "timestamp",
                                                                  "quantity").collect():
        points[r["doc_id"]][tuple(r[1:])] += 1
    by_request = defaultdict(list)
    for r in docs.select("doc_id", "fetched_at", *electricity.REQUEST_KEYS).collect():
        if r["doc_id"] in ok:
            by_request[tuple(r[2:])].append((r["fetched_at"], r["doc_id"]))
    expected = Counter()
    for landings in by_request.values():
        ids = [i for _, i in sorted(landings)]
        for before, after in zip(ids, ids[1:]):
            expected[after] += sum(points[before][p] != points[after][p] for p in points[before] | points[after])
    got = Counter(r["response_id"] for r in revisions.grid_revisions_from(docs).collect())
    assert got == +expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_report_agrees_with_its_checks(spark, scale, tmp_path):
    root, out = data_root(scale), str(tmp_path)
    report = {r["check_name"]: r for r in checks.data_quality_run(spark, root, out).collect()}
    kept = {r[0]: r[1] for r in spark.read.parquet(f"{out}/quarantine").groupBy("check_name").count().collect()}
    assert set(report) == set(checks.CHECKS)
    assert {n: r["n_failed"] for n, r in report.items() if r["n_failed"]} == kept
    classes = electricity.payload_classification(spark, root)
    for feed in ("grid", "traffic"):
        of_feed = classes.where(f"feed = '{feed}'")
        assert report[f"{feed}_responses"]["n_checked"] == of_feed.count()
        assert report[f"{feed}_responses"]["n_failed"] == of_feed.where("class in ('http_error', 'malformed')").count()
    assert report["municipality_codes"]["n_failed"] == statistics.region_code_validation(spark, root).count()
    assert report["unit_batches"]["n_failed"] == electricity.poisoned_batches(spark, root).count()
    assert checks.data_quality_run(spark, root, out).count() == len(report)


def test_quality_report_without_any_records(spark):
    empty = spark.createDataFrame([], "check_name string, failed boolean")
    assert {tuple(r)[1:] for r in checks.report_from(empty).collect()} == {(0, 0, None)}
