"""The Spark queries against a slow plain-Python model, on whole tables.

Run over the small scale and over the copy with nulls, repeats and repeated
keys, so the dirty rows of every table go through both implementations.
"""

from __future__ import annotations

import math

import pytest

from placeflow.plans import queries as Q
from tests import model
from tests.conftest import data_dir

DIRS = ["sf0.01", "odd"]


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.fixture(scope="module", params=DIRS)
def case(request):
    d = data_dir(request.param)
    tables = {
        n: model.load(d, n)
        for n in ["city_pages", "weather_payloads", "catalog_payloads", "detail_payloads", "bike_snapshot", "states", "city_bike"]
    }
    return d, tables


def test_html_table_rows(spark, case):
    d, t = case
    got = {(r.page_id, r.row_pos): [(c.text, c.link_title) for c in r.cells] for r in Q.html_table_rows(spark, d).collect()}
    exp = {(p, i): cells for p, i, cells in model.table_rows(t["city_pages"])}
    assert got == exp


def test_city_records_and_rejects(spark, case):
    d, t = case
    cls = model.classify(model.table_rows(t["city_pages"]))
    exp_rec = sorted(c[5] for c in cls if c[5] is not None)
    got_rec = sorted(tuple(r) for r in Q.city_records(spark, d).collect())
    assert got_rec == exp_rec
    exp_rej = sorted((c[0], c[1], c[2], c[3], c[4]) for c in cls if c[5] is None)
    got_rej = sorted(tuple(r) for r in Q.rejected_city_rows(spark, d).collect())
    assert got_rej == exp_rej


def test_city_scrape(spark, case):
    d, t = case
    keyed = model.deduped(model.records(model.table_rows(t["city_pages"])))
    exp = sorted(tuple(v) for v in keyed.values())
    got = sorted(tuple(r) for r in Q.city_scrape(spark, d).collect())
    assert got == exp


def test_weather(spark, case):
    d, t = case
    rows = model.weather_rows(t["weather_payloads"])
    exp_read = sorted((a, b, f, x) for a, b, f, x, r in rows if r is None)
    got_read = sorted(tuple(r) for r in Q.weather_readings(spark, d).collect())
    assert got_read == exp_read
    exp_bad = sorted((a, b, f, r) for a, b, f, x, r in rows if r is not None)
    got_bad = sorted(tuple(r) for r in Q.invalid_weather_payloads(spark, d).collect())
    assert got_bad == exp_bad
    latest = model.latest_readings(t["weather_payloads"])
    got_latest = {(r.lat, r.lon): (r.fetched_at, r.temp_f, r.n_readings) for r in Q.latest_weather_reading(spark, d).collect()}
    assert got_latest == latest


def test_weather_by_label(spark, case):
    d, t = case
    keyed = model.deduped(model.records(model.table_rows(t["city_pages"])))
    exp = sorted(model.weather_labels(keyed, model.latest_readings(t["weather_payloads"])))
    got = sorted(tuple(r) for r in Q.weather_by_label(spark, d).collect())
    assert got == exp


def test_network_capacity_and_labels(spark, case):
    d, t = case
    net = model.network_capacity(t["catalog_payloads"], t["detail_payloads"])
    got = sorted(tuple(r) for r in Q.network_capacity(spark, d).collect())
    assert got == sorted(net)
    lc = model.label_capacity(net)
    got_lc = {r.label: (r.first_payload_id, r.first_pos, r.capacity) for r in Q.label_capacity(spark, d).collect()}
    assert got_lc == lc


def test_snapshots(spark, case):
    d, t = case
    exp = sorted(model.snapshot_rows(t["bike_snapshot"]))
    got = sorted(tuple(r) for r in Q.read_bike_snapshot(spark, d).collect())
    assert got == exp
    sc = model.snapshot_capacity(t["bike_snapshot"])
    got_sc = {r.label: (r.written_at, r.snapshot_id, r.pos, r.capacity) for r in Q.snapshot_capacity(spark, d).collect()}
    assert got_sc == sc


def test_source_choice(spark, case):
    d, t = case
    exp = model.source_choice(t["catalog_payloads"], t["detail_payloads"], t["bike_snapshot"])
    got = tuple(Q.bike_source_choice(spark, d).first())
    assert got == exp


def _enriched(t):
    keyed = model.deduped(model.records(model.table_rows(t["city_pages"])))
    labels = model.weather_labels(keyed, model.latest_readings(t["weather_payloads"]))
    cities = model.update_by_name(t["city_bike"], [(c, temp) for _, _, c, _, temp in labels], "temp_f")
    bm = model.bike_measures(t["catalog_payloads"], t["detail_payloads"], t["bike_snapshot"])
    measures = None if bm is None else [(label.split(",")[0], v) for label, v in bm]
    return model.update_by_name(cities, measures, "bikes")


def test_enrichment_jobs(spark, case):
    d, t = case
    w = {r.id: r.temp_f for r in Q.weather_enrichment(spark, d).collect()}
    b = {r.id: r.bikes for r in Q.bike_enrichment(spark, d).collect()}
    keyed = model.deduped(model.records(model.table_rows(t["city_pages"])))
    labels = model.weather_labels(keyed, model.latest_readings(t["weather_payloads"]))
    exp_w = {c["id"]: c["temp_f"] for c in model.update_by_name(t["city_bike"], [(c, x) for _, _, c, _, x in labels], "temp_f")}
    assert w == exp_w
    bm = model.bike_measures(t["catalog_payloads"], t["detail_payloads"], t["bike_snapshot"])
    measures = None if bm is None else [(label.split(",")[0], v) for label, v in bm]
    exp_b = {c["id"]: c["bikes"] for c in model.update_by_name(t["city_bike"], measures, "bikes")}
    assert b == exp_b


def test_enriched_state_summary(spark, case):
    d, t = case
    exp = model.summary(_enriched(t), t["states"])
    got = {r.state: (r.avg_weather, r.avg_bikes, r.total_pop) for r in Q.enriched_state_summary(spark, d).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert _close(got[k][0], exp[k][0]) and _close(got[k][1], exp[k][1]) and got[k][2] == exp[k][2], k


def test_strict_records_fail_on_a_bad_row(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from placeflow.operators import records

    # Made-up table rows for the test: one full row that parses, one cut short.
    good = [{"text": "Springfield", "link_title": "Springfield, Illinois"}, {"text": "IL", "link_title": None}]
    good += [{"text": "x", "link_title": None}, {"text": "114,394", "link_title": None}]
    good += [{"text": "", "link_title": None}] * 5
    good += [{"text": "39°48′N 89°39′W / 39.80°N 89.65°W / 39.80; -89.65", "link_title": None}]
    short = good[:6]
    rows = spark.createDataFrame(
        [(1, 1, good), (1, 2, short)],
        "page_id bigint, row_pos int, cells array<struct<text:string,link_title:string>>",
    )
    assert [r.city for r in records.city_records(rows).collect()] == ["Springfield"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        records.city_records(rows, strict=True).collect()
