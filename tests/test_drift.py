"""Comparisons between runs, on small rows made up for the tests and against the
plain-Python model."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from placeflow.operators import bikes, drift, weather
from placeflow.plans import inputs
from placeflow.plans import queries as Q
from placeflow.session import new_work_dir
from tests import model
from tests.conftest import data_dir


def test_report_changes(spark):
    summary = spark.createDataFrame(
        [("OH", 50.5, 2.345678, 10), ("NY", None, None, 7)],
        "state string, avg_weather double, avg_bikes double, total_pop bigint",
    )
    body = "State, Average Weather, Average Bikes, Total Population\nOH,1.0,2.00,3\nOH,40.0,None,9\n OH,1.5,1.00,1\nTX,5"
    old, new = datetime(2026, 5, 1), datetime(2026, 5, 2)
    reports = spark.createDataFrame(
        [(9, old, "NY,1.0,1.00,1"), (3, new, body), (2, new, "NY,2.0,2.00,2")],
        "report_id bigint, written_at timestamp, body string",
    )
    got = {r[0]: tuple(r)[1:] for r in drift.report_changes(summary, reports).collect()}
    assert got == {
        "OH": (50.5, 2.35, 10, 40.0, None, 9),
        " OH": (None, None, None, 1.5, 1.0, 1),
        "NY": (None, None, 7, None, None, None),
    }
    assert drift.report_changes(summary, reports.limit(0)).count() == 2


def test_bike_capacity_drift(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    labels = spark.createDataFrame([("A", 5), ("B", None), ("C", 1)], "label string, capacity bigint")
    old, new = datetime(2026, 5, 1), datetime(2026, 5, 2)
    saved = spark.createDataFrame(
        [(1, old, '{"C": 9}'), (2, old, '{"A": 1, "D": 4, "B": 2, "A": 7}'), (3, new, '{"C": 8} x')],
        "snapshot_id bigint, written_at timestamp, body string",
    )
    got = {tuple(r) for r in drift.bike_capacity_drift(labels, saved).collect()}
    assert got == {("A", 5, 7, -2), ("B", None, 2, None), ("C", 1, None, None), ("D", None, 4, None)}


def test_cursor_drift(spark):
    d = data_dir("sf0.001")
    pages, cities, states = (model.load(d, n) for n in ("relisted_pages", "city_bike", "states"))
    code = {s["id"]: s["state"].strip() for s in states}
    ids = defaultdict(list)
    for c in cities:
        ids[c["city"], code.get(c["state_id"])].append(c["id"])
    want = {}
    for (city, state), (rank, *_) in model.deduped(model.records(model.table_rows(pages))).items():
        own, passed = sorted(ids[city, state]), rank <= len(cities)
        kind = "twice" if len(own) > 1 else {(0, True): "skipped", (1, False): "again"}.get((len(own), passed))
        if kind:
            want[city, state] = (rank, kind, own)
    got = {(r.city, r.state): (r.rank, r.kind, r.ids) for r in Q.cursor_drift(spark, d).collect()}
    assert got == want


def test_scheduled_runs_continue(spark):
    d, store = data_dir("sf0.001"), new_work_dir(spark, "lasting")
    keyed = model.deduped(model.records(model.table_rows(model.load(d, "city_pages"))))
    want = {v[0]: v[3] for v in keyed.values()}
    for call in (1, 2):
        rows = Q.scheduled_runs(spark, d, runs=2, size=5, store_dir=store).collect()
        assert {r.id: r.city for r in rows} == {k: want[k] for k in want if k <= 10 * call}
        assert len(rows) == min(10 * call, len(want))


def test_later_runs_do_not_repeat_the_first_ones_work(spark, monkeypatch):
    """What depends on landed tables alone is derived once, however many runs follow."""
    calls = {"weather_by_label": 0, "label_capacity": 0, "network_capacity": 0, "parsed_catalog": 0}

    def counted(module, name):
        real = getattr(module, name)

        def call(*args, **kwargs):
            calls[name] += 1
            return real(*args, **kwargs)

        monkeypatch.setattr(module, name, call)

    counted(weather, "weather_by_label")
    for name in ("label_capacity", "network_capacity", "parsed_catalog"):
        counted(bikes, name)
    ranked = []
    real = inputs.add_positions
    monkeypatch.setattr(inputs, "add_positions", lambda *a: ranked.append(a[1]) or real(*a))
    Q.scheduled_runs(spark, data_dir("sf0.001"), runs=2, size=5)
    assert max(calls.values()) <= 2 and calls["weather_by_label"] == calls["label_capacity"] == 1
    assert len(ranked) == 2
