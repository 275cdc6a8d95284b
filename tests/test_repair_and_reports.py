"""Repair of the stored table, what to fetch again and saved reports, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from placeflow import schemas
from placeflow.operators.refetch import lost_pages, stale_network_details
from placeflow.operators.reports import checked_reports, report_history
from placeflow.plans import jobs
from placeflow.plans import queries as Q
from placeflow.plans.inputs import CityInputs
from placeflow.session import new_work_dir
from placeflow.sinks.files import REPORT_HEADER
from placeflow.sinks.store import TableStore
from placeflow.sources.html import CITY_TABLE_CLASS
from tests import model
from tests.conftest import data_dir

DAY = datetime(2026, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_table_repair(spark, folder):
    d, store = data_dir(folder), new_work_dir(spark, "repair")
    pages, states, cities = (model.load(d, n) for n in ("relisted_pages", "states", "city_bike"))
    recs = model.records(model.table_rows(pages))
    codes = model.extend_states(states, recs)
    ids = {code: k for k, code in codes.items()}
    stored = defaultdict(list)
    for c in sorted(cities, key=lambda c: c["id"]):
        if c["state_id"] in codes:
            stored[c["city"], codes[c["state_id"]].strip()].append(c)
    top, want = max(c["id"] for c in cities), {}
    keyed = model.deduped(recs)
    for _, _, _, city, state, pop, lat, lon in sorted(keyed.values()):
        own = stored[city, state]
        top += not own
        known = [[c[m] for c in own if c[m] is not None] for m in ("bikes", "temp_f")]
        bikes, temp = (v[-1] if v else None for v in known)
        want[own[0]["id"] if own else top] = (city, ids[state], lon, lat, bikes, pop, temp)
    for _ in range(2):
        rows = Q.city_table_repair(spark, d, store).collect()
        assert {r.id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    tables = TableStore(spark, store)
    assert tables.versions("city_bike") == [1, 2] and tables.versions("states") in ([], [1])
    first, second = (spark.read.parquet(tables.version_path("city_bike_quarantine", v)).collect() for v in (1, 2))
    listed = {c["id"] for key in keyed for c in stored[key]}
    assert sorted(r.id for r in first) == sorted(c["id"] for c in cities if c["id"] not in listed)
    assert second == []


def test_repair_of_an_empty_table(spark):
    row = '<tr><td><a title="{}">x</a></td><td>OH</td><td></td><td>5</td>' + "<td></td>" * 5 + "<td>a / 1.5; 2.5</td></tr>"
    html = f'<table class="{CITY_TABLE_CLASS}"><tr></tr>{row.format("B, Ohio")}{row.format("A, Ohio")}</table>'
    pages = spark.createDataFrame([(1, "u", DAY, html)], schemas.CITY_PAGES)
    store = TableStore(spark, new_work_dir(spark, "repair"))
    rows = jobs.city_table_repair(CityInputs(pages), store).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "B", 1, 2.5, 1.5, None, 5, None), (2, "A", 1, 2.5, 1.5, None, 5, None)]


def test_stale_network_details(spark):
    valid, hour = '{"network": {"stations": []}}', timedelta(hours=1)
    details = [("new", DAY, valid), ("edge", DAY - 24 * hour, valid), ("edge", DAY - 24 * hour, valid), ("broken", DAY, "{"),
               ("old", DAY - 25 * hour, valid), ("old", DAY, '{"network": {}}'), ("elsewhere", DAY, valid)]
    rows = spark.createDataFrame(details, schemas.DETAIL_PAYLOADS)
    names = [(n, n.upper()) for n in ("new", "edge", "old", "broken", "none")]
    networks = spark.createDataFrame(names, "network_id string, label string")
    found = {r.network_id: r.last_valid_at for r in stale_network_details(networks, rows).collect()}
    assert found == {"old": DAY - 25 * hour, "broken": None, "none": None}
    assert stale_network_details(networks, rows.limit(0)).count() == 5


def test_stale_network_details_of_whole_tables(spark):
    d = data_dir("odd")
    catalog, details = (model.load(d, n) for n in ("catalog_payloads", "detail_payloads"))
    at = defaultdict(list)
    for r in details:
        if model.detail_capacity(r["body"])[0]:
            at[r["network_id"]].append(r["fetched_at"])
    due = max(t for times in at.values() for t in times) - timedelta(hours=24)
    last = {n[2]: n[3] for n in sorted(model.network_capacity(catalog, details), key=lambda n: n[:2])}
    want = {(n, label, max(at[n], default=None)) for n, label in last.items() if max(at[n], default=DAY.min) < due}
    assert {tuple(r) for r in Q.stale_network_details(spark, d).collect()} == want


def test_lost_pages(spark):
    table = f'<table class="{CITY_TABLE_CLASS}">'
    rows = [(1, "a", 1, "x"), (2, "a", 2, table), (3, "a", 2, "<!-- " + table + " -->"), (4, "b", 1, table), (5, "b", 0, ""),
            (6, "c", 1, ""), (7, "c", 2, "x"), (8, "d", 1, table)]
    pages = spark.createDataFrame([(i, u, DAY + timedelta(t), h) for i, u, t, h in rows], schemas.CITY_PAGES)
    records = spark.createDataFrame([(1,), (2,), (5,), (5,), (7,)], "page_id bigint")
    found = {(r.url, r.page_id, r.has_table, r.good_page_id) for r in lost_pages(pages, records).collect()}
    assert found == {("a", 3, False, 2), ("b", 4, True, 5), ("d", 8, True, None)}


def test_lost_pages_of_a_whole_table(spark):
    d = data_dir("odd")
    pages = model.load(d, "city_pages")
    good = {r[0] for r in model.records(model.table_rows(pages))}
    fetches = defaultdict(list)
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        fetches[p["url"]].append(p["page_id"])
    want = {
        (url, ids[-1], max((k for k in ids if k in good), key=ids.index, default=None))
        for url, ids in fetches.items()
        if ids[-1] not in good
    }
    assert {(r.url, r.page_id, r.good_page_id) for r in Q.lost_pages(spark, d).collect()} == want


def _plain_history(reports: list[dict]) -> tuple[dict, dict]:
    """(history, refused) by splitting each report line by line."""

    def number(text: str):
        return None if text == "None" else float(text)

    accepted, refused = {}, {}
    for r in sorted(reports, key=lambda r: (r["written_at"], r["report_id"])):
        lines = r["body"].split("\n")
        if lines.pop() or not lines:
            refused[r["report_id"]] = "cut_off"
        elif lines[0] != REPORT_HEADER:
            refused[r["report_id"]] = "bad_header"
        else:
            try:
                parts = [line.rsplit(",", 3) for line in lines[1:]]
                rows = {state: (number(a), number(b), int(pop)) for state, a, b, pop in parts}
                accepted.setdefault(r["body"], (r["report_id"], r["written_at"], rows))
            except ValueError:
                refused[r["report_id"]] = "bad_line"
    history, before = {}, {}
    for report, at, rows in accepted.values():
        for state, (a, b, pop) in rows.items():
            history[report, state] = (at, a, b, pop, pop - before[state] if state in before else None)
            before[state] = pop
    return history, refused


def test_report_history(spark):
    head = REPORT_HEADER + "\n"
    bodies = ["OH,1.5,None,10\nA, B,None,2.00,7\nOH,2.5,1.00,12\n", "OH,3.0,1.00,9\n", "OH,1.0,1.00,None\n", "OH,1.0,1.0", ""]
    reports = [{"report_id": 9 - k, "written_at": DAY + timedelta(k), "body": head + b} for k, b in enumerate(bodies)]
    reports += [{**reports[1], "report_id": 1}, {**reports[0], "report_id": 20, "written_at": DAY + timedelta(9)}]
    reports += [{"report_id": 30, "written_at": DAY, "body": b} for b in ("OH,1.0,1.00,1\n",)]
    rows = [tuple(r.values()) for r in reports]
    checked = checked_reports(spark.createDataFrame(rows, schemas.SAVED_REPORTS))
    history, refused = _plain_history(reports)
    found = report_history(checked).collect()
    assert {(r.report_id, r.state): (r[1], *tuple(r)[3:]) for r in found} == history and len(found) == 3
    assert {r.report_id: r.reason for r in checked.where("reason is not null").collect()} == refused == {
        7: "bad_line", 6: "cut_off", 30: "bad_header",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_history_of_a_whole_table(spark, folder):
    d = data_dir(folder)
    history, refused = _plain_history(model.load(d, "saved_reports"))
    found = Q.report_history(spark, d)
    assert {(r.report_id, r.state): (r[1], *tuple(r)[3:]) for r in found.collect()} == history
    quarantine = spark.read.parquet(found.inputFiles()[0].rsplit("/history/", 1)[0] + "/quarantine")
    assert {r.report_id: r.reason for r in quarantine.collect()} == refused
