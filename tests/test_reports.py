"""Reports, name-and-state updates, snapshots and sketches against the
plain-Python model."""

from __future__ import annotations

import json
import math
import os

import pytest

from placeflow.plans import queries as Q
from placeflow.session import new_work_dir
from placeflow.sinks.files import json_object_body, write_json_object
from tests import model
from tests.conftest import data_dir

TABLES = ["city_pages", "weather_payloads", "catalog_payloads", "detail_payloads", "bike_snapshot", "states", "city_bike"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = data_dir(request.param)
    t = {n: model.load(d, n) for n in TABLES}
    recs = model.records(model.table_rows(t["city_pages"]))
    return d, t, recs, model.deduped(recs)


def test_duplicate_city_keys(spark, case):
    d, _, recs, _ = case
    groups = {}
    for r in sorted(recs, key=lambda r: (r[0], r[1])):
        groups.setdefault((r[2], r[3]), []).append(r)
    exp = {
        k: (len(v), v[0][0], v[0][1], v[-1][0], v[-1][1], [r[4] for r in v]) for k, v in groups.items() if len(v) >= 2
    }
    got = {(r.city, r.state): (r.n, r.first_page_id, r.first_row_pos, r.last_page_id, r.last_row_pos, r.pops)
           for r in Q.duplicate_city_keys(spark, d).collect()}
    assert got == exp


def test_namesake_cities(spark, case):
    d, _, _, keyed = case
    by_name = {}
    for city, state in keyed:
        by_name.setdefault(city, []).append(state)
    exp = {c: (len(set(s)), sorted(set(s)), len(s)) for c, s in by_name.items() if len(set(s)) >= 2}
    got = {r.city: (r.n_states, r.states, r.n_records) for r in Q.namesake_cities(spark, d).collect()}
    assert got == exp


def test_unrequested_weather_readings(spark, case):
    d, t, recs, _ = case
    requested = {(r[5], r[6]) for r in recs}
    latest = model.latest_readings(t["weather_payloads"])
    exp = {k: (v[2], v[0]) for k, v in latest.items() if k not in requested}
    got = {(r.lat, r.lon): (r.n_readings, r.last_fetched_at) for r in Q.unrequested_weather_readings(spark, d).collect()}
    assert got == exp


def _codes(t):
    return {s["id"]: s["state"] for s in t["states"]}


def test_update_weather_name_state(spark, case):
    d, t, _, keyed = case
    labels = model.weather_labels(keyed, model.latest_readings(t["weather_payloads"]))
    best = {}
    for _, _, city, state, temp in labels:  # rank order: the last is the greatest rank
        best[(city, state)] = temp
    codes = _codes(t)
    exp = {}
    for c in t["city_bike"]:
        key = (c["city"], codes.get(c["state_id"]))
        exp[c["id"]] = best[key] if key in best else c["temp_f"]
    got = {r.id: r.temp_f for r in Q.update_weather_name_state(spark, d).collect()}
    assert got == exp


def _split(label):
    if "," not in label:
        return label, None
    name, rest = label.split(",", 1)
    return name, rest.strip()


def test_update_bikes_name_state(spark, case):
    d, t, _, _ = case
    bm = model.bike_measures(t["catalog_payloads"], t["detail_payloads"], t["bike_snapshot"])
    codes = _codes(t)
    exp = {}
    for c in t["city_bike"]:
        value, code = c["bikes"], codes.get(c["state_id"])
        for label, v in bm or []:
            name, state = _split(label)
            if name == c["city"] and (state is None or state == code):
                value = v
        exp[c["id"]] = value
    got = {r.id: r.bikes for r in Q.update_bikes_name_state(spark, d).collect()}
    assert got == exp


def test_network_label_collisions(spark, case):
    d, t, _, _ = case
    rows = [r for r in model.network_capacity(t["catalog_payloads"], t["detail_payloads"]) if r[5] and r[3] is not None]
    by_label = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_label.setdefault(r[3], []).append(r)
    exp = {}
    for label, rs in by_label.items():
        last = {}
        for r in rs:
            last[r[2]] = r[4]
        if len(last) >= 2:
            exp[label] = (len(last), sorted(last), rs[-1][2], rs[-1][4], sum(last.values()))
    got = {r.label: (r.n_networks, r.network_ids, r.kept_network_id, r.kept_capacity, r.total_if_summed)
           for r in Q.network_label_collisions(spark, d).collect()}
    assert got == exp


def test_unmatched_bike_labels(spark, case):
    d, t, _, _ = case
    bm = model.bike_measures(t["catalog_payloads"], t["detail_payloads"], t["bike_snapshot"]) or []
    cities = {c["city"] for c in t["city_bike"]}
    exp = sorted((label, label.split(",")[0], v) for label, v in bm if label.split(",")[0] not in cities)
    got = sorted(tuple(r) for r in Q.unmatched_bike_labels(spark, d).collect())
    assert got == exp


def test_state_report(spark, case):
    d, t, _, _ = case
    lines = sorted(Q.state_report(spark, d).collect())
    assert lines[0].line_no == 0 and lines[0].line == "State, Average Weather, Average Bikes, Total Population"
    exp = model.summary(t["city_bike"], t["states"])
    assert [r.line_no for r in lines] == list(range(len(exp) + 1))
    assert [r.line.split(",")[0] for r in lines[1:]] == sorted(exp)
    for r in lines[1:]:
        state, weather, bikes, pop = r.line.split(",")
        w, b, p = exp[state]
        assert (weather == "None") if w is None else math.isclose(float(weather), w, rel_tol=1e-9)
        assert weather == "None" or repr(float(weather)) == weather
        assert bikes == ("None" if b is None else f"{b:.2f}")
        assert pop == str(p)


def test_snapshot_objects_round_trip(spark, case):
    d, _, _, _ = case
    entries = Q.weather_snapshot_write(spark, d)
    path = f"{new_work_dir(spark, 'snapshot_test')}/weather"
    write_json_object(entries, path, "label", "temp_f", "pos")
    local = path.replace("file:", "", 1)
    text = "".join(open(os.path.join(local, f), encoding="utf-8").read() for f in sorted(os.listdir(local)) if f.startswith("part-"))
    pairs = json.loads(text, object_pairs_hook=list)
    assert pairs == [(r.label, r.temp_f) for r in sorted(entries.collect(), key=lambda r: r.pos)]

    bike_entries = Q.bike_snapshot_write(spark, d)
    body = json_object_body(bike_entries, "label", "capacity", "pos").first().body
    pairs = json.loads(body, object_pairs_hook=list)
    assert pairs == [(r.label, r.capacity) for r in sorted(bike_entries.collect(), key=lambda r: r.pos)]


def test_approximate_sketches(spark, case):
    d, t, recs, keyed = case
    names = {}
    for r in recs:
        names.setdefault(r[3], []).append(r[2])
    for r in Q.approx_distinct_names_by_state(spark, d).collect():
        exact = len(set(names[r.state]))
        assert r.n_records == len(names[r.state])
        assert abs(r.approx_names - exact) <= (1 if exact < 20 else 0.05 * exact)
    temps = {}
    for _, _, _, state, temp in model.weather_labels(keyed, model.latest_readings(t["weather_payloads"])):
        temps.setdefault(state, []).append(temp)
    for r in Q.approx_median_temp_by_state(spark, d).collect():
        values = sorted(temps[r.state])
        n = len(values)
        assert r.n == n
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_median]
        assert any(abs(p - target) <= 0.01 * n for p in positions)


def test_stale_weather_coordinates(spark, case):
    d, t, _, keyed = case
    latest = model.latest_readings(t["weather_payloads"])
    newest = max(v[0] for v in latest.values())
    counts = {}
    for rec in keyed.values():
        counts[(rec[6], rec[7])] = counts.get((rec[6], rec[7]), 0) + 1
    exp = {}
    for coord, n in counts.items():
        last = latest[coord][0] if coord in latest else None
        age = None if last is None else (newest - last).total_seconds() / 3600
        if last is None or age > 24:
            exp[coord] = (n, last, None if age is None else round(age, 6))
    got = {(r.lat, r.lon): (r.n_records, r.last_fetched_at, None if r.age_hours is None else round(r.age_hours, 6))
           for r in Q.stale_weather_coordinates(spark, d).collect()}
    assert got == exp
