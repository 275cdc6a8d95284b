"""Joins by distance and by time against brute force, on made-up places and whole tables."""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from placeflow.operators.history import as_of
from placeflow.operators.places import EARTH_KM, nearest_place, places_within
from placeflow.plans import queries as Q
from tests import model
from tests.conftest import data_dir


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))


def on_earth(lat, lon):
    return all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in (lat, lon)) and (
        abs(lat) <= 90 and abs(lon) <= 180
    )


def positions(draw: Random, n: int) -> list[tuple]:
    """Places all over the earth, in a dense cluster, at poles and at longitude 180."""
    edges = [(90.0, 0.0), (-90.0, 17.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.99), (10.0, -179.99), (0.0, 0.0)]
    far = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(n)]
    near = [(40 + draw.gauss(0, 0.05), -74 + draw.gauss(0, 0.05)) for _ in range(n)]
    return edges + far + near + near[:5]


ODD = [(None, 1.0), (1.0, None), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0)]


@pytest.fixture(scope="module")
def spots():
    draw = Random(4)
    return positions(draw, 60), positions(draw, 80)


def test_nearest_place(spark, spots):
    points, places = spots
    rows = [(1000 - k, f"p{k}", *at) for k, at in enumerate(places + ODD)]
    left = spark.createDataFrame(points + ODD, "lat double, lon double")
    right = spark.createDataFrame(rows, "rank int, name string, lat double, lon double")
    found = {(r.lat, r.lon): (r.name, r.distance_km) for r in nearest_place(left, right).collect()}
    assert found.keys() == set(points)
    for at, (name, distance) in found.items():
        far, _, best = min((km(*at, *row[2:]), row[0], row[1]) for row in rows[: len(places)])
        assert name == best and abs(distance - far) < 1e-6
    assert nearest_place(left, right.limit(0)).count() == nearest_place(left.limit(0), right).count() == 0


@pytest.mark.parametrize("radius", [0.5, 10.0, 3000.0, 21000.0])
def test_places_within(spark, spots, radius):
    points, places = spots
    left = spark.createDataFrame([(k, *p) for k, p in enumerate(points + ODD)], "a int, lat double, lon double")
    right = spark.createDataFrame([(k, *p) for k, p in enumerate(places + ODD)], "b int, lat double, lon double")
    found = sorted((r.a, r.b) for r in places_within(left, right, radius).collect())
    assert found == [(i, j) for i, p in enumerate(points) for j, q in enumerate(places) if km(*p, *q) <= radius]


@pytest.fixture(scope="module")
def tables():
    d = data_dir("odd")
    t = {n: model.load(d, n) for n in ["city_pages", "weather_payloads", "catalog_payloads", "detail_payloads"]}
    networks = {}
    for row in sorted(t["catalog_payloads"], key=lambda r: r["payload_id"]):
        try:
            listed = json.loads(row["body"]).get("networks") or []
        except ValueError:
            continue
        for pos, n in enumerate(listed):
            at = n["location"]
            if at.get("country") == "US":
                label = model.ALIASES.get(at.get("city"), at.get("city"))
                networks[row["payload_id"], pos] = (n["id"], label, at.get("latitude"), at.get("longitude"))
    bodies = {}
    for r in t["detail_payloads"]:
        key = r["network_id"], r["fetched_at"]
        bodies[key] = max(bodies.get(key, ""), r["body"])
    details = {}
    for key, body in bodies.items():
        valid, capacity = model.detail_capacity(body)
        if valid:
            details[key] = capacity, json.loads(body)["network"]["stations"]
    keyed = model.deduped(model.records(model.table_rows(t["city_pages"])))
    readings = defaultdict(set)
    for lat, lon, at, temp, reason in model.weather_rows(t["weather_payloads"]):
        if reason is None:
            readings[lat, lon].add((at, temp))
    return {
        "dir": d,
        "cities": [dict(zip(("rank", "page", "pos", "city", "state", "pop", "lat", "lon"), v)) for v in keyed.values()],
        "networks": networks,
        "last": {n[0]: n for _, n in sorted(networks.items())},
        "details": details,
        "newest": {n: body for n, (_, body) in model.latest_details(t["detail_payloads"]).items()},
        "readings": {at: sorted(v) for at, v in readings.items()},
    }


def test_nearest_listed_city(spark, tables):
    cities = [c for c in tables["cities"] if on_earth(c["lat"], c["lon"])]
    want = {}
    for name, label, lat, lon in tables["last"].values():
        if on_earth(lat, lon):
            c = min(cities, key=lambda c: (km(lat, lon, c["lat"], c["lon"]), c["rank"]))
            capacity = model.detail_capacity(tables["newest"].get(name, ""))[1]
            want[name] = label, c["city"], c["state"], capacity
    found = {r[0]: (r.label, r.city, r.state, r.capacity) for r in Q.nearest_listed_city(spark, tables["dir"]).collect()}
    assert found == want


def test_bike_reach(spark, tables):
    stations = []
    for name in tables["last"]:
        body = tables["newest"].get(name, "")
        if model.detail_capacity(body)[0]:
            for s in json.loads(body)["network"]["stations"]:
                if on_earth(s.get("latitude"), s.get("longitude")):
                    docks = (s.get("free_bikes") or 0) + (s.get("empty_slots") or 0)
                    stations.append((s["latitude"], s["longitude"], docks))
    found = {(r.city, r.state): r for r in Q.bike_reach(spark, tables["dir"]).collect()}
    cities = [c for c in tables["cities"] if on_earth(c["lat"], c["lon"])]
    assert len(found) == len(cities) and any(r.n_stations for r in found.values())
    for c in cities:
        near = [s for s in stations if abs(s[0] - c["lat"]) < 0.1 and km(c["lat"], c["lon"], *s[:2]) <= 10]
        r = found[c["city"], c["state"]]
        assert (r.n_stations, r.capacity) == (len(near), sum(s[2] for s in near))


@pytest.fixture(scope="module")
def history(tables):
    places = {f"{c['city']}, {c['state']}": (c["lat"], c["lon"]) for c in tables["cities"]}
    want = {}
    for (name, at), (capacity, stations) in tables["details"].items():
        if name in tables["last"]:
            label = tables["last"][name][1]
            known = tables["readings"].get(places.get(label), [])
            k = bisect_right(known, (at, math.inf))
            free = sum(s.get("free_bikes") or 0 for s in stations)
            want[name, at] = label, free, capacity, *(known[k - 1][::-1] if k else (None, None))
    return want


def test_bike_weather_history(spark, tables, history):
    found = {(r[0], r[1]): tuple(r)[2:] for r in Q.bike_weather_history(spark, tables["dir"]).collect()}
    assert found == history and any(v[3] is not None for v in found.values())


def test_weather_bike_effect(spark, tables, history):
    seen, sums = defaultdict(list), defaultdict(lambda: [0.0, 0.0, 0, 0])
    for (name, _), (label, free, capacity, temp, _) in history.items():
        if temp is not None and capacity > 0:
            seen[name, label.rsplit(", ", 1)[1]].append((temp, free / capacity))
    for (_, state), points in seen.items():
        if len({x for x, _ in points}) > 1:
            mx, my = (sum(v) / len(points) for v in zip(*points))
            for k, more in enumerate((sum((x - mx) * (y - my) for x, y in points), sum((x - mx) ** 2 for x, _ in points), 1, len(points))):
                sums[state][k] += more
    found = {r.state: r for r in Q.weather_bike_effect(spark, tables["dir"]).collect()}
    assert found.keys() == sums.keys() and found
    for state, (xy, xx, n, observed) in sums.items():
        r = found[state]
        assert math.isclose(r.effect, xy / xx, abs_tol=1e-9) and (r.n_networks, r.n_observations) == (n, observed)


def test_daily_state_history(spark, tables):
    times = [at for found in tables["readings"].values() for at, _ in found] + [at for _, at in tables["details"]]
    listed = defaultdict(list)
    for place, (name, label, *_) in sorted(tables["networks"].items()):
        listed[label].append(name)
    per_network = defaultdict(list)
    for (name, at), (capacity, _) in tables["details"].items():
        per_network[name].append((at, capacity))
    found = {(r.day, r.state): tuple(r)[2:] for r in Q.daily_state_history(spark, tables["dir"]).collect()}
    days = sorted({at.date() for at in times})
    assert {day for day, _ in found} == set(days)
    for day in days[:: max(1, len(days) // 12)] + days[-1:]:
        states = defaultdict(lambda: ([], []))
        for c in tables["cities"]:
            temps, capacities = states[c["state"]]
            before = [r for r in tables["readings"].get((c["lat"], c["lon"]), []) if r[0].date() <= day]
            temps += [before[-1][1]] if before else []
            for name in reversed(listed[f"{c['city']}, {c['state']}"]):
                valid = [x for x in per_network[name] if x[0].date() <= day]
                if valid:
                    capacities.append(max(valid)[1])
                    break
        for state, (temps, capacities) in states.items():
            weather, bikes, *counts = found[day, state]
            assert counts == [len(temps), len(capacities)]
            for mean, values in ((weather, temps), (bikes, capacities)):
                assert (mean is None) == (not values)
                assert not values or math.isclose(mean, sum(values) / len(values), abs_tol=1e-6)


def test_readings_at_the_same_time_count_and_later_ones_do_not(spark, tables):
    start = max(at for found in tables["readings"].values() for at, _ in found)
    hours = [0, 0, 30, 31]
    readings = [("a", start + timedelta(hours=h), float(k)) for k, h in enumerate(hours)]
    events = [("a", start + timedelta(hours=h), h) for h in (-1, 0, 29, 30, 99)] + [("b", start, 0), (None, start, 0), ("a", None, 0)]
    found = as_of(
        spark.createDataFrame(events, "k string, at timestamp, hour int"),
        spark.createDataFrame(readings, "k string, at timestamp, v double"),
        ["k"], "at", "v",
    ).collect()
    got = sorted((r.k or "", r.at is None, r.hour, r.reading and r.reading.v) for r in found)
    assert got == [("", False, 0, None), ("a", False, -1, None), ("a", False, 0, 1.0), ("a", False, 29, 1.0),
                   ("a", False, 30, 2.0), ("a", False, 99, 3.0), ("a", True, 0, None), ("b", False, 0, None)]
