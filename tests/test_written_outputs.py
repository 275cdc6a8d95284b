"""What jobs write, read back from its files, and summaries with values from elsewhere."""

from __future__ import annotations

import json
import math
import os

import pytest

from placeflow import schemas
from placeflow.operators import rollups
from placeflow.operators.updates import update_by_city_state, update_by_name
from placeflow.plans import jobs
from placeflow.plans import queries as Q
from placeflow.plans.inputs import CityInputs
from placeflow.session import new_work_dir
from placeflow.sinks.files import report_lines
from placeflow.sinks.store import TableStore
from placeflow.sources.landed import Landed
from tests import model
from tests.conftest import data_dir

TABLES = ["city_pages", "weather_payloads", "catalog_payloads", "detail_payloads", "bike_snapshot", "states", "city_bike"]


@pytest.fixture(scope="module")
def case(spark):
    d = data_dir("odd")
    t = {n: model.load(d, n) for n in TABLES}
    recs = model.records(model.table_rows(t["city_pages"]))
    landed = Landed(spark, d)
    seeds = {n: landed.path(n) for n in (jobs.STATES, jobs.CITIES, jobs.BIKE_SNAPSHOT)}
    store = TableStore(spark, new_work_dir(spark, "written"), seeds)
    return d, t, recs, CityInputs.from_landed(landed), store


def text_of(path: str) -> str:
    """The one text file that Spark wrote into a folder."""
    folder = path.removeprefix("file:")
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


def same_summary(found, want: dict) -> None:
    rows = {r.state: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == want.keys()
    for state, values in want.items():
        for a, b in zip(rows[state], values):
            assert (a is None) == (b is None) and (b is None or math.isclose(a, b, rel_tol=1e-9))


def test_weather_snapshot_file(case):
    _, t, recs, inputs, store = case
    jobs.run_weather_enrichment(inputs, store)
    labels = model.weather_labels(model.deduped(recs), model.latest_readings(t["weather_payloads"]))
    written = json.loads(text_of(f"{store.root}/{jobs.WEATHER_SNAPSHOT}"), object_pairs_hook=list)
    assert written == [(label, temp) for label, _, _, _, temp in labels]


def test_bike_snapshot_row(case):
    _, t, _, inputs, store = case
    jobs.run_bike_enrichment(inputs, store)
    rows = store.read(jobs.BIKE_SNAPSHOT, schemas.BIKE_SNAPSHOT).collect()
    old = {s["snapshot_id"] for s in t["bike_snapshot"]}
    new = [r.body for r in rows if r.snapshot_id not in old]
    catalog, details = t["catalog_payloads"], t["detail_payloads"]
    live = model.source_choice(catalog, details, t["bike_snapshot"])[0] == "live"
    want = [model.bike_measures(catalog, details, t["bike_snapshot"])] if live else []
    assert [json.loads(body, object_pairs_hook=list) for body in new] == want


def test_report_file(spark, case):
    _, t, _, _, _ = case
    seeds = {n: Landed(spark, case[0]).path(n) for n in (jobs.STATES, jobs.CITIES)}
    store = TableStore(spark, new_work_dir(spark, "report"), seeds)
    jobs.run_state_report(store)
    header, *lines = text_of(f"{store.root}/report").split("\n")
    assert header == "State, Average Weather, Average Bikes, Total Population" and lines.pop() == ""
    want = model.summary(t["city_bike"], t["states"])
    assert [line.split(",")[0] for line in lines] == sorted(want)
    for line in lines:
        state, weather, bikes, pop = line.split(",")
        w, b, p = want[state]
        assert (bikes, pop) == ("None" if b is None else f"{b:.2f}", str(p))
        assert weather == "None" if w is None else math.isclose(float(weather), w, rel_tol=1e-9)


def test_quarantine_of_the_scrape(spark, case):
    d, t, _, _, _ = case
    out = new_work_dir(spark, "scrape")
    jobs.city_scrape(CityInputs.from_landed(Landed(spark, d)), out)
    rejected = [c[:5] for c in model.classify(model.table_rows(t["city_pages"])) if c[5] is None]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()) == sorted(map(tuple, rejected))


def test_resolve_state_ids(spark, case):
    d, t, recs, _, _ = case
    ids = {s["state"]: s["id"] for s in t["states"]}
    want = {
        (rank, city, state, ids[state], pop, lat, lon)
        for rank, _, _, city, state, pop, lat, lon in model.deduped(recs).values()
        if state in ids
    }
    assert {tuple(r) for r in Q.resolve_state_ids(spark, d).collect()} == want


def test_full_state_summary(spark, case):
    d, t, recs, _, _ = case
    states = model.extend_states(t["states"], recs)
    cities = model.enrich(model.load_rows(model.deduped(recs), states, 0, 0), t)
    same_summary(Q.full_state_summary(spark, d), model.summary(cities, [{"id": k, "state": s} for k, s in states.items()]))


def test_state_summary_name_state(spark, case):
    d, t, recs, _, _ = case
    code = {s["id"]: s["state"] for s in t["states"]}
    labels = model.weather_labels(model.deduped(recs), model.latest_readings(t["weather_payloads"]))
    temps = {(city, state): temp for _, _, city, state, temp in labels}
    measures = model.bike_measures(t["catalog_payloads"], t["detail_payloads"], t["bike_snapshot"]) or []
    cities = []
    for c in t["city_bike"]:
        key = c["city"], code.get(c["state_id"])
        own = [v for label, v in measures if label == c["city"] or (label.split(",")[0], label.partition(",")[2].strip()) == key]
        cities.append({**c, "temp_f": temps.get(key, c["temp_f"]), "bikes": own[-1] if own else c["bikes"]})
    same_summary(Q.state_summary_name_state(spark, d), model.summary(cities, t["states"]))


#: City, state, whether stored, temperature, population (Ohio's three add up to the state's).
PLACES = [
    ("New York City", "NY", True, 58.5, 8804190),
    ("Columbus", "OH", True, 49.35, 900000),
    ("Kansas City", "MO", True, 48.85, 508090),
    ("Cleveland", "OH", True, 48.97, 380000),
    ("Honolulu", "HI", True, 73.54, 350964),
    ("Cincinnati", "OH", True, 49.17, 307689),
    ("Columbus", "GA", False, 67.17, 0),
    ("Kansas City", "KS", False, 48.79, 0),
]
BIKES = {"Cincinnati": 847, "New York City": 66458, "Columbus": 942, "Honolulu": 2429, "New York": 609}


def test_report_of_a_past_run(spark):
    """Four states as an earlier loader reported them: by name alone, Columbus and Kansas
    City take the temperatures of their namesakes in Georgia and Kansas."""
    codes = ["NY", "OH", "MO", "HI"]
    states = spark.createDataFrame(list(enumerate(codes)), schemas.STATES)
    rows = [(k, c, codes.index(s), 0.0, 0.0, None, pop, None) for k, (c, s, stored, _, pop) in enumerate(PLACES) if stored]
    cities = spark.createDataFrame(rows, schemas.CITIES)
    temps = [(c, c, s, k, t) for k, (c, s, _, t, _) in enumerate(PLACES)]
    temps = spark.createDataFrame(temps, "name string, city string, state string, ord int, value double")
    docks = spark.createDataFrame([(n, k, v) for k, (n, v) in enumerate(BIKES.items())], "name string, ord int, value bigint")
    cities = update_by_name(cities, docks, "bikes")

    def report(updated):
        summary = rollups.state_summary(rollups.join_states(updated, states))
        return [r.line.split(",") for r in report_lines(summary).orderBy("line_no").collect()][1:]

    hawaii, missouri, new_york, ohio = report(update_by_name(cities, temps, "temp_f"))
    assert hawaii == ["HI", "73.54", "2429.00", "350964"]
    assert missouri == ["MO", "48.79", "None", "508090"]
    assert new_york == ["NY", "58.5", "66458.00", "8804190"]
    assert ohio[2:] == ["894.50", "1587689"] and math.isclose(float(ohio[1]), 55.10333333333333)
    _, missouri, _, ohio = report(update_by_city_state(cities, states, temps, "temp_f"))
    assert missouri[1] == "48.85" and math.isclose(float(ohio[1]), 49.16333333333333)
