"""Runs on newly landed data against whole runs in plain Python."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from placeflow.plans import delta
from placeflow.plans import queries as Q
from placeflow.session import new_work_dir
from placeflow.sinks.store import TableStore
from placeflow.sources.landed import Landed
from tests import model
from tests.conftest import data_dir

SINCE = datetime(2026, 9, 1)
PAYLOADS = ["weather_payloads", "catalog_payloads", "detail_payloads"]


def listed(pages, weather, catalog, details) -> dict:
    """(city, state) -> (pop, temp_f, bikes), parsing everything."""
    latest = model.latest_readings(weather)
    labels = model.label_capacity(model.network_capacity(catalog, details))
    return {
        (city, state): (pop, latest.get((lat, lon), (None, None))[1], labels.get(f"{city}, {state}", (None,) * 3)[2])
        for _, _, _, city, state, pop, lat, lon in model.deduped(model.records(model.table_rows(pages))).values()
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delta_run_equals_two_whole_runs(spark, folder):
    d, store_dir = data_dir(folder), new_work_dir(spark, "delta")
    every = [model.load(d, n) for n in PAYLOADS]
    before = listed(model.load(d, "city_pages"), *[[r for r in t if r["fetched_at"] < SINCE] for t in every])
    now = listed(model.load(d, "relisted_pages"), *every)
    want = {}
    for key in before.keys() | now.keys():
        old, new = before.get(key), now.get(key)
        if old != new:
            kind = "added" if old is None else "removed" if new is None else "changed"
            pairs = zip(new or (None,) * 3, old or (None,) * 3)
            want[key] = (kind, *[v for pair in pairs for v in pair])
    found = Q.delta_run(spark, d, store_dir=store_dir).collect()
    assert {(r.city, r.state): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    store = TableStore(spark, store_dir)
    assert delta.delta_run(store).count() == 0
    # The same period once more, as after a stop or for late payloads.
    assert Q.delta_run(spark, d, store_dir=store_dir).count() == 0
    assert {(r.city, r.state): tuple(r)[2:] for r in delta.listed_cities(store).collect()} == now


def test_pages_added_to_a_list(spark):
    pages = Landed(spark, data_dir("sf0.001")).city_pages()
    whole, parts = (TableStore(spark, new_work_dir(spark, "delta")) for _ in range(2))
    delta.absorb(whole, pages=pages)
    middle = pages.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    for some in (pages.where(F.col("page_id") <= middle), pages.where(F.col("page_id") >= middle)):
        delta.absorb(parts, pages=some, new_list=False)
    rows, in_parts = (sorted(map(tuple, delta.listed_cities(s).collect())) for s in (whole, parts))
    assert rows == in_parts and rows


def test_only_new_payloads_are_read(spark):
    landed = Landed(spark, data_dir("sf0.001"))
    new = landed.weather_payloads().where(F.col("fetched_at") >= F.lit(SINCE))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at" in plan
