"""Loading jobs against the plain-Python model: state extension, batches, the
full reload, repeated runs until complete, and resuming a stopped run."""

from __future__ import annotations

import math
import os

import pytest

from placeflow import schemas
from placeflow.plans import jobs
from placeflow.plans import queries as Q
from placeflow.plans.inputs import CityInputs
from placeflow.schemas import CITY_COLUMNS
from placeflow.session import new_work_dir
from placeflow.sinks.store import TableStore
from placeflow.sources.landed import Landed
from tests import model
from tests.conftest import data_dir

TABLES = ["city_pages", "weather_payloads", "catalog_payloads", "detail_payloads", "bike_snapshot", "states", "city_bike"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    d = data_dir(request.param)
    t = {n: model.load(d, n) for n in TABLES}
    recs = model.records(model.table_rows(t["city_pages"]))
    return d, t, recs, model.deduped(recs)


def _store(spark, d, job):
    landed = Landed(spark, d)
    seeds = {n: landed.path(n) for n in (jobs.STATES, jobs.CITIES, jobs.BIKE_SNAPSHOT)}
    return TableStore(spark, new_work_dir(spark, job), seeds)


def _rows(df):
    return {r.id: tuple(r[c] for c in CITY_COLUMNS) for r in df.collect()}


def _as_rows(dicts):
    return {c["id"]: tuple(c[k] for k in CITY_COLUMNS) for c in dicts}


def _same(got, exp):
    assert got.keys() == exp.keys()
    for k in exp:
        for a, b in zip(got[k], exp[k]):
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=1e-12), (k, got[k], exp[k])
            else:
                assert a == b, (k, got[k], exp[k])


def test_distinct_states_and_extend(spark, case):
    d, t, recs, _ = case
    got = {r.state: r.seen_order for r in Q.distinct_states(spark, d).collect()}
    assert got == model.seen_states(recs)
    extended = {r.id: r.state for r in Q.states_extend(spark, d).collect()}
    assert extended == model.extend_states(t["states"], recs)


def test_next_batch_and_batch_load(spark, case):
    d, t, recs, keyed = case
    n = len(t["city_bike"])
    got = sorted(r.rank for r in Q.next_batch(spark, d).collect())
    assert got == [r for r in range(n + 1, n + 26) if r <= len(keyed)]
    states = model.extend_states(t["states"], recs)
    max_id = max((c["id"] for c in t["city_bike"]), default=0)
    exp = _as_rows(model.load_rows(keyed, states, n, max_id, n + 25))
    _same(_rows(Q.batch_load(spark, d)), exp)


def test_full_refresh(spark, case):
    d, t, recs, keyed = case
    states = model.extend_states(t["states"], recs)
    _same(_rows(Q.full_refresh(spark, d)), _as_rows(model.load_rows(keyed, states, 0, 0)))


@pytest.mark.parametrize("size", [25, 70])
def test_load_until_complete(spark, case, size):
    d, t, recs, keyed = case
    states = model.extend_states(t["states"], recs)
    n = len(t["city_bike"])
    max_id = max((c["id"] for c in t["city_bike"]), default=0)
    exp = _as_rows(model.enrich(t["city_bike"] + model.load_rows(keyed, states, n, max_id), t))
    inputs = CityInputs.from_landed(Landed(spark, d))
    got = _rows(jobs.load_until_complete(inputs, _store(spark, d, "load_test"), size=size))
    _same(got, exp)


def test_incremental_run_resumes_after_a_stop(spark, case, monkeypatch):
    d, t, recs, keyed = case
    states = model.extend_states(t["states"], recs)
    n = len(t["city_bike"])
    max_id = max((c["id"] for c in t["city_bike"]), default=0)
    exp = _as_rows(model.enrich(t["city_bike"] + model.load_rows(keyed, states, n, max_id, n + 25), t))

    store = _store(spark, d, "resume_test")
    inputs = CityInputs.from_landed(Landed(spark, d))
    real = jobs.run_bike_enrichment

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(jobs, "run_bike_enrichment", stop)
    with pytest.raises(RuntimeError):
        jobs.incremental_run(inputs, store)
    monkeypatch.setattr(jobs, "run_bike_enrichment", real)
    # The batch was committed before the stop, so the resumed run does not load it again.
    _same(_rows(jobs.incremental_run(inputs, store)), exp)


def test_incremental_run_after_a_stop_while_the_batch_is_stored(spark, monkeypatch):
    """The batch's files are there in part when the run stops, or whole but not yet noted."""
    d = data_dir("sf0.001")
    inputs = CityInputs.from_landed(Landed(spark, d))
    want = _rows(jobs.incremental_run(inputs, _store(spark, d, "unstopped")))
    real = TableStore.append

    def half(self, name, rows, schema, part=None):
        path = real(self, name, rows.limit(3), schema, part)
        os.unlink(f"{path.removeprefix('file:')}/_SUCCESS")
        raise RuntimeError("stopped for the test")

    def whole(self, name, rows, schema, part=None):
        real(self, name, rows, schema, part)
        raise RuntimeError("stopped for the test")

    for stopped in (half, whole):
        store = _store(spark, d, "stopped")
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            m.setattr(TableStore, "append", stopped)
            jobs.incremental_run(inputs, store)
        _same(_rows(jobs.incremental_run(inputs, store)), want)


def _jobs_of(spark, group: str, work) -> int:
    spark.sparkContext.setJobGroup(group, group)
    work()
    spark.sparkContext.setJobGroup("tests", "tests")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_more_runs_take_no_more_spark_jobs(spark):
    d = data_dir("sf0.001")
    few, many = (
        _jobs_of(
            spark,
            f"runs-of-{size}",
            lambda size=size: jobs.load_until_complete(
                CityInputs.from_landed(Landed(spark, d)), _store(spark, d, "jobs_test"), size=size
            ),
        )
        for size in (50, 2)
    )
    assert 0 < many <= few + 10


def test_a_stopped_load_keeps_its_committed_runs(spark, monkeypatch):
    d = data_dir("sf0.001")
    want = _rows(jobs.load_until_complete(CityInputs.from_landed(Landed(spark, d)), _store(spark, d, "whole"), size=5))
    store, real = _store(spark, d, "stopped_load"), TableStore.commit_batch
    before = store.read(jobs.CITIES, schemas.CITIES).count()

    def stop(self, path, batch):
        if batch == 3:
            raise RuntimeError("stopped for the test")
        real(self, path, batch)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(TableStore, "commit_batch", stop)
        jobs.load_until_complete(CityInputs.from_landed(Landed(spark, d)), store, size=5)
    # The first run and two staged batches.
    _same(_rows(store.read(jobs.CITIES, schemas.CITIES)), dict(sorted(want.items())[: before + 15]))
    _same(_rows(jobs.load_until_complete(CityInputs.from_landed(Landed(spark, d)), store, size=5)), want)
