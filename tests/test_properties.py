"""Properties: state extension and measure updates are idempotent, ranks and
rollups do not depend on partitioning, and loading run after run ends with the
same cities as a full reload."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from placeflow import schemas
from placeflow.operators import loading, rollups
from placeflow.operators.ordering import add_positions
from placeflow.operators.updates import update_by_name
from placeflow.plans import jobs
from placeflow.plans.inputs import CityInputs
from placeflow.session import new_work_dir
from placeflow.sinks.store import TableStore
from placeflow.sources.landed import Landed
from tests.conftest import data_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up city names and state codes for generated tables, including a
# whitespace variant of a code.
NAMES = st.sampled_from(["Alpha", "Beta", "Gamma", "Delta", "Alpha City"])
CODES = st.sampled_from(["OH", " OH", "TX", "CA", "NY"])

city_rows = st.lists(
    st.tuples(NAMES, st.integers(1, 6), st.one_of(st.none(), st.integers(0, 50)), st.integers(1, 10**6),
              st.one_of(st.none(), st.floats(-40, 120, allow_nan=False))),
    max_size=25,
)
measure_rows = st.lists(
    st.tuples(NAMES, st.integers(0, 100), st.one_of(st.none(), st.integers(0, 80))), max_size=12
)


def _cities(spark, rows):
    data = [(i + 1, c, s, 0.0, 0.0, b, p, t) for i, (c, s, b, p, t) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CITIES)


def _measures(spark, rows):
    data = [(n, (o, i), v) for i, (n, o, v) in enumerate(rows)]
    return spark.createDataFrame(data, "name string, ord struct<o:int,i:int>, value bigint")


@SETTINGS
@given(rows=city_rows, measures=measure_rows)
def test_updates_are_idempotent(spark, rows, measures):
    cities, m = _cities(spark, rows), _measures(spark, measures)
    once = update_by_name(cities, m, "bikes")
    twice = update_by_name(once, m, "bikes")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == cities.count()


@SETTINGS
@given(existing=st.lists(CODES, unique=True, max_size=4), seen=st.lists(CODES, unique=True, max_size=5))
def test_state_extension_is_idempotent(spark, existing, seen):
    states = spark.createDataFrame([(i * 3 + 1, s) for i, s in enumerate(existing)], schemas.STATES)
    seen_df = spark.createDataFrame([(s, i + 1) for i, s in enumerate(seen)], "state string, seen_order bigint")
    once = loading.extend_states(states, seen_df)
    twice = loading.extend_states(once, seen_df)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.state for r in once.collect()} == set(existing) | set(seen)


@SETTINGS
@given(rows=city_rows, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    states = spark.createDataFrame([(i, f"S{i}") for i in range(1, 6)], schemas.STATES)
    cities = _cities(spark, rows)
    base = rollups.state_summary(rollups.join_states(cities, states))
    spread = rollups.state_summary(rollups.join_states(cities.repartition(parts), states))
    assert sorted(base.collect()) == sorted(spread.collect())
    ranked = add_positions(cities.repartition(parts), ["pop", "id"], "rank")
    exp = {r.id: i + 1 for i, r in enumerate(sorted(cities.collect(), key=lambda r: (r.pop, r.id)))}
    assert {r.id: r.rank for r in ranked.collect()} == exp


def test_runs_until_complete_load_what_a_full_reload_loads(spark):
    d = data_dir("sf0.001")
    landed = Landed(spark, d)
    inputs = CityInputs.from_landed(landed)
    # Start both from the stored states and an empty city table.
    seeds = {jobs.STATES: landed.path(jobs.STATES), jobs.BIKE_SNAPSHOT: landed.path(jobs.BIKE_SNAPSHOT)}
    runs = jobs.load_until_complete(inputs, TableStore(spark, new_work_dir(spark, "prop_runs"), seeds), size=40)
    reload = jobs.full_refresh(inputs, TableStore(spark, new_work_dir(spark, "prop_reload"), seeds))
    cols = ["id", "city", "state_id", "lon", "lat", "pop"]
    assert sorted(runs.select(*cols).collect()) == sorted(reload.select(*cols).collect())
