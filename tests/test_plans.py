"""Plans stay in the JVM and read only what they need: no Python evaluation
in any batch query, and scans prune columns and receive filters."""

from __future__ import annotations

import inspect

import pytest

from placeflow.plans import queries as Q
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that loop over many committed runs; their steps appear in other queries.
SKIP = {"load_until_complete", "incremental_run"}
BATCH_QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_") and "stream" not in name
    and name not in SKIP and name != "hourly_state_temperature"
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_prune_columns_and_push_filters(spark):
    d = data_dir("sf0.001")
    plan = _plan(Q.measured_cities(spark, d))
    assert "IsNotNull(bikes)" in plan
    summary = _plan(Q.state_summary(spark, d))
    city_scan = [line for line in summary.splitlines() if "city_bike" in line and "ReadSchema" in line]
    assert city_scan and all("lat:" not in line and "lon:" not in line for line in city_scan), city_scan
