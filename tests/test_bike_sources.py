"""Where bike capacities come from, for every outcome, and which detail counts as the
latest. The payloads are made up for these tests, broken ones included."""

from __future__ import annotations

from datetime import datetime

import pytest

from placeflow import schemas
from placeflow.operators import bikes
from placeflow.plans.inputs import CityInputs

EARLY, LATE = datetime(2024, 5, 1), datetime(2024, 5, 2)
CATALOG = '{"networks": [{"id": "n1", "location": {"city": "Reno, NV", "country": "US"}}]}'
DETAIL = '{"network": {"stations": [{"id": "s", "free_bikes": %d, "empty_slots": 3}]}}'
SAVED = '{"Reno, NV": 99}'


@pytest.mark.parametrize(
    "catalog, detail, saved, source, value",
    [
        (CATALOG, DETAIL % 4, SAVED, "live", 7),
        (CATALOG, "not json", SAVED, "snapshot", 99),
        ("not json", DETAIL % 4, SAVED, "snapshot", 99),
        (CATALOG, "not json", None, "none", None),
        (CATALOG, "not json", SAVED + " and more", "none", None),
        ('{"error": "busy"}', DETAIL % 4, SAVED, "none", None),
    ],
)
def test_source_of_capacities(spark, catalog, detail, saved, source, value):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    inputs = CityInputs(
        None,
        catalog=spark.createDataFrame([(1, EARLY, catalog)], "payload_id bigint, fetched_at timestamp, body string"),
        details=spark.createDataFrame([("n1", EARLY, detail)], "network_id string, fetched_at timestamp, body string"),
        snapshots=spark.createDataFrame([(1, EARLY, saved)] if saved else [], schemas.BIKE_SNAPSHOT),
    )
    assert inputs.bike_source == source
    measures = inputs.bike_measures()
    found = None if measures is None else [(r.name, r.value) for r in measures.collect()]
    assert found == (None if value is None else [("Reno", value)])


def test_latest_detail_of_each_network(spark):
    rows = [
        ("a", EARLY, "z"), ("a", LATE, "b"), ("a", LATE, "c"), ("a", LATE, "c"), ("a", None, "zz"),
        ("b", None, None), (None, EARLY, "x"), (None, LATE, None),
    ]
    details = spark.createDataFrame(rows, "network_id string, fetched_at timestamp, body string")
    found = {tuple(r) for r in bikes.latest_details(details).collect()}
    assert found == {("a", LATE, "c"), ("b", None, None), (None, LATE, None)}
