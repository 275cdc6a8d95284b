"""The loader's semantic rules on small literal rows (made up for the tests)."""

from __future__ import annotations

from placeflow import schemas
from placeflow.operators import bikes, rollups
from placeflow.operators.updates import update_by_name
from placeflow.sinks.files import report_lines

NET_CAPACITY = "payload_id bigint, pos int, network_id string, label string, capacity bigint, valid boolean"


def _cities(spark, rows):
    return spark.createDataFrame(
        [(i + 1, c, s, 0.0, 0.0, b, p, t) for i, (c, s, b, p, t) in enumerate(rows)], schemas.CITIES
    )


def test_last_wins_twice(spark):
    """A repeated label keeps its first position and last value; then the last
    position among labels of one name wins: 'A, X'=1, 'A, Y'=2, 'A, X'=3 gives 2."""
    nets = spark.createDataFrame(
        [(1, 0, "n1", "A, X", 1, True), (1, 1, "n2", "A, Y", 2, True), (1, 2, "n3", "A, X", 3, True)], NET_CAPACITY
    )
    labels = bikes.label_capacity(nets)
    assert {r.label: (r.first_pos, r.capacity) for r in labels.collect()} == {"A, X": (0, 3), "A, Y": (1, 2)}
    cities = _cities(spark, [("A", 1, None, 10, None), ("A", 2, None, 20, None)])
    updated = update_by_name(cities, bikes.bike_measures("live", labels, None), "bikes")
    assert [r.bikes for r in updated.orderBy("id").collect()] == [2, 2]


def test_updates_never_insert_and_a_matched_null_overwrites(spark):
    cities = _cities(spark, [("B", 1, 7, 10, None), ("C", 1, 5, 20, None)])
    measures = spark.createDataFrame(
        [("B", 1, None), ("Nowhere", 2, 9)], "name string, ord int, value bigint"
    )
    updated = update_by_name(cities, measures, "bikes").orderBy("id").collect()
    assert [(r.city, r.bikes) for r in updated] == [("B", None), ("C", 5)]


def test_averages_skip_nulls_and_weigh_each_row_once(spark):
    states = spark.createDataFrame([(1, "OH"), (2, " OH"), (3, "TX")], schemas.STATES)
    cities = _cities(
        spark,
        [("A", 1, 10, 100, 50.0), ("A", 1, 10, 100, 50.0), ("B", 1, None, 5, None), ("C", 2, None, 7, None), ("D", 9, 1, 1, 1.0)],
    )
    got = {r.state: tuple(r)[1:] for r in rollups.state_summary(rollups.join_states(cities, states)).collect()}
    # Rows loaded twice count twice, ' OH' is its own state, an unknown state id drops the row.
    assert got == {"OH": (50.0, 10.0, 205), " OH": (None, None, 7)}


def test_report_formats(spark):
    summary = spark.createDataFrame(
        [("OH", 65.83999999999999, 0.125, 5), ("TX", 70.0, None, 6), (" OH", None, 2.675, 7)],
        "state string, avg_weather double, avg_bikes double, total_pop bigint",
    )
    lines = [r.line for r in sorted(report_lines(summary).collect())]
    assert lines == [
        "State, Average Weather, Average Bikes, Total Population",
        " OH,None,2.67,7",
        "OH,65.83999999999999,0.12,5",
        "TX,70.0,None,6",
    ]
