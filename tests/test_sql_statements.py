"""Each query with an SQL statement of its result returns exactly the rows DuckDB
computes from that statement, on the small scale and on the copy with nulls,
repeats and repeated keys."""

from __future__ import annotations

import pytest

from placeflow.operators import bikes_sql, rollups_sql, weather_sql
from placeflow.plans import queries as Q
from tests import duck
from tests.conftest import data_dir

CASES = {
    "join_states": rollups_sql.JOIN_STATES_SQL,
    "measured_cities": rollups_sql.MEASURED_CITIES_SQL,
    "state_avg_bikes": rollups_sql.STATE_AVG_BIKES_SQL,
    "zero_filled_bikes": rollups_sql.ZERO_FILLED_BIKES_SQL,
    "state_served_pop": rollups_sql.STATE_SERVED_POP_SQL,
    "state_pop_bikes": rollups_sql.STATE_POP_BIKES_SQL,
    "state_weather_bikes": rollups_sql.STATE_WEATHER_BIKES_SQL,
    "state_summary": rollups_sql.STATE_SUMMARY_SQL,
    "state_coverage": rollups_sql.STATE_COVERAGE_SQL,
    "loaded_count": rollups_sql.LOADED_COUNT_SQL,
    "orphan_city_rows": rollups_sql.ORPHAN_CITY_ROWS_SQL,
    "duplicate_loaded_cities": rollups_sql.DUPLICATE_LOADED_CITIES_SQL,
    "state_code_variants": rollups_sql.STATE_CODE_VARIANTS_SQL,
    "weather_readings": weather_sql.WEATHER_READINGS_SQL,
    "invalid_weather_payloads": weather_sql.INVALID_WEATHER_PAYLOADS_SQL,
    "latest_weather_reading": weather_sql.LATEST_WEATHER_READING_SQL,
    "network_catalog": bikes_sql.NETWORK_CATALOG_SQL,
    "us_networks": bikes_sql.US_NETWORKS_SQL,
    "station_rows": bikes_sql.STATION_ROWS_SQL,
    "network_capacity": bikes_sql.NETWORK_CAPACITY_SQL,
    "label_capacity": bikes_sql.LABEL_CAPACITY_SQL,
    "invalid_bike_payloads": bikes_sql.INVALID_BIKE_PAYLOADS_SQL,
    "bike_source_choice": bikes_sql.BIKE_SOURCE_CHOICE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    d = data_dir(folder)
    got = duck.spark_rows(getattr(Q, name)(spark, d))
    exp = duck.rows(CASES[name], d)
    assert got == exp
