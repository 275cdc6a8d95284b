"""SQL statements of the stored-table rollups, in DuckDB dialect, over views
named after the tables (city_bike, states).

Each statement says in plain SQL what the DataFrame version in ``rollups``
computes; tests run both and compare the rows.
"""

JOIN_STATES_SQL = """
select c.id, c.city, c.state_id, s.state, c.lon, c.lat, c.bikes, c.pop, c.temp_f
from city_bike c join states s on c.state_id = s.id
"""

MEASURED_CITIES_SQL = """
select id, city, state_id, lon, lat, bikes, pop, temp_f from city_bike where bikes is not null
"""

STATE_AVG_BIKES_SQL = f"""
select state, avg(cast(bikes as double)) as avg_bikes from ({JOIN_STATES_SQL}) group by state
"""

ZERO_FILLED_BIKES_SQL = f"""
select state, coalesce(avg(cast(bikes as double)), 0.0) as avg_bikes from ({JOIN_STATES_SQL}) group by state
"""

STATE_SERVED_POP_SQL = f"""
select state, cast(sum(pop) as bigint) as total_pop
from ({JOIN_STATES_SQL}) where bikes is not null group by state
"""

STATE_POP_BIKES_SQL = f"""
select state, cast(sum(pop) as bigint) as total_pop, avg(cast(bikes as double)) as avg_bikes
from ({JOIN_STATES_SQL}) group by state
"""

STATE_WEATHER_BIKES_SQL = f"""
select state, avg(temp_f) as avg_weather, avg(cast(bikes as double)) as avg_bikes
from ({JOIN_STATES_SQL}) group by state
"""

STATE_SUMMARY_SQL = f"""
select state, avg(temp_f) as avg_weather, avg(cast(bikes as double)) as avg_bikes,
       cast(sum(pop) as bigint) as total_pop
from ({JOIN_STATES_SQL}) group by state
"""

STATE_COVERAGE_SQL = f"""
select state,
       count(*) as n_cities,
       count(bikes) as n_bikes,
       count(temp_f) as n_temp,
       count(*) filter (where bikes is not null and temp_f is not null) as n_both
from ({JOIN_STATES_SQL}) group by state
"""

LOADED_COUNT_SQL = """
select count(*) as n from city_bike
"""

ORPHAN_CITY_ROWS_SQL = """
select id, city, state_id, pop from city_bike c
where not exists (select 1 from states s where s.id = c.state_id)
"""

DUPLICATE_LOADED_CITIES_SQL = """
select city, state_id, lat, lon, count(*) as n, list_sort(list(id)) as ids, min(id) as first_id,
       cast(sum(pop) as bigint) as total_pop
from city_bike group by city, state_id, lat, lon having count(*) >= 2
"""

# Whitespace that a Unicode-aware strip removes, as a DuckDB trim set.
_SPACES = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)"
    " || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)"
    " || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)"
    " || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"
)

STATE_CODE_VARIANTS_SQL = f"""
with norm as (select id, state, upper(trim(state, {_SPACES})) as normalized from states)
select n.id, n.state, n.normalized,
       (select min(s.id) from states s where s.state = n.normalized) as canonical_id,
       (select count(*) from city_bike c where c.state_id = n.id) as n_city_rows
from norm n where n.state <> n.normalized
"""
