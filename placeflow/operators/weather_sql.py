"""SQL statements of the weather payload queries, in DuckDB dialect, over a
view named weather_payloads.

The DataFrame versions in ``weather`` parse each body once into a VARIANT;
these statements use DuckDB's JSON functions on the same rules, so tests can
compare the two.
"""

# One row per distinct landed row, with the first rule it breaks (null when it
# gives a usable reading) and its temperature.
_CLASSIFIED = """
select lat, lon, fetched_at,
       case
         when not coalesce(json_valid(body), false) then 'unparsed'
         when coalesce(json_type(body, '$.main'), '') <> 'OBJECT'
              or json_type(body, '$.main.temp') is null then 'no_temp'
         when json_type(body, '$.main.temp') = 'NULL' then 'null_temp'
         when json_type(body, '$.main.temp') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') then 'bad_temp'
       end as reason,
       case when json_valid(body) and json_type(body, '$.main.temp') in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            then cast(json_extract_string(body, '$.main.temp') as double) end as temp_f
from (select distinct lat, lon, fetched_at, body from weather_payloads)
"""

WEATHER_READINGS_SQL = f"""
select lat, lon, fetched_at, temp_f from ({_CLASSIFIED}) where reason is null
"""

INVALID_WEATHER_PAYLOADS_SQL = f"""
select lat, lon, fetched_at, reason from ({_CLASSIFIED}) where reason is not null
"""

LATEST_WEATHER_READING_SQL = f"""
select lat, lon, fetched_at, temp_f, n_readings from (
  select lat, lon, fetched_at, temp_f,
         count(*) over (partition by lat, lon) as n_readings,
         row_number() over (partition by lat, lon order by fetched_at desc, temp_f desc) as rn
  from ({WEATHER_READINGS_SQL})
) where rn = 1
"""
