"""SQL statements of the bike payload queries, in DuckDB dialect, over views
named catalog_payloads and detail_payloads.

The DataFrame versions in ``bikes`` parse bodies into VARIANTs and fold each
network's stations inside the row; these statements state the same rules with
DuckDB's JSON functions, so tests can compare the two.
"""

NETWORK_CATALOG_SQL = """
with nets as (
  select payload_id, json_extract(body, '$.networks') as arr
  from catalog_payloads
  where coalesce(json_valid(body), false) and json_type(body, '$.networks') = 'ARRAY'
),
items as (
  select payload_id, unnest(range(cast(json_array_length(arr) as bigint))) as pos, arr from nets
)
select payload_id,
       cast(pos as int) as pos,
       json_extract_string(arr, '$[' || pos || '].id') as network_id,
       json_extract_string(arr, '$[' || pos || '].location.city') as label,
       json_extract_string(arr, '$[' || pos || '].location.country') as country
from items
"""

US_NETWORKS_SQL = f"""
select payload_id, pos, network_id,
       case label
         when 'New York, NY' then 'New York City, NY'
         when 'Calloway, NY' then 'Calloway City, NY'
         else label
       end as label,
       country
from ({NETWORK_CATALOG_SQL}) where country = 'US'
"""

# The latest detail of each network: greatest fetched_at, then greatest body.
_LATEST_DETAILS = """
select network_id, fetched_at, body from (
  select network_id, fetched_at, body,
         row_number() over (partition by network_id order by fetched_at desc, body desc) as rn
  from detail_payloads
) where rn = 1
"""

_VALID_LATEST = f"""
select network_id, fetched_at, json_extract(body, '$.network.stations') as arr
from ({_LATEST_DETAILS})
where coalesce(json_valid(body), false) and json_type(body, '$.network.stations') = 'ARRAY'
"""

STATION_ROWS_SQL = f"""
with items as (
  select network_id, fetched_at, arr, unnest(range(cast(json_array_length(arr) as bigint))) as pos
  from ({_VALID_LATEST})
)
select network_id, fetched_at, cast(pos as int) as pos,
       json_extract_string(arr, '$[' || pos || '].id') as station_id,
       try_cast(json_extract_string(arr, '$[' || pos || '].free_bikes') as bigint) as free_bikes,
       try_cast(json_extract_string(arr, '$[' || pos || '].empty_slots') as bigint) as empty_slots
from items
"""

_DETAIL_CAPACITY = f"""
select v.network_id,
       coalesce((select sum(coalesce(s.free_bikes, 0) + coalesce(s.empty_slots, 0))
                 from ({STATION_ROWS_SQL}) s where s.network_id = v.network_id), 0) as capacity
from ({_VALID_LATEST}) v
"""

NETWORK_CAPACITY_SQL = f"""
select n.payload_id, n.pos, n.network_id, n.label, cast(d.capacity as bigint) as capacity,
       d.network_id is not null as valid
from ({US_NETWORKS_SQL}) n left join ({_DETAIL_CAPACITY}) d on n.network_id = d.network_id
"""

LABEL_CAPACITY_SQL = f"""
select label,
       cast(min(payload_id * 1000000 + pos) // 1000000 as bigint) as first_payload_id,
       cast(min(payload_id * 1000000 + pos) % 1000000 as int) as first_pos,
       arg_max(capacity, payload_id * 1000000 + pos) as capacity
from ({NETWORK_CAPACITY_SQL})
where valid and label is not null
group by label
"""

INVALID_BIKE_PAYLOADS_SQL = f"""
select case when not coalesce(json_valid(body), false) then 'catalog_unparsed' else 'catalog_no_networks' end as kind,
       payload_id, cast(null as varchar) as network_id, fetched_at, cast(null as boolean) as is_latest
from catalog_payloads
where not coalesce(json_valid(body), false) or coalesce(json_type(body, '$.networks'), '') <> 'ARRAY'
union all
select 'detail_invalid' as kind, cast(null as bigint) as payload_id, d.network_id, d.fetched_at,
       d.fetched_at = l.fetched_at and d.body = l.body as is_latest
from (select distinct network_id, fetched_at, body from detail_payloads) d
join ({_LATEST_DETAILS}) l on d.network_id = l.network_id
where not coalesce(json_valid(d.body), false) or coalesce(json_type(d.body, '$.network.stations'), '') <> 'ARRAY'
"""

# Where this run's capacities come from: 'snapshot' when a catalog body is not
# JSON, 'none' when one has no networks array, 'snapshot' when a listed US
# network has no valid latest detail, else 'live'; 'snapshot' is 'none' when no
# saved object exists.
BIKE_SOURCE_CHOICE_SQL = f"""
with cat as (
  select count(*) as n_catalog,
         coalesce(bool_or(not coalesce(json_valid(body), false)), false) as unparsed,
         coalesce(bool_or(coalesce(json_valid(body), false)
                          and coalesce(json_type(body, '$.networks'), '') <> 'ARRAY'), false) as no_networks
  from catalog_payloads
),
nets as (
  select count(*) as n_us_networks, coalesce(sum(case when valid then 0 else 1 end), 0) as n_invalid
  from ({NETWORK_CAPACITY_SQL})
),
snap as (
  select coalesce(bool_or(coalesce(json_valid(body), false) and json_type(body) = 'OBJECT'), false) as has_snapshot
  from bike_snapshot
)
select case
         when unparsed then case when has_snapshot then 'snapshot' else 'none' end
         when no_networks then 'none'
         when n_invalid > 0 then case when has_snapshot then 'snapshot' else 'none' end
         else 'live'
       end as source,
       cast(n_catalog as bigint) as n_catalog,
       cast(n_us_networks as bigint) as n_us_networks,
       cast(n_invalid as bigint) as n_invalid
from cat, nets, snap
"""
