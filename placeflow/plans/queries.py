"""Every query of the loader as a function of (spark, data_dir).

``data_dir`` holds the landed tables (city_pages, weather_payloads,
catalog_payloads, detail_payloads, bike_snapshot) and the stored tables
(states, city_bike), one Parquet dataset each. Queries that write (jobs) put
their outputs in a new folder under the session's checkpoint folder and leave
the data folder untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow import schemas
from placeflow.operators import bikes, drift, history, places, records, refetch, rollups, weather
from placeflow.operators import loading as load_ops
from placeflow.plans import delta, jobs
from placeflow.plans.inputs import CityInputs
from placeflow.schemas import CITY_COLUMNS
from placeflow.session import new_work_dir
from placeflow.sinks.files import json_object_body, report_lines, write_json_object, write_report
from placeflow.sinks.store import TableStore
from placeflow.sources.landed import Landed
from placeflow.streaming import jobs as streams


def _inputs(spark: SparkSession, data_dir: str) -> CityInputs:
    return CityInputs.from_landed(Landed(spark, data_dir))


def _store(
    spark: SparkSession, data_dir: str, job: str, store_dir: str | None = None
) -> TableStore:
    """The store of a job: a lasting one at ``store_dir``, else a new one."""
    landed = Landed(spark, data_dir)
    seeds = {name: landed.path(name) for name in (jobs.STATES, jobs.CITIES, jobs.BIKE_SNAPSHOT)}
    return TableStore(spark, store_dir or new_work_dir(spark, job), seeds)


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return rollups.join_states(landed.city_bike(), landed.states())


# -- stored-table rollups -------------------------------------------------------
def join_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir)


def measured_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.measured_cities(Landed(spark, data_dir).city_bike()).select(*CITY_COLUMNS)


def state_avg_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_avg_bikes(_joined(spark, data_dir))


def zero_filled_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.zero_filled_bikes(rollups.state_avg_bikes(_joined(spark, data_dir)))


def state_served_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_served_pop(_joined(spark, data_dir))


def state_pop_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_pop_bikes(_joined(spark, data_dir))


def state_weather_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_weather_bikes(_joined(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_summary(_joined(spark, data_dir))


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_coverage(_joined(spark, data_dir))


def loaded_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.loaded_count(Landed(spark, data_dir).city_bike())


def orphan_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return rollups.orphan_city_rows(landed.city_bike(), landed.states())


def duplicate_loaded_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.duplicate_loaded_cities(Landed(spark, data_dir).city_bike())


def state_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return rollups.state_code_variants(landed.states(), landed.city_bike())


def state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the report text file and returns its (line_no, line) rows."""
    landed = Landed(spark, data_dir)
    lines = report_lines(jobs.summary_of(landed.city_bike(), landed.states())).checkpoint(eager=True)
    write_report(lines, f"{new_work_dir(spark, 'state_report')}/report")
    return lines


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.report_changes(state_summary(spark, data_dir), Landed(spark, data_dir).saved_reports())


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved reports as one table; writes it, and the refused reports beside it."""
    return jobs.report_history(Landed(spark, data_dir).saved_reports(), new_work_dir(spark, "report_history"))


# -- list pages -----------------------------------------------------------------
def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).rows


def city_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).records


def rejected_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.rejects_from(_inputs(spark, data_dir).classified)


def city_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.city_scrape(_inputs(spark, data_dir), new_work_dir(spark, "city_scrape"))


def duplicate_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.duplicate_city_keys(_inputs(spark, data_dir).records)


def namesake_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.namesake_cities(_inputs(spark, data_dir).latest_records)


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).seen_states


def approx_distinct_names_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.approx_distinct_names_by_state(_inputs(spark, data_dir).records)


def lost_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses whose newest fetch gives no city."""
    inputs = _inputs(spark, data_dir)
    return refetch.lost_pages(inputs.pages, inputs.records)


# -- loading --------------------------------------------------------------------
def states_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "states_extend")
    return jobs.run_states_extend(_inputs(spark, data_dir), store)


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    batch = load_ops.next_batch(inputs.ranked, Landed(spark, data_dir).city_bike())
    return batch.select("rank", "city", "state", "pop", "lat", "lon")


def resolve_state_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = load_ops.resolve_state_ids(_inputs(spark, data_dir).ranked, Landed(spark, data_dir).states())
    return resolved.select("rank", "city", "state", "state_id", "pop", "lat", "lon")


def batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extends and writes states, appends the next batch; returns the new rows."""
    inputs = _inputs(spark, data_dir)
    store = _store(spark, data_dir, "batch_load")
    jobs.run_states_extend(inputs, store)
    return jobs.run_batch_load(inputs, store)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.full_refresh(_inputs(spark, data_dir), _store(spark, data_dir, "full_refresh"))


def incremental_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """One scheduled run. With ``store_dir``, it continues where the last one there ended."""
    store = _store(spark, data_dir, "incremental_run", store_dir)
    return jobs.incremental_run(_inputs(spark, data_dir), store)


def scheduled_runs(
    spark: SparkSession, data_dir: str, runs: int = 3, size: int = 25, store_dir: str | None = None
) -> DataFrame:
    """The first runs of a new installation, which has no stored cities or states.
    Calling again with the same ``store_dir`` loads the cities that follow."""
    root = store_dir or new_work_dir(spark, "scheduled_runs")
    saved = {jobs.BIKE_SNAPSHOT: Landed(spark, data_dir).path(jobs.BIKE_SNAPSHOT)}
    return jobs.scheduled_runs(_inputs(spark, data_dir), TableStore(spark, root, saved), runs, size)


def load_until_complete(
    spark: SparkSession, data_dir: str, size: int = 25, store_dir: str | None = None
) -> DataFrame:
    """Scheduled runs of ``size`` cities until none is left; the size changes no result."""
    store = _store(spark, data_dir, "load_until_complete", store_dir)
    return jobs.load_until_complete(_inputs(spark, data_dir), store, size)


def delta_run(
    spark: SparkSession, data_dir: str, since: str = "2026-09-01 00:00:00", store_dir: str | None = None
) -> DataFrame:
    """What changed for each city with the newly landed list and the payloads fetched from
    ``since`` (UTC) on; only these are parsed in the second of the two runs."""
    landed = Landed(spark, data_dir)
    store = TableStore(spark, store_dir or new_work_dir(spark, "delta_run"))
    new = F.col("fetched_at") >= F.to_timestamp(F.lit(since + "+00:00"))

    def payloads(which) -> dict[str, DataFrame]:
        return {
            "weather_payloads": landed.weather_payloads().where(which),
            "catalog": landed.catalog_payloads().where(which),
            "details": landed.detail_payloads().where(which),
        }

    if not store.versions(delta.LISTED):
        delta.delta_run(store, pages=landed.city_pages(), **payloads(~new))
    return delta.delta_run(store, pages=landed.relisted_pages(), **payloads(new))


def cursor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    ranked = CityInputs(landed.relisted_pages()).ranked
    return drift.cursor_drift(ranked, landed.city_bike(), landed.states())


def city_table_repair(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored city table with every city of the moved list exactly once. Called again
    with the same ``store_dir``, it changes nothing."""
    pages = CityInputs(Landed(spark, data_dir).relisted_pages())
    return jobs.city_table_repair(pages, _store(spark, data_dir, "city_table_repair", store_dir))


# -- weather --------------------------------------------------------------------
def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).readings


def latest_weather_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).latest_readings


def invalid_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.invalid_weather_payloads(Landed(spark, data_dir).weather_payloads())


def weather_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return weather.weather_by_label(inputs.ranked, inputs.latest_readings).select(
        "label", "rank", "city", "state", "temp_f"
    )


def unrequested_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return weather.unrequested_weather_readings(inputs.latest_readings, inputs.records)


def weather_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the label-to-temperature object; returns its (pos, label, temp_f)."""
    entries = jobs.weather_snapshot_entries(_inputs(spark, data_dir))
    write_json_object(entries, f"{new_work_dir(spark, 'weather_snapshot')}/weather_snapshot", "label", "temp_f", "pos")
    return entries


def weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "weather_enrichment")
    return jobs.run_weather_enrichment(_inputs(spark, data_dir), store)


def update_weather_name_state(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return jobs.weather_enrichment_name_state(landed.city_bike(), landed.states(), _inputs(spark, data_dir))


def stale_weather_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested coordinates with no reading, or none within a day of the newest."""
    inputs = _inputs(spark, data_dir)
    return weather.stale_weather_coordinates(inputs.latest_records, inputs.latest_readings)


def approx_median_temp_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.approx_median_temp_by_state(_inputs(spark, data_dir).weather_labels)


# -- bikes ----------------------------------------------------------------------
def network_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).networks


def us_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).us_networks


def station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.station_rows(_inputs(spark, data_dir).latest_details)


def network_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).network_capacity


def label_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).label_capacity


def network_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.network_label_collisions(_inputs(spark, data_dir).network_capacity)


def read_bike_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshot_rows


def snapshot_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshot_capacity


def bike_source_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).source_choice


def invalid_bike_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return bikes.invalid_bike_payloads(landed.catalog_payloads(), landed.detail_payloads())


def bike_capacity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return drift.bike_capacity_drift(inputs.label_capacity, inputs.snapshots)


def bike_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the live capacities as a new saved object; returns its entries."""
    inputs = _inputs(spark, data_dir)
    store = _store(spark, data_dir, "bike_snapshot_write")
    entries = jobs.bike_snapshot_entries(inputs).checkpoint(eager=True)
    next_id = store.read(jobs.BIKE_SNAPSHOT, schemas.BIKE_SNAPSHOT).agg(
        F.coalesce(F.max("snapshot_id"), F.lit(0)) + 1
    ).first()[0]
    row = json_object_body(entries, "label", "capacity", "pos").select(
        F.lit(next_id).cast("bigint").alias("snapshot_id"), F.current_timestamp().alias("written_at"), "body"
    )
    store.append(jobs.BIKE_SNAPSHOT, row, schemas.BIKE_SNAPSHOT)
    return entries


def bike_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "bike_enrichment")
    return jobs.run_bike_enrichment(_inputs(spark, data_dir), store)


def update_bikes_name_state(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return jobs.bike_enrichment_name_state(landed.city_bike(), landed.states(), _inputs(spark, data_dir))


def unmatched_bike_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = _inputs(spark, data_dir).bike_measures()
    if measures is None:
        return spark.createDataFrame([], "label string, name string, capacity bigint")
    names = Landed(spark, data_dir).city_bike().select(F.col("city").alias("name"))
    return measures.join(names, "name", "left_anti").select("label", "name", F.col("value").alias("capacity"))


# -- bikes where and when -----------------------------------------------------------
def nearest_listed_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each US network with the listed city nearest to it, whatever its label says."""
    inputs = _inputs(spark, data_dir)
    return places.nearest_listed_city(inputs.located_networks, inputs.ranked, inputs.detail_capacity)


def bike_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed city with the docks within 10 km of it."""
    inputs = _inputs(spark, data_dir)
    us = inputs.us_networks.select("network_id").distinct()
    stations = bikes.station_positions(inputs.latest_details.join(us, "network_id", "left_semi"))
    return places.bike_reach(inputs.latest_records, stations)


def bike_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free bikes and docks of each network at every fetch, beside the weather then."""
    return _inputs(spark, data_dir).bike_weather_history


def weather_bike_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the share of free bikes changes with the temperature, per state."""
    inputs = _inputs(spark, data_dir)
    return history.weather_bike_effect(inputs.bike_weather_history, inputs.latest_records)


def daily_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state report's means as they stood at the end of every day."""
    inputs = _inputs(spark, data_dir)
    details = bikes.detail_history(inputs.details).checkpoint(eager=True)
    readings = inputs.readings.checkpoint(eager=True)
    return history.daily_state_history(inputs.latest_records, readings, inputs.us_networks, details)


def stale_network_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """US networks with no valid detail within a day of the newest one."""
    inputs = _inputs(spark, data_dir)
    return refetch.stale_network_details(inputs.located_networks, inputs.details)


# -- end-to-end summaries -------------------------------------------------------
def enriched_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    inputs = _inputs(spark, data_dir)
    cities = jobs.bike_enrichment(jobs.weather_enrichment(landed.city_bike(), inputs), inputs)
    return jobs.summary_of(cities, landed.states())


def state_summary_name_state(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    inputs = _inputs(spark, data_dir)
    states = landed.states()
    cities = jobs.weather_enrichment_name_state(landed.city_bike(), states, inputs)
    cities = jobs.bike_enrichment_name_state(cities, states, inputs)
    return jobs.summary_of(cities, states)


def full_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    store = _store(spark, data_dir, "full_state_summary")
    states = jobs.run_states_extend(inputs, store)
    return jobs.full_load_summary(inputs.ranked, states, inputs.weather_measures(), inputs.bike_measures())


# -- streams ----------------------------------------------------------------------
def _run_stream(spark: SparkSession, data_dir: str, job: str, start):
    """Run a stream over the landed table until all of it is processed."""
    out = new_work_dir(spark, job)
    query = start(Landed(spark, data_dir), out, f"{out}/_checkpoint")
    query.awaitTermination()
    return out


def _stream_of(landed: Landed, name: str) -> DataFrame:
    return streams.landing_stream(landed.spark, landed.path(name), schemas.TABLES[name])


def page_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, data_dir, "page_stream_records",
        lambda landed, o, c: streams.start_page_records(_stream_of(landed, "city_pages"), o, c),
    )
    return streams.read_page_records(spark, out)


def weather_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, data_dir, "weather_stream_latest",
        lambda landed, o, c: streams.start_weather_latest(_stream_of(landed, "weather_payloads"), o, c),
    )
    return streams.read_weather_latest(spark, out)


def weather_stream_city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, data_dir, "weather_stream_city_upsert",
        lambda landed, o, c: streams.start_weather_city_upsert(
            _stream_of(landed, "weather_payloads"), landed.city_pages(), landed.city_bike(), o, c
        ),
    )
    return streams.read_weather_city_table(spark, out)


def hourly_state_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, data_dir, "hourly_state_temperature",
        lambda landed, o, c: streams.start_hourly_state_temperature(
            _stream_of(landed, "weather_payloads"), landed.city_pages(), o, c
        ),
    )
    return streams.read_hourly_state_temperature(spark, out)


def detail_stream_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, data_dir, "detail_stream_capacity",
        lambda landed, o, c: streams.start_detail_capacity(
            _stream_of(landed, "detail_payloads"), landed.detail_payloads(), o, c
        ),
    )
    return streams.read_detail_capacity(spark, out)


def detail_stream_city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(
        spark, data_dir, "detail_stream_city_upsert",
        lambda landed, o, c: streams.start_detail_city_upsert(
            _stream_of(landed, "detail_payloads"),
            landed.detail_payloads(),
            landed.catalog_payloads(),
            landed.bike_snapshot(),
            landed.city_bike(),
            o,
            c,
        ),
    )
    return streams.read_bike_city_table(spark, out)
