"""The loader's jobs: scrape, load, enrich and report, each committing its
output to a ``TableStore`` before the next starts.

The pure DataFrame steps (``weather_enrichment``, ``bike_enrichment`` and their
name-and-state variants) take and return city tables; the ``run_*`` functions
around them read the current stored versions, write new ones and the
snapshots, and never overwrite what they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow import schemas
from placeflow.operators import loading, rollups
from placeflow.operators.records import rejects_from
from placeflow.operators.repair import repaired_cities, unlisted_cities
from placeflow.operators.reports import checked_reports
from placeflow.operators.reports import report_history as rows_of_reports
from placeflow.operators.updates import update_by_city_state, update_by_name, update_by_name_state
from placeflow.plans.inputs import CityInputs
from placeflow.schemas import CITY_COLUMNS
from placeflow.sinks.files import json_object_body, report_lines, write_json_object, write_report
from placeflow.sinks.store import TableStore

STATES, CITIES, BIKE_SNAPSHOT = "states", "city_bike", "bike_snapshot"
WEATHER_SNAPSHOT = "weather_snapshot"


# -- pure steps ----------------------------------------------------------------
def weather_enrichment(cities: DataFrame, inputs: CityInputs) -> DataFrame:
    """Temperatures by city name: every row named like a listed city with a
    reading takes the reading of the last listed such city, whatever its state."""
    return update_by_name(cities, inputs.weather_measures(), "temp_f")


def weather_enrichment_name_state(cities: DataFrame, states: DataFrame, inputs: CityInputs) -> DataFrame:
    """Temperatures matched on exact city name and state code."""
    return update_by_city_state(cities, states, inputs.weather_measures(), "temp_f")


def bike_enrichment(cities: DataFrame, inputs: CityInputs) -> DataFrame:
    """Capacities by city name from the chosen source (live, snapshot or none)."""
    return update_by_name(cities, inputs.bike_measures(), "bikes")


def bike_enrichment_name_state(cities: DataFrame, states: DataFrame, inputs: CityInputs) -> DataFrame:
    """Capacities matched on city name and the label's state when it has one."""
    return update_by_name_state(cities, states, inputs.bike_measures(), "bikes")


def weather_snapshot_entries(inputs: CityInputs) -> DataFrame:
    """(pos, label, temp_f): every listed city with a reading, in listing order."""
    return inputs.weather_positions.select((F.col("_rank") - 1).alias("pos"), "label", "temp_f")


def bike_snapshot_entries(inputs: CityInputs) -> DataFrame:
    """(pos, label, capacity): the live capacity per label in catalog order."""
    return inputs.label_positions.select((F.col("_rank") - 1).alias("pos"), "label", "capacity")


def summary_of(cities: DataFrame, states: DataFrame) -> DataFrame:
    return rollups.state_summary(rollups.join_states(cities, states))


def full_load_summary(
    ranked: DataFrame, states: DataFrame, weather_m: DataFrame | None, bike_m: DataFrame | None
) -> DataFrame:
    """Per-state summary when every ranked record is loaded at once (id = rank)
    and both measures are then updated by city name."""
    cities = loading.reloaded_city_rows(ranked, states)
    cities = update_by_name(update_by_name(cities, weather_m, "temp_f"), bike_m, "bikes")
    return summary_of(cities, states)


# -- committed jobs ------------------------------------------------------------
def run_states_extend(inputs: CityInputs, store: TableStore) -> DataFrame:
    """Add unseen state codes; writes a new version only when a code is new."""
    states = store.read(STATES, schemas.STATES)
    extended = loading.extend_states(states, inputs.seen_states)
    new = extended.join(states.select("id"), "id", "left_anti")
    if not new.isEmpty():
        store.write(STATES, extended)
    return store.read(STATES, schemas.STATES)


def run_batch_load(
    inputs: CityInputs, store: TableStore, size: int | None = loading.BATCH_SIZE, part: str | None = None
) -> DataFrame:
    """Append the next ``size`` records (all remaining ones when size is None)
    to the city table, as a ``part`` of that name. Returns the appended rows."""
    states = store.read(STATES, schemas.STATES)
    cities = store.read(CITIES, schemas.CITIES)
    if size is None:
        rows = loading.remaining_city_rows(inputs.ranked, cities, states)
    else:
        rows = loading.new_city_rows(loading.next_batch(inputs.ranked, cities, size), states)
    # Materialise the new rows before appending: they are computed from the
    # table being appended to.
    rows = rows.select(*CITY_COLUMNS).checkpoint(eager=True)
    if not rows.isEmpty():
        store.append(CITIES, rows, schemas.CITIES, part)
    return rows


def run_weather_enrichment(inputs: CityInputs, store: TableStore) -> DataFrame:
    """Write the weather snapshot and the updated city table as a new version."""
    write_json_object(weather_snapshot_entries(inputs), f"{store.root}/{WEATHER_SNAPSHOT}", "label", "temp_f", "pos")
    cities = store.read(CITIES, schemas.CITIES)
    path = store.write(CITIES, weather_enrichment(cities, inputs))
    return store.spark.read.schema(schemas.CITIES).parquet(path)


def run_bike_enrichment(
    inputs: CityInputs, store: TableStore, part: str | None = None
) -> DataFrame:
    """Choose the source, save a new snapshot when live, and write the updated
    city table as a new version. A run that is resumed saves no second snapshot."""
    previous = store.read(BIKE_SNAPSHOT, schemas.BIKE_SNAPSHOT)
    next_id = previous.agg(F.coalesce(F.max("snapshot_id"), F.lit(0)) + 1).first()[0]
    due = part is None or not store.has_part(BIKE_SNAPSHOT, part)
    if inputs.bike_source == "live" and due:
        row = json_object_body(bike_snapshot_entries(inputs), "label", "capacity", "pos").select(
            F.lit(next_id).cast("bigint").alias("snapshot_id"),
            F.current_timestamp().alias("written_at"),
            "body",
        )
        store.append(BIKE_SNAPSHOT, row, schemas.BIKE_SNAPSHOT, part)
    cities = store.read(CITIES, schemas.CITIES)
    path = store.write(CITIES, bike_enrichment(cities, inputs))
    return store.spark.read.schema(schemas.CITIES).parquet(path)


def run_state_report(store: TableStore, name: str = "report") -> DataFrame:
    """Write the state report of the current tables; returns its lines."""
    lines = report_lines(summary_of(store.read(CITIES, schemas.CITIES), store.read(STATES, schemas.STATES)))
    lines = lines.checkpoint(eager=True)
    write_report(lines, f"{store.root}/{name}")
    return lines


RUN_STAGES = ("states", "batch", "weather", "bikes", "report")


def _open_run(store: TableStore) -> tuple[str, set[str]]:
    """The run to work on: the last one if it stopped before finishing, else a
    new one. Returns its folder and the stages it already committed."""
    runs = sorted(n for n in store.list_names(f"{store.root}/runs") if n.startswith("r"))
    if runs:
        last = f"{store.root}/runs/{runs[-1]}"
        done = {n[len("_stage_"):] for n in store.list_names(last) if n.startswith("_stage_")}
        if "report" not in done:
            return last, done
    number = int(runs[-1][1:]) + 1 if runs else 1
    return f"{store.root}/runs/r{number:06d}", set()


def incremental_run(
    landed_inputs: CityInputs, store: TableStore, size: int = loading.BATCH_SIZE
) -> DataFrame:
    """One scheduled run: extend states, load the next batch, refresh every
    stored city's temperature and capacity, write the report.

    Each stage commits on its own and is recorded in the run's folder; calling
    again after a stop finishes the stopped run from its first missing stage.
    Returns the city table after the run.
    """
    run_dir, done = _open_run(store)
    run = run_dir.rsplit("/", 1)[-1]
    inputs = landed_inputs.with_snapshots(store.read(BIKE_SNAPSHOT, schemas.BIKE_SNAPSHOT))

    def batch() -> None:
        # The batch is a part named after the run: either all of it is stored or nothing.
        if not store.has_part(CITIES, run):
            run_batch_load(inputs, store, size, run)

    steps = {
        "states": lambda: run_states_extend(inputs, store),
        "batch": batch,
        "weather": lambda: run_weather_enrichment(inputs, store),
        "bikes": lambda: run_bike_enrichment(inputs, store, run),
        "report": lambda: run_state_report(store, f"reports/{run}"),
    }
    for stage in RUN_STAGES:
        if stage in done:
            continue
        steps[stage]()
        store.touch(f"{run_dir}/_stage_{stage}")
    return store.read(CITIES, schemas.CITIES)


def scheduled_runs(
    inputs: CityInputs, store: TableStore, runs: int, size: int = loading.BATCH_SIZE
) -> DataFrame:
    """Several scheduled runs, each on the tables that the run before it left."""
    for _ in range(runs):
        incremental_run(inputs, store, size)
    return store.read(CITIES, schemas.CITIES)


def load_until_complete(
    landed_inputs: CityInputs, store: TableStore, size: int = loading.BATCH_SIZE, max_runs: int | None = None
) -> DataFrame:
    """Repeat ``incremental_run`` until a run loads no row, then write the report.

    The measures do not change between runs, so they are materialised once.
    An update by name sets each row from its own city name alone, so a row
    updated by one run keeps its values in every later run. The first run
    updates the whole table and commits it as a new version. The rows that the later
    runs add are then worked out and written together, and each run commits its own
    batch of them before the next one starts. Every committed state equals the table
    that re-applying both updates to all rows would give, and a run costs no Spark job.
    """
    inputs = landed_inputs.with_snapshots(store.read(BIKE_SNAPSHOT, schemas.BIKE_SNAPSHOT))
    weather_m = inputs.weather_measures().checkpoint(eager=True)
    bike_m = inputs.bike_measures()
    bike_m = bike_m.checkpoint(eager=True) if bike_m is not None else None

    def update(rows: DataFrame) -> DataFrame:
        return update_by_name(update_by_name(rows, weather_m, "temp_f"), bike_m, "bikes")

    # The records do not change within one call, so the states written by the first
    # run already hold every code.
    states = run_states_extend(inputs, store)
    run_batch_load(inputs, store, size)
    store.write(CITIES, update(store.read(CITIES, schemas.CITIES)))
    cities = store.read(CITIES, schemas.CITIES)
    max_id = cities.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows = update(loading.remaining_city_rows(inputs.ranked, cities, states))
    batches = rows.withColumn("batch", loading.batch_number(max_id, size))
    if max_runs is not None:
        batches = batches.where(F.col("batch") < max_runs)
    staged = store.stage(CITIES, batches)
    last = store.spark.read.parquet(staged).agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    # The run after the last batch would load no row.
    for batch in range(1, last + 1):
        store.commit_batch(staged, batch)
    run_state_report(store, "report")
    return store.read(CITIES, schemas.CITIES)


def full_refresh(inputs: CityInputs, store: TableStore) -> DataFrame:
    """Keep the state dimension (extended with new codes) and replace the city
    table with every listed record, ids = rank, both measures unknown."""
    states = run_states_extend(inputs, store)
    path = store.write(CITIES, loading.reloaded_city_rows(inputs.ranked, states))
    return store.spark.read.schema(schemas.CITIES).parquet(path)


def city_table_repair(inputs: CityInputs, store: TableStore) -> DataFrame:
    """Bring the stored city table in line with the list: every listed city once, with the
    ids and measures it had. Rows of no listed city go to the quarantine table."""
    cities = store.read(CITIES, schemas.CITIES)
    states = run_states_extend(inputs, store)
    store.write(f"{CITIES}_quarantine", unlisted_cities(inputs.ranked, states, cities))
    path = store.write(CITIES, repaired_cities(inputs.ranked, states, cities))
    return store.spark.read.schema(schemas.CITIES).parquet(path)


def report_history(reports: DataFrame, out_dir: str) -> DataFrame:
    """Write the history of all saved reports, and those refused with the reason."""
    checked = checked_reports(reports)
    refused = checked.where("reason is not null").drop("lines")
    refused.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    history = rows_of_reports(checked)
    history.write.mode("overwrite").parquet(f"{out_dir}/history")
    return reports.sparkSession.read.schema(history.schema).parquet(f"{out_dir}/history")


def city_scrape(inputs: CityInputs, out_dir: str) -> DataFrame:
    """Write the deduplicated, ranked record table and the quarantine of rows
    that do not parse; returns the record table as written."""
    spark = inputs.pages.sparkSession
    # Records and quarantine are two parts of the same rows: parse the pages once.
    inputs.classified = inputs.classified.checkpoint(eager=True)
    inputs.ranked.write.mode("overwrite").parquet(f"{out_dir}/records")
    rejects_from(inputs.classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")
