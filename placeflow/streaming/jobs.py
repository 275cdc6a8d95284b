"""Structured Streaming versions of the loader's jobs.

Every stream hands its micro-batches to ``foreachBatch``, which merges them into tables of
its own (see ``streaming/log.py``): a batch that runs again after a restart replaces its own
output, and the checkpoint folder records which batches are done, so a restart neither loses
nor repeats input. Spark keeps no state between batches; what a batch must know of earlier
ones it looks up in these tables, by key or by day.

Order-dependent rules (latest reading, latest detail, first and last listing) are kept as
max/min over structs of the ordering columns, so the result does not depend on the arrival
order of the rows. No row is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placeflow.operators import bikes, records, weather
from placeflow.operators.ordering import add_positions, first_of, last_of
from placeflow.operators.updates import update_by_name
from placeflow.plans.inputs import CityInputs
from placeflow.schemas import CITIES, CITY_COLUMNS
from placeflow.streaming.log import BatchLog, path_exists


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over a landing folder of Parquet files, or over one landed
    Parquet file (its folder, filtered to that file name)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _start(frame: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    """Start a stream that hands each micro-batch and its number to ``write``."""
    writer = frame.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# -- weather ----------------------------------------------------------------------
def _by_day(rows: DataFrame) -> DataFrame:
    """Rows sorted by day, so that a reader that wants some days can skip the rest."""
    return rows.repartitionByRange("day", "lat", "lon").sortWithinPartitions("day")


def reading_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Every distinct usable reading so far."""
    schema = "day date, lat double, lon double, fetched_at timestamp, _digest string, temp_f double"
    return BatchLog(spark, f"{out_dir}/readings", schema, _by_day)


def _within(days: list[date]) -> Column:
    """Whether ``day`` is one of these, as ranges that a Parquet scan can skip by."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and day - ranges[-1][1] == timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return reduce(or_, [F.col("day").between(*r) for r in ranges], F.lit(False))


def log_new_readings(log: BatchLog, payloads: DataFrame, batch_id: int) -> DataFrame:
    """The readings of a micro-batch that no earlier batch had, written to the log.

    An exact repeat has the same time, so only days that the batch has readings of are
    looked up. What that costs depends on the batch, not on how long the stream has run.
    """
    parsed = weather.parsed_weather(payloads).where("reason is null").drop("reason")
    new = parsed.withColumn("day", F.to_date("fetched_at")).persist()
    try:
        days = [r.day for r in new.select("day").distinct().collect()]
        folders = log.folders(before=batch_id)
        if folders and days:
            known = log.rows(folders).where(_within(days)).select(*weather.ROW_KEY)
            return log.write(batch_id, _by_day(new.join(known, weather.ROW_KEY, "left_anti")).select(log.columns))
        return log.write(batch_id, _by_day(new).select(log.columns))
    finally:
        new.unpersist()


def latest_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """The newest reading of each coordinate, and how many there were."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("lat", "lon").agg(
            F.max(F.struct("fetched_at", "temp_f")).alias("l"), F.sum("n_readings").alias("n_readings")
        )
        return newest.select("lat", "lon", "l.fetched_at", "l.temp_f", "n_readings")

    schema = "lat double, lon double, fetched_at timestamp, temp_f double, n_readings bigint"
    return BatchLog(spark, f"{out_dir}/latest", schema, merge)


def _log_latest(out_dir: str, payloads: DataFrame, batch_id: int) -> DataFrame:
    """Log a micro-batch's readings; returns the newest of each coordinate in it."""
    spark = payloads.sparkSession
    new = log_new_readings(reading_log(spark, out_dir), payloads, batch_id)
    return latest_log(spark, out_dir).write(batch_id, weather.latest_weather_reading(new))


def start_weather_latest(payloads: DataFrame, out_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    """Keep the newest reading per requested coordinate as responses land."""
    return _start(payloads, checkpoint, lambda batch, k: _log_latest(out_dir, batch, k), available_now)


def read_weather_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_log(spark, out_dir).read()


def _newest_by_id(column: str, kind: str) -> tuple[str, Callable[[DataFrame], DataFrame]]:
    """Schema and merge of a log of one measure by city id; the last batch counts."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("id").agg(F.max(F.struct("batch", column)).alias("n"))
        return newest.select("id", "n.batch", f"n.{column}")

    return f"id bigint, batch bigint, {column} {kind}", merge


def _city_base(cities: DataFrame, out_dir: str) -> DataFrame:
    """The city table as it was when the stream first started."""
    spark, path = cities.sparkSession, f"{out_dir}/cities_base"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        cities.select(*CITY_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(CITIES).parquet(path)


def _merged_cities(base: DataFrame, log: DataFrame, column: str) -> DataFrame:
    """The base rows, each with the last value that was logged for it, if any."""
    newest = log.select("id", F.struct(column).alias("_new"))
    value = F.when(F.col("_new").isNotNull(), F.col(f"_new.{column}")).otherwise(F.col(column))
    return base.join(newest, "id", "left").withColumn(column, value).select(*CITY_COLUMNS)


def start_weather_city_upsert(
    payloads: DataFrame, pages: DataFrame, cities: DataFrame, out_dir: str, checkpoint: str, available_now=True
) -> StreamingQuery:
    """Merge updated temperatures into the city table after each micro-batch.

    A micro-batch changes the newest reading of some coordinates. Only cities named like a
    record listed at one of these can change, so only their rows are updated and logged;
    ``read_weather_city_table`` gives the whole table. The last value of every name equals
    what the batch weather job gives over all readings.
    """
    base = _city_base(cities, out_dir)
    records_df = CityInputs(pages).latest_records

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = _log_latest(out_dir, batch, batch_id).select("lat", "lon")
        names = records_df.join(changed, ["lat", "lon"], "left_semi").select("city").distinct()
        named = records_df.join(names, "city", "left_semi")
        latest = latest_log(session, out_dir).read(before=batch_id + 1)
        labels = weather.weather_by_label(named, latest)
        updated = update_by_name(base.join(names, "city", "left_semi"), weather.weather_measures(labels), "temp_f")
        rows = updated.select("id", F.lit(batch_id).cast("bigint").alias("batch"), "temp_f")
        BatchLog(session, f"{out_dir}/temperatures", *_newest_by_id("temp_f", "double")).write(batch_id, rows)

    return _start(payloads, checkpoint, merge, available_now)


def read_weather_city_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The city table as merged so far."""
    base = spark.read.schema(CITIES).parquet(f"{out_dir}/cities_base")
    log = BatchLog(spark, f"{out_dir}/temperatures", *_newest_by_id("temp_f", "double")).read()
    return _merged_cities(base, log, "temp_f")


def hourly_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Sum and count of readings per state and clock hour."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("sum_temp_f", "n_readings")]
        return rows.groupBy("state", "window_start").agg(*sums)

    schema = "state string, window_start timestamp, sum_temp_f double, n_readings bigint"
    return BatchLog(spark, f"{out_dir}/hours", schema, merge)


def start_hourly_state_temperature(
    payloads: DataFrame, pages: DataFrame, out_dir: str, checkpoint: str, available_now=True
) -> StreamingQuery:
    """Sum and count of readings per (state, UTC clock hour); a reading belongs
    to every state listed at exactly its coordinates. Late rows are kept."""
    states_at = CityInputs(pages).records.select("lat", "lon", "state").distinct().checkpoint(eager=True)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = log_new_readings(reading_log(batch.sparkSession, out_dir), batch, batch_id)
        hours = new.join(states_at, ["lat", "lon"]).groupBy("state", F.date_trunc("hour", "fetched_at").alias("window_start"))
        sums = hours.agg(F.sum("temp_f").alias("sum_temp_f"), F.count("*").alias("n_readings"))
        hourly_log(batch.sparkSession, out_dir).write(batch_id, sums)

    return _start(payloads, checkpoint, add, available_now)


def read_hourly_state_temperature(spark: SparkSession, out_dir: str) -> DataFrame:
    mean = (F.col("sum_temp_f") / F.col("n_readings")).alias("avg_temp_f")
    return hourly_log(spark, out_dir).read().select("state", "window_start", mean, "n_readings")


# -- bike details ------------------------------------------------------------------
def capacity_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Capacity and time of each network's latest detail, with a digest of its body."""

    def merge(rows: DataFrame) -> DataFrame:
        # A later batch has compared its details with those of all before it.
        latest = rows.groupBy("network_id").agg(
            F.max(F.struct("fetched_at", "batch", "digest", "capacity", "valid")).alias("l")
        )
        return latest.select("network_id", "l.*")

    schema = "network_id string, fetched_at timestamp, batch bigint, digest string, capacity bigint, valid boolean"
    return BatchLog(spark, f"{out_dir}/capacities", schema, merge)


def _log_capacities(out_dir: str, landed: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """Log the latest detail of each network in a micro-batch, unless an earlier batch had
    a later one. Returns the rows that are new or changed.

    Bodies are not kept. Only where a network has different ones of the same time, which is
    rare, are they looked up where they landed, as the greatest counts.
    """
    log = capacity_log(batch.sparkSession, out_dir)
    columns = ["network_id", "fetched_at", "digest", "capacity", "valid"]
    known = log.read(before=batch_id).select(*columns, F.lit(True).alias("known"))
    found = bikes.detail_capacity(batch, F.sha2("body", 256).alias("digest"))
    both = found.select(*columns, F.lit(False).alias("known")).union(known)
    latest = both.groupBy("network_id").agg(F.max("fetched_at").alias("fetched_at"))
    rows = both.join(latest, ["network_id", "fetched_at"], "left_semi").distinct().checkpoint(eager=True)
    key = ["network_id", "fetched_at"]
    versions = rows.groupBy(*key).agg(
        F.min("digest").alias("a"), F.max("digest").alias("b"), F.max("known").alias("known"),
        F.max(F.struct("digest", "capacity", "valid")).alias("only"),
    )
    number = F.lit(batch_id).cast("bigint").alias("batch")
    new = versions.where("a = b and not known").select(*key, number, "only.*")
    tied = versions.where("a != b").select(*key)
    if not tied.isEmpty():
        greatest = landed.join(tied, key, "left_semi").groupBy(*key).agg(F.max("body").alias("body"))
        settled = bikes.detail_capacity(greatest, F.sha2("body", 256).alias("digest"))
        new = new.union(settled.select(*key, number, "digest", "capacity", "valid"))
    return log.write(batch_id, new)


def start_detail_capacity(
    details: DataFrame, landed: DataFrame, out_dir: str, checkpoint: str, available_now=True
) -> StreamingQuery:
    """Keep each network's capacity from its latest detail as details land.

    ``landed`` reads the same details as a table.
    """
    return _start(details, checkpoint, lambda b, k: _log_capacities(out_dir, landed, b, k), available_now)


def read_detail_capacity(spark: SparkSession, out_dir: str) -> DataFrame:
    return capacity_log(spark, out_dir).read().select("network_id", "fetched_at", "capacity", "valid")


def start_detail_city_upsert(
    details: DataFrame,
    landed: DataFrame,
    catalog: DataFrame,
    snapshots: DataFrame,
    cities: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now=True,
) -> StreamingQuery:
    """Merge updated capacities into the city table after each micro-batch.

    Source choice, measures and name matching are those of the batch job. Only rows whose
    capacity differs from the table so far are logged; ``read_bike_city_table`` gives the
    whole table.
    """
    base = _city_base(cities, out_dir)
    catalog = catalog.checkpoint(eager=True)
    snapshots = snapshots.checkpoint(eager=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _log_capacities(out_dir, landed, batch, batch_id)
        capacities = capacity_log(session, out_dir).read(before=batch_id + 1)
        inputs = CityInputs(None, catalog=catalog, snapshots=snapshots, detail_capacity=capacities.checkpoint())
        log = BatchLog(session, f"{out_dir}/bikes", *_newest_by_id("bikes", "bigint"))
        before = _merged_cities(base, log.read(before=batch_id), "bikes").select("id", F.col("bikes").alias("old"))
        updated = update_by_name(base, inputs.bike_measures(), "bikes").join(before, "id")
        changed = updated.where(~F.col("bikes").eqNullSafe(F.col("old")))
        log.write(batch_id, changed.select("id", F.lit(batch_id).cast("bigint").alias("batch"), "bikes"))

    return _start(details, checkpoint, merge, available_now)


def read_bike_city_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The city table as merged so far."""
    base = spark.read.schema(CITIES).parquet(f"{out_dir}/cities_base")
    log = BatchLog(spark, f"{out_dir}/bikes", *_newest_by_id("bikes", "bigint")).read()
    return _merged_cities(base, log, "bikes")


# -- list pages --------------------------------------------------------------------
RECORD_PARTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("first", T.StructType([T.StructField("page_id", T.LongType()), T.StructField("row_pos", T.IntegerType())])),
        T.StructField(
            "last",
            T.StructType(
                [
                    T.StructField("page_id", T.LongType()),
                    T.StructField("row_pos", T.IntegerType()),
                    T.StructField("pop", T.LongType()),
                    T.StructField("lat", T.DoubleType()),
                    T.StructField("lon", T.DoubleType()),
                ]
            ),
        ),
    ]
)


def start_page_records(pages: DataFrame, out_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    """Parse each micro-batch of landed pages once: rejected rows go to
    ``<out_dir>/quarantine/batch=<id>``, and the batch's first and last listing
    of each (city, state) to ``<out_dir>/log/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = CityInputs(batch).classified.persist()
        try:
            records.rejects_from(classified).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch={batch_id}"
            )
            recs = records.records_from(classified)
            parts = recs.groupBy("city", "state").agg(
                first_of("page_id", "row_pos").alias("first"),
                last_of("page_id", "row_pos", "pop", "lat", "lon").alias("last"),
            )
            parts.write.mode("overwrite").parquet(f"{out_dir}/log/batch={batch_id}")
        finally:
            classified.unpersist()

    return _start(pages, checkpoint, write, available_now)


def read_page_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated record table from all logged batches, with rank."""
    log = spark.read.schema(RECORD_PARTS).parquet(f"{out_dir}/log")
    merged = log.groupBy("city", "state").agg(F.min("first").alias("f"), F.max("last").alias("l"))
    table = merged.select(
        F.col("f.page_id").alias("page_id"),
        F.col("f.row_pos").alias("row_pos"),
        "city",
        "state",
        F.col("l.pop").alias("pop"),
        F.col("l.lat").alias("lat"),
        F.col("l.lon").alias("lon"),
    )
    ranked = add_positions(table, ["page_id", "row_pos"], "rank")
    return ranked.select("rank", "page_id", "row_pos", "city", "state", "pop", "lat", "lon")
