"""Temperature readings from landed weather responses.

Each body is parsed once into a VARIANT; the reading and the reason a body is
unusable both come from that one parse. Exact repeated rows are removed on a
SHA-256 digest of the body rather than the body itself, so the shuffle carries
32 bytes per row instead of the whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.payload import is_number, once, whole_json
from placeflow.functions.text import city_label

def _reading(v: Column) -> Column:
    """(reason, temp_f) of a parsed body."""
    temp = F.try_variant_get(v, "$.main.temp", "variant")
    reason = (
        F.when(v.isNull(), F.lit("unparsed"))
        .when(temp.isNull(), F.lit("no_temp"))
        .when(F.is_variant_null(temp), F.lit("null_temp"))
        .when(~is_number(temp), F.lit("bad_temp"))
    )
    return F.struct(
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(v, "$.main.temp", "double")).alias("temp_f"),
    )


def parse_weather_rows(payloads: DataFrame) -> DataFrame:
    """Every landed row as (lat, lon, fetched_at, _digest, reason, temp_f); reason
    is null for a usable reading. Works on batch and streaming inputs."""
    return payloads.select(
        "lat",
        "lon",
        "fetched_at",
        F.sha2(F.col("body"), 256).alias("_digest"),
        once(whole_json(F.col("body")), _reading).alias("_reading"),
    ).select("lat", "lon", "fetched_at", "_digest", "_reading.reason", "_reading.temp_f")


# A landed row is identified by its requested coordinates, time and body digest.
ROW_KEY = ["lat", "lon", "fetched_at", "_digest"]


def parsed_weather(payloads: DataFrame) -> DataFrame:
    """Distinct landed rows, parsed.

    The parsed columns are functions of the body, so every repeat of a row
    carries the same ones; they are carried as an aggregate value rather than
    as grouping keys. That keeps later filters on them above the aggregation,
    so the parse runs once per row in the tasks that read the payloads.
    """
    distinct = parse_weather_rows(payloads).groupBy(*ROW_KEY).agg(
        F.max(F.struct("reason", "temp_f")).alias("_p")
    )
    return distinct.select(*ROW_KEY, F.col("_p.reason").alias("reason"), F.col("_p.temp_f").alias("temp_f"))


def weather_readings(payloads: DataFrame) -> DataFrame:
    """One row per distinct landed row that holds a numeric main.temp."""
    return (
        parsed_weather(payloads)
        .where(F.col("reason").isNull())
        .select("lat", "lon", "fetched_at", "temp_f")
    )


def invalid_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct landed rows without a usable temperature, with the reason."""
    return (
        parsed_weather(payloads)
        .where(F.col("reason").isNotNull())
        .select("lat", "lon", "fetched_at", "reason")
    )


def latest_weather_reading(readings: DataFrame) -> DataFrame:
    """Newest reading per requested coordinate (ties: the higher temperature) and
    the number of distinct readings. max over a struct combines map-side, so a
    coordinate holding a large share of the rows costs no more than any other."""
    agg = readings.groupBy("lat", "lon").agg(
        F.max(F.struct("fetched_at", "temp_f")).alias("_latest"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return agg.select(
        "lat",
        "lon",
        F.col("_latest.fetched_at").alias("fetched_at"),
        F.col("_latest.temp_f").alias("temp_f"),
        F.col("n_readings").cast("bigint").alias("n_readings"),
    )


def weather_by_label(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Current temperature of every deduplicated record whose requested
    coordinates have a reading. ``records`` carries page_id and row_pos (and may
    carry rank); the output keeps them for ordering."""
    return records.join(latest.select("lat", "lon", "temp_f"), ["lat", "lon"], "inner").select(
        city_label(F.col("city"), F.col("state")).alias("label"),
        *[c for c in records.columns if c not in ("lat", "lon", "pop")],
        "temp_f",
    )


def weather_measures(labels: DataFrame) -> DataFrame:
    """Temperatures of ``weather_by_label`` rows as measures keyed by city name
    (and by city and state), ordered by listing position."""
    return labels.select(
        F.col("city").alias("name"),
        "state",
        "city",
        F.struct("page_id", "row_pos").alias("ord"),
        F.col("temp_f").alias("value"),
    )


def unrequested_weather_readings(latest: DataFrame, records: DataFrame) -> DataFrame:
    """Coordinates with readings that no listed record requests."""
    requested = records.select("lat", "lon")
    return latest.join(requested, ["lat", "lon"], "left_anti").select(
        "lat", "lon", "n_readings", F.col("fetched_at").alias("last_fetched_at")
    )


def stale_weather_coordinates(records: DataFrame, latest: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Coordinates requested by deduplicated records whose newest reading is more
    than ``max_age_hours`` older than the newest reading of all, or that have
    no reading: the coordinates a refetch should target.

    Age is measured from the newest reading landed rather than the wall clock,
    so the result depends only on the data.
    """
    newest = latest.agg(F.max("fetched_at")).scalar()
    coords = records.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    joined = coords.join(latest.select("lat", "lon", F.col("fetched_at").alias("last_fetched_at")), ["lat", "lon"], "left")
    age = (F.unix_micros(newest) - F.unix_micros(F.col("last_fetched_at"))) / F.lit(3.6e9)
    return joined.select("lat", "lon", "n_records", "last_fetched_at", age.alias("age_hours")).where(
        F.col("last_fetched_at").isNull() | (F.col("age_hours") > F.lit(max_age_hours))
    )
