"""Repair of a stored city table after the source order moved between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import strip_text
from placeflow.operators.ordering import add_positions
from placeflow.operators.updates import with_state_code
from placeflow.schemas import CITY_COLUMNS


def _keyed(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Stored rows with the state code of their record; null if their state is unknown."""
    return with_state_code(cities, states).withColumn("state", strip_text(F.col("_code"))).drop("_code")


def repaired_cities(ranked: DataFrame, states: DataFrame, cities: DataFrame) -> DataFrame:
    """The city table with every listed record exactly once.

    A record keeps the smallest id of its stored rows, and of each measure the value that
    the newest of these rows with a known one has. New records get ids after all stored
    ones, in listing order. Everything else comes from the record. ``states`` must hold the
    records' codes; repairing the result again changes nothing.
    """

    def newest(measure: str):
        known = F.when(F.col(measure).isNotNull(), F.struct("id", measure))
        return F.max(known)[measure].alias(measure)

    stored = _keyed(cities, states).where("state is not null").groupBy("city", "state")
    kept = stored.agg(F.min("id").alias("id"), newest("bikes"), newest("temp_f"))
    found = ranked.join(kept, ["city", "state"], "left").checkpoint(eager=True)
    top = cities.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new = add_positions(found.where("id is null"), ["rank"], "_n").withColumn("id", top + F.col("_n"))
    ids = states.select(F.col("id").alias("state_id"), "state")
    rows = found.where("id is not null").unionByName(new.drop("_n"))
    return rows.join(ids, "state").select(*CITY_COLUMNS)


def unlisted_cities(ranked: DataFrame, states: DataFrame, cities: DataFrame) -> DataFrame:
    """Stored rows that belong to no listed record, with the state code they had, if any."""
    return _keyed(cities, states).join(ranked.select("city", "state"), ["city", "state"], "left_anti")
