"""Loading listed cities into the state dimension and the city fact table.

Ids come from arithmetic on the dense record rank, never from a window over the
whole table: a batch of ranks (n, n + size] gets ids max_id + (rank - n), and a
full reload uses the rank itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.schemas import CITY_COLUMNS

BATCH_SIZE = 25


def extend_states(states: DataFrame, seen: DataFrame) -> DataFrame:
    """The whole new state table: existing rows unchanged, plus each code of
    ``seen`` (state, seen_order) that matches no existing code exactly, with ids
    continuing after the largest existing id in seen order.

    The window numbers only the new codes, a set bounded by the number of codes.
    """
    top = states.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    new = seen.select("state", "seen_order").join(states.select("state"), "state", "left_anti")
    numbered = new.select(
        (top + F.row_number().over(Window.orderBy("seen_order"))).cast("bigint").alias("id"),
        "state",
    )
    return states.select("id", "state").unionByName(numbered)


def with_cursor(ranked: DataFrame, cities: DataFrame) -> DataFrame:
    """``ranked`` with the load cursor as columns: _n, the number of stored rows,
    and _max_id, the largest stored id (0 when empty). Both are scalar
    subqueries over the stored table, evaluated once per query."""
    n = cities.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    max_id = cities.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    return ranked.withColumn("_n", n).withColumn("_max_id", max_id)


def next_batch(ranked: DataFrame, cities: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Records ranked just past the load cursor: n < rank <= n + size."""
    return (
        with_cursor(ranked, cities)
        .where((F.col("rank") > F.col("_n")) & (F.col("rank") <= F.col("_n") + size))
        .select("rank", "city", "state", "pop", "lat", "lon", "_n", "_max_id")
    )


def batch_number(max_id: int, size: int = BATCH_SIZE) -> Column:
    """The batch, counted from 1, that brings a new row when ``size`` records are loaded at a
    time and ``max_id`` is the largest id before the first of them."""
    return (F.floor((F.col("id") - F.lit(max_id + 1)) / F.lit(size)) + 1).cast("bigint")


def resolve_state_ids(records: DataFrame, states: DataFrame) -> DataFrame:
    """Records whose code names a state exactly, with that state's id."""
    ids = states.select(F.col("id").alias("state_id"), "state")
    return records.join(ids, "state", "inner")


def new_city_rows(batch: DataFrame, states: DataFrame) -> DataFrame:
    """Fact rows for a batch from ``next_batch``: ids after the largest stored id
    in rank order, both measures unknown."""
    resolved = resolve_state_ids(batch, states)
    return resolved.select(
        (F.col("_max_id") + F.col("rank") - F.col("_n")).cast("bigint").alias("id"),
        "city",
        "state_id",
        "lon",
        "lat",
        F.lit(None).cast("bigint").alias("bikes"),
        "pop",
        F.lit(None).cast("double").alias("temp_f"),
    )


def remaining_city_rows(ranked: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Every record past the cursor as new fact rows: what loading batch after
    batch until nothing is left appends, whatever the batch size."""
    rest = with_cursor(ranked, cities).where(F.col("rank") > F.col("_n"))
    return new_city_rows(rest, states)


def reloaded_city_rows(ranked: DataFrame, states: DataFrame) -> DataFrame:
    """A fresh fact table of every record: id = rank, both measures unknown."""
    return resolve_state_ids(ranked, states).select(
        F.col("rank").alias("id"),
        "city",
        "state_id",
        "lon",
        "lat",
        F.lit(None).cast("bigint").alias("bikes"),
        "pop",
        F.lit(None).cast("double").alias("temp_f"),
    ).select(*CITY_COLUMNS)
