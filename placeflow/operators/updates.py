"""Updates of one measure column of the city table from keyed measures.

The stored table is never modified: each update is a left join that returns a
new DataFrame with the same rows. A matched measure overwrites the column even
when its value is null; unmatched rows keep their value; measures that match no
row add nothing. The measure side is first reduced to one row per join key, so
the join never multiplies rows, and adaptive execution may split a city name
that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import label_state
from placeflow.schemas import CITIES, CITY_COLUMNS


def _winners(measures: DataFrame, keys: list[str]) -> DataFrame:
    """The last measure in ``ord`` order for each key."""
    return measures.groupBy(*keys).agg(F.max(F.struct("ord", "value")).alias("_w"))


def _with_column(joined: DataFrame, column: str, new_value, matched) -> DataFrame:
    """The city columns of ``joined``, with ``column`` replaced where matched."""
    out = [
        F.when(matched, new_value).otherwise(F.col(c)).cast(CITIES[c].dataType).alias(c)
        if c == column
        else F.col(c)
        for c in CITY_COLUMNS
    ]
    return joined.select(*out)


def update_by_name(cities: DataFrame, measures: DataFrame | None, column: str) -> DataFrame:
    """Set ``column`` of every row whose city equals a measure name to the value of
    the last measure of that name, whatever state either belongs to.

    ``measures`` has (name, ord, value); None means no update at all.
    """
    if measures is None:
        return cities.select(*CITY_COLUMNS)
    best = _winners(measures, ["name"]).withColumnRenamed("name", "_name")
    joined = cities.join(best, F.col("city") == F.col("_name"), "left")
    return _with_column(joined, column, F.col("_w.value"), F.col("_w").isNotNull())


def with_state_code(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Cities with the code of their state_id (null when no state has that id)."""
    codes = states.select(F.col("id").alias("_sid"), F.col("state").alias("_code"))
    return cities.join(codes, F.col("state_id") == F.col("_sid"), "left").drop("_sid")


def update_by_name_state(
    cities: DataFrame, states: DataFrame, measures: DataFrame | None, column: str
) -> DataFrame:
    """Set ``column`` from measures whose label names the row's city and either
    its state code exactly or no state at all; the last such measure wins.

    ``measures`` has (label, name, ord, value); a label's state is the stripped
    text after its first comma.
    """
    if measures is None:
        return cities.select(*CITY_COLUMNS)
    m = measures.withColumn("_mstate", label_state(F.col("label")))
    stated = _winners(m.where(F.col("_mstate").isNotNull()), ["name", "_mstate"]).select(
        F.col("name").alias("_sn"), "_mstate", F.col("_w").alias("_ws")
    )
    stateless = _winners(m.where(F.col("_mstate").isNull()), ["name"]).select(
        F.col("name").alias("_un"), F.col("_w").alias("_wu")
    )
    coded = with_state_code(cities, states)
    joined = coded.join(
        stated, (F.col("city") == F.col("_sn")) & (F.col("_code") == F.col("_mstate")), "left"
    ).join(stateless, F.col("city") == F.col("_un"), "left")
    use_stated = F.col("_ws").isNotNull() & (F.col("_wu").isNull() | (F.col("_ws.ord") > F.col("_wu.ord")))
    new_value = F.when(use_stated, F.col("_ws.value")).otherwise(F.col("_wu.value"))
    matched = F.col("_ws").isNotNull() | F.col("_wu").isNotNull()
    return _with_column(joined, column, new_value, matched)


def update_by_city_state(
    cities: DataFrame, states: DataFrame, measures: DataFrame, column: str
) -> DataFrame:
    """Set ``column`` from measures keyed by exact (city, state code); rows whose
    state_id names no state take nothing. ``measures`` has (city, state, ord,
    value); the greatest ord wins."""
    best = _winners(measures, ["city", "state"]).select(
        F.col("city").alias("_mc"), F.col("state").alias("_ms"), "_w"
    )
    coded = with_state_code(cities, states)
    joined = coded.join(best, (F.col("city") == F.col("_mc")) & (F.col("_code") == F.col("_ms")), "left")
    return _with_column(joined, column, F.col("_w.value"), F.col("_w").isNotNull())
