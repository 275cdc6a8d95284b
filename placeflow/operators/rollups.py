"""Per-state rollups of the stored city table, and checks on that table.

Every rollup starts from ``join_states``: an inner equi-join of the city table
to the state dimension. The dimension is tiny and its size is known from the
file, so the planner broadcasts it; the rollups are then one hash aggregation
each, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import strip_text

JOINED_COLUMNS = ["id", "city", "state_id", "state", "lon", "lat", "bikes", "pop", "temp_f"]


def join_states(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Each city row with the code of its state; rows with no state are dropped."""
    codes = states.select(F.col("id").alias("_sid"), "state")
    return cities.join(codes, F.col("state_id") == F.col("_sid"), "inner").select(*JOINED_COLUMNS)


def measured_cities(cities: DataFrame) -> DataFrame:
    """Rows whose bike capacity is known (0 is known)."""
    return cities.where(F.col("bikes").isNotNull())


def _avg(c: str, name: str):
    return F.avg(F.col(c).cast("double")).alias(name)


def _total_pop():
    return F.sum("pop").cast("bigint").alias("total_pop")


def state_avg_bikes(joined: DataFrame) -> DataFrame:
    return joined.groupBy("state").agg(_avg("bikes", "avg_bikes"))


def zero_filled_bikes(avg_bikes: DataFrame) -> DataFrame:
    """Chart series: unknown means shown as 0.0."""
    return avg_bikes.select("state", F.coalesce("avg_bikes", F.lit(0.0)).alias("avg_bikes"))


def state_served_pop(joined: DataFrame) -> DataFrame:
    """Population of the cities with known capacity; states without any are absent."""
    return measured_cities(joined).groupBy("state").agg(_total_pop())


def state_pop_bikes(joined: DataFrame) -> DataFrame:
    return joined.groupBy("state").agg(_total_pop(), _avg("bikes", "avg_bikes"))


def state_weather_bikes(joined: DataFrame) -> DataFrame:
    return joined.groupBy("state").agg(_avg("temp_f", "avg_weather"), _avg("bikes", "avg_bikes"))


def state_summary(joined: DataFrame) -> DataFrame:
    """Mean temperature, mean capacity (unweighted, unknowns skipped) and total
    population per state."""
    return joined.groupBy("state").agg(
        _avg("temp_f", "avg_weather"), _avg("bikes", "avg_bikes"), _total_pop()
    )


def state_coverage(joined: DataFrame) -> DataFrame:
    """Rows per state and how many have each measure known."""
    known_b = F.col("bikes").isNotNull()
    known_t = F.col("temp_f").isNotNull()
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cities"),
        F.count_if(known_b).cast("bigint").alias("n_bikes"),
        F.count_if(known_t).cast("bigint").alias("n_temp"),
        F.count_if(known_b & known_t).cast("bigint").alias("n_both"),
    )


def loaded_count(cities: DataFrame) -> DataFrame:
    """One row: the number of stored city rows, the load cursor."""
    return cities.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def orphan_city_rows(cities: DataFrame, states: DataFrame) -> DataFrame:
    """City rows whose state_id names no state."""
    ids = states.select(F.col("id").alias("_sid"))
    return cities.join(ids, F.col("state_id") == F.col("_sid"), "left_anti").select(
        "id", "city", "state_id", "pop"
    )


def duplicate_loaded_cities(cities: DataFrame) -> DataFrame:
    """Cities stored more than once under the same (city, state_id, lat, lon)."""
    return (
        cities.groupBy("city", "state_id", "lat", "lon")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.min("id").alias("first_id"),
            F.sum("pop").cast("bigint").alias("total_pop"),
        )
        .where(F.col("n") >= 2)
    )


def state_code_variants(states: DataFrame, cities: DataFrame) -> DataFrame:
    """State rows whose code is a whitespace or case variant of its normalized
    form, with the id of the canonical row and how many city rows point at it."""
    norm = states.select("id", "state", F.upper(strip_text(F.col("state"))).alias("normalized"))
    variants = norm.where(F.col("state") != F.col("normalized"))
    canonical = states.select(F.col("id").alias("canonical_id"), F.col("state").alias("_canon"))
    counts = cities.groupBy(F.col("state_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.join(canonical, F.col("normalized") == F.col("_canon"), "left")
        .join(counts, F.col("id") == F.col("_sid"), "left")
        .select(
            "id",
            "state",
            "normalized",
            "canonical_id",
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_city_rows"),
        )
    )


# Relative accuracy of the quantile sketch: rank error at most n / 10000, which
# is exact below 100 values and well inside 1% of n above.
MEDIAN_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_median_temp_by_state(labeled: DataFrame) -> DataFrame:
    """Approximate lower median temperature per state from a mergeable sketch."""
    return labeled.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("temp_f", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
    )


def approx_distinct_names_by_state(records: DataFrame) -> DataFrame:
    """Records per state and an estimate of their distinct city names."""
    return records.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.approx_count_distinct("city", DISTINCT_RSD).cast("bigint").alias("approx_names"),
    )
