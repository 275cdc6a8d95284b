"""Typed city records from the rows of the list pages, and checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.text import (
    city_from_title,
    parse_latitude,
    parse_longitude,
    parse_population,
)
from placeflow.operators.ordering import add_positions, first_of, last_of

# Cell positions in a data row of the city table.
CITY_CELL, STATE_CELL, POPULATION_CELL, LOCATION_CELL = 0, 1, 3, 9
# Rows with fewer cells than this are notes; rows below FULL_ROW are cut short.
MIN_CELLS, FULL_ROW = 4, 10


def _cell(i: int):
    return F.get(F.col("cells"), i)


def _typed(rows: DataFrame) -> DataFrame:
    cell = _cell
    return rows.select(
        "page_id",
        "row_pos",
        F.size("cells").cast("int").alias("n_cells"),
        cell(CITY_CELL)["link_title"].alias("_title"),
        cell(CITY_CELL)["text"].alias("_city_text"),
        cell(STATE_CELL)["text"].alias("state"),
        cell(POPULATION_CELL)["text"].alias("_pop_text"),
        cell(LOCATION_CELL)["text"].alias("_loc_text"),
    ).select(
        "*",
        city_from_title(F.col("_title")).alias("city"),
        parse_population(F.col("_pop_text")).alias("pop"),
        parse_latitude(F.col("_loc_text")).alias("lat"),
        parse_longitude(F.col("_loc_text")).alias("lon"),
    )


def _reason():
    return (
        F.when(F.col("n_cells") < FULL_ROW, F.lit("short_row"))
        .when(F.col("_title").isNull(), F.lit("no_link"))
        .when(F.col("pop").isNull(), F.lit("bad_population"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_coordinates"))
    )


def classify_rows(rows: DataFrame) -> DataFrame:
    """Every table row of at least MIN_CELLS cells, typed, with a reject reason
    (null for rows that become records)."""
    return _typed(rows).where(F.col("n_cells") >= MIN_CELLS).withColumn("reason", _reason())


def records_from(classified: DataFrame, strict: bool = False) -> DataFrame:
    """The rows that parse, as records. By default a row that does not parse is
    left out (``rejects_from`` reports it), so one bad row never stops a large
    load; with ``strict`` the job fails on the first such row instead."""
    if strict:
        classified = classified.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(
                    F.format_string(
                        "city row does not parse: page %d row %d (%s)",
                        F.col("page_id"),
                        F.col("row_pos"),
                        F.col("reason"),
                    )
                ),
            ),
        )
    return classified.where(F.col("reason").isNull()).select(
        "page_id", "row_pos", "city", "state", "pop", "lat", "lon"
    )


def rejects_from(classified: DataFrame) -> DataFrame:
    raw = (
        F.when(F.col("reason").isin("short_row", "no_link"), F.col("_city_text"))
        .when(F.col("reason") == "bad_population", F.col("_pop_text"))
        .otherwise(F.col("_loc_text"))
    )
    return classified.where(F.col("reason").isNotNull()).select(
        "page_id", "row_pos", "n_cells", "reason", raw.alias("raw")
    )


def city_records(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of full length that parse, as (page_id, row_pos, city, state, pop,
    lat, lon); nothing is deduplicated. ``strict`` fails on a row that does not
    parse instead of leaving it out."""
    return records_from(classify_rows(rows), strict)


def rejected_city_rows(rows: DataFrame) -> DataFrame:
    """Rows of at least MIN_CELLS cells that do not become records, with the first
    reason that applies and the text of the failing cell."""
    return rejects_from(classify_rows(rows))


def latest_records(records: DataFrame) -> DataFrame:
    """One record per exact (city, state): position of its first occurrence in
    source order, values of its last. No rank; see ``ranked_records``."""
    agg = records.groupBy("city", "state").agg(
        first_of("page_id", "row_pos").alias("_first"),
        last_of("page_id", "row_pos", "pop", "lat", "lon").alias("_last"),
    )
    return agg.select(
        F.col("_first.page_id").alias("page_id"),
        F.col("_first.row_pos").alias("row_pos"),
        "city",
        "state",
        F.col("_last.pop").alias("pop"),
        F.col("_last.lat").alias("lat"),
        F.col("_last.lon").alias("lon"),
    )


def ranked_records(records: DataFrame) -> DataFrame:
    """Deduplicated records with rank, their 1-based load order."""
    ranked = add_positions(latest_records(records), ["page_id", "row_pos"], "rank")
    return ranked.select("rank", "page_id", "row_pos", "city", "state", "pop", "lat", "lon")


def duplicate_city_keys(records: DataFrame) -> DataFrame:
    """Keys listed two or more times, with where the first and last listings are
    and every population in source order."""
    agg = (
        records.groupBy("city", "state")
        .agg(
            F.count(F.lit(1)).alias("n"),
            first_of("page_id", "row_pos").alias("_first"),
            last_of("page_id", "row_pos").alias("_last"),
            F.array_sort(F.collect_list(F.struct("page_id", "row_pos", "pop"))).alias("_pops"),
        )
        .where(F.col("n") >= 2)
    )
    return agg.select(
        "city",
        "state",
        F.col("n").cast("bigint").alias("n"),
        F.col("_first.page_id").alias("first_page_id"),
        F.col("_first.row_pos").alias("first_row_pos"),
        F.col("_last.page_id").alias("last_page_id"),
        F.col("_last.row_pos").alias("last_row_pos"),
        F.transform("_pops", lambda s: s["pop"]).alias("pops"),
    )


def namesake_cities(deduped: DataFrame) -> DataFrame:
    """City names found in two or more states among deduplicated records."""
    return (
        deduped.groupBy("city")
        .agg(
            F.array_sort(F.collect_set("state")).alias("states"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .withColumn("n_states", F.size("states"))
        .where(F.col("n_states") >= 2)
        .select(
            "city",
            F.col("n_states").cast("bigint").alias("n_states"),
            "states",
            F.col("n_records").cast("bigint").alias("n_records"),
        )
    )


def distinct_states(records: DataFrame) -> DataFrame:
    """Distinct state codes in first-seen order.

    The window runs over one row per state code, a set bounded by the number of
    codes rather than by the data.
    """
    per_code = records.groupBy("state").agg(
        first_of("page_id", "row_pos").alias("_first"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return per_code.select(
        "state",
        F.row_number()
        .over(Window.orderBy(F.col("_first.page_id"), F.col("_first.row_pos")))
        .cast("bigint")
        .alias("seen_order"),
        F.col("_first.page_id").alias("first_page_id"),
        F.col("_first.row_pos").alias("first_row_pos"),
        F.col("n_records").cast("bigint").alias("n_records"),
    )
