"""Runs that parse only what landed since the last one.

What was parsed is kept in a lasting store, in the smallest form that later runs need:
city records by page, the newest reading of each coordinate, catalog entries, and the newest
capacity of each network. New payloads are merged into these tables. Merging the same
payloads again changes nothing, so a stopped run can simply be started once more, and a
period can be read again when late payloads have landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import city_label
from placeflow.operators import bikes, records, weather
from placeflow.sinks.store import TableStore
from placeflow.sources.html import html_table_rows

RECORDS, READINGS, NETWORKS, CAPACITIES = "page_records", "newest_readings", "listed_networks", "newest_capacities"
LISTED, CHANGES = "listed_cities", "city_changes"
SCHEMAS = {
    RECORDS: "page_id bigint, row_pos int, city string, state string, pop bigint, lat double, lon double",
    READINGS: "lat double, lon double, fetched_at timestamp, temp_f double",
    NETWORKS: "payload_id bigint, pos int, network_id string, label string, country string",
    CAPACITIES: "network_id string, fetched_at timestamp, capacity bigint, valid boolean",
    LISTED: "city string, state string, pop bigint, temp_f double, bikes bigint",
}
MEASURES = ["pop", "temp_f", "bikes"]


def _stored(store: TableStore, name: str) -> DataFrame:
    return store.read(name, SCHEMAS[name])


def absorb(
    store: TableStore,
    pages: DataFrame | None = None,
    weather_payloads: DataFrame | None = None,
    catalog: DataFrame | None = None,
    details: DataFrame | None = None,
    new_list: bool = True,
) -> None:
    """Parse landed pages and payloads and merge them into the store.

    ``new_list``: the pages are a whole new list and replace the old one; otherwise they
    are added to it. A table that is None, because nothing landed, stays as it is.
    """
    if pages is not None:
        found = records.city_records(html_table_rows(pages.select("page_id", "html")))
        if not new_list:
            again = pages.select("page_id")
            found = found.union(_stored(store, RECORDS).join(again, "page_id", "left_anti"))
        store.write(RECORDS, found)
    if weather_payloads is not None:
        new = weather.weather_readings(weather_payloads).select("lat", "lon", "fetched_at", "temp_f")
        newest = weather.latest_weather_reading(_stored(store, READINGS).union(new))
        store.write(READINGS, newest.drop("n_readings"))
    if catalog is not None:
        us = bikes.us_networks(bikes.network_catalog(catalog))
        store.write(NETWORKS, _stored(store, NETWORKS).union(us).distinct())
    if details is not None:
        new = bikes.detail_capacity(bikes.latest_details(details)).withColumn("run", F.lit(1))
        both = _stored(store, CAPACITIES).withColumn("run", F.lit(0)).unionByName(new)
        newest = F.max(F.struct("fetched_at", "run", "capacity", "valid")).alias("n")
        newest = both.groupBy("network_id").agg(newest)
        store.write(CAPACITIES, newest.select("network_id", "n.fetched_at", "n.capacity", "n.valid"))


def listed_cities(store: TableStore) -> DataFrame:
    """Each listed city with its population, and the temperature and capacity known now."""
    cities = records.latest_records(_stored(store, RECORDS)).withColumn("label", city_label(F.col("city"), F.col("state")))
    networks = bikes.network_capacity(_stored(store, NETWORKS), _stored(store, CAPACITIES))
    labels = bikes.label_capacity(networks).select("label", F.col("capacity").alias("bikes"))
    readings = _stored(store, READINGS).select("lat", "lon", "temp_f")
    joined = cities.join(readings, ["lat", "lon"], "left").join(labels, "label", "left")
    return joined.select("city", "state", *MEASURES)


def city_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Cities that were added, removed or changed, with old and new measures."""
    new = now.select("city", "state", F.struct(*MEASURES).alias("new"))
    old = before.select("city", "state", F.struct(*MEASURES).alias("old"))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = new.join(old, ["city", "state"], "full").where(~F.col("new").eqNullSafe(F.col("old")))
    pairs = [F.col(f"{side}.{m}").alias(name + m) for m in MEASURES for side, name in (("new", ""), ("old", "prev_"))]
    return both.select("city", "state", kind.alias("kind"), *pairs)


def delta_run(store: TableStore, **landed: DataFrame | bool | None) -> DataFrame:
    """One run over what has landed since the last one (see ``absorb``).

    Writes the new table of listed cities and the changes from the last one, and returns
    the changes. They are written first: a run that stops in between finds them again.
    """
    absorb(store, **landed)
    now = listed_cities(store).checkpoint(eager=True)
    changes = city_changes(now, _stored(store, LISTED))
    path = store.write(CHANGES, changes)
    store.write(LISTED, now)
    return store.spark.read.schema(changes.schema).parquet(path)
