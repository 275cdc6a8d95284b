"""Dock capacity per network label, from landed catalog and detail payloads or
from saved label-to-capacity snapshots.

Payloads are parsed once into VARIANTs. A network's capacity is folded over
its stations array with ``aggregate`` inside the row, so no explode or shuffle
is needed to sum stations, and only the latest detail of each network is
parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.payload import json_number, whole_json
from placeflow.functions.text import label_name
from placeflow.operators.ordering import first_of, last_of

US = "US"
# Catalog labels rewritten to the city names used in the city list.
LABEL_ALIASES = {
    "New York, NY": "New York City, NY",
    "Calloway, NY": "Calloway City, NY",
}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _networks(v: Column) -> Column:
    return F.try_variant_get(v, "$.networks", "array<variant>")


def parsed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their networks array and a status: 'unparsed',
    'no_networks' or null when usable."""
    parsed = catalog.select("payload_id", "fetched_at", whole_json(F.col("body")).alias("v"))
    found = parsed.select("payload_id", "fetched_at", "v", _networks(F.col("v")).alias("networks"))
    status = F.when(F.col("v").isNull(), "unparsed").when(F.col("networks").isNull(), "no_networks")
    return found.select("payload_id", "fetched_at", status.alias("status"), "networks")


def network_catalog(catalog: DataFrame, *more: Column) -> DataFrame:
    """One row per listed network: (payload_id, pos, network_id, label, country).

    ``more`` columns may read the network's catalog entry, the VARIANT ``e``.
    """
    rows = parsed_catalog(catalog).select(
        "payload_id", F.posexplode("networks").alias("pos", "e")
    )
    return rows.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("e", "$.id", "string").alias("network_id"),
        F.try_variant_get("e", "$.location.city", "string").alias("label"),
        F.try_variant_get("e", "$.location.country", "string").alias("country"),
        *more,
    )


def located_networks(catalog: DataFrame) -> DataFrame:
    """(network_id, label, lat, lon) of each US network, from its last catalog entry; lat
    and lon are null where that entry gives no number for them."""
    at = [json_number(F.col("e"), f"$.location.{c}itude").alias(c[:3]) for c in ("lat", "long")]
    listed = us_networks(network_catalog(catalog, *at)).where(F.col("network_id").isNotNull())
    last = listed.groupBy("network_id").agg(last_of("payload_id", "pos", "label", "lat", "lon").alias("e"))
    return last.select("network_id", "e.label", "e.lat", "e.lon")


def apply_aliases(label: Column, aliases: dict[str, str]) -> Column:
    if not aliases:
        return label
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, label), label)


def us_networks(
    networks: DataFrame, country: str = US, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Networks of one country (exact match) with whole-label aliases applied."""
    aliases = LABEL_ALIASES if aliases is None else aliases
    return networks.where(F.col("country") == country).withColumn(
        "label", apply_aliases(F.col("label"), aliases)
    )


def latest_details(details: DataFrame) -> DataFrame:
    """The latest detail of each network: greatest fetched_at, ties broken by the
    greatest body. The newest time is found without the bodies, so that only the
    bodies fetched at that time are sorted."""
    newest = details.groupBy(F.col("network_id").alias("_id")).agg(F.max("fetched_at").alias("_at"))
    is_newest = F.col("network_id").eqNullSafe(F.col("_id")) & F.col("fetched_at").eqNullSafe(F.col("_at"))
    return (
        details.join(newest, is_newest, "left_semi")
        .groupBy("network_id", "fetched_at")
        .agg(F.max("body").alias("body"))
    )


def _stations(body: Column) -> Column:
    return F.try_variant_get(whole_json(body), "$.network.stations", "array<variant>")


def _count(e: Column, field: str) -> Column:
    return F.try_variant_get(e, f"$.{field}", "bigint")


def station_capacity(e: Column) -> Column:
    """Free bikes plus empty slots of one station, a missing or null count as 0."""
    return F.coalesce(_count(e, "free_bikes"), F.lit(0).cast("bigint")) + F.coalesce(
        _count(e, "empty_slots"), F.lit(0).cast("bigint")
    )


def detail_capacity(latest: DataFrame, *more: Column) -> DataFrame:
    """(network_id, fetched_at, capacity, valid) of each network's latest detail;
    capacity is null when the detail is not valid, 0 with no stations. ``more`` columns
    may read the body."""
    with_st = latest.select("network_id", "fetched_at", _stations(F.col("body")).alias("_st"), *more)
    capacity = F.aggregate("_st", F.lit(0).cast("bigint"), lambda acc, e: acc + station_capacity(e))
    return with_st.select(
        "network_id",
        "fetched_at",
        F.when(F.col("_st").isNotNull(), capacity).alias("capacity"),
        F.col("_st").isNotNull().alias("valid"),
        *with_st.columns[3:],
    )


def station_table_capacity(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """(network_id, fetched_at, capacity, valid) from stations landed as a table
    of (network_id, free_bikes, empty_slots) rows instead of detail bodies.

    The table is taken as the complete latest detail of every network in
    ``networks``: a network without station rows has capacity 0. The per-station
    sums combine map-side, so a network with many stations never gathers its
    rows in one task.
    """
    per_network = stations.groupBy("network_id").agg(
        F.sum(
            F.coalesce(F.col("free_bikes").cast("bigint"), F.lit(0).cast("bigint"))
            + F.coalesce(F.col("empty_slots").cast("bigint"), F.lit(0).cast("bigint"))
        ).alias("_cap")
    )
    ids = networks.select("network_id").distinct()
    return ids.join(per_network, "network_id", "left").select(
        "network_id",
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.coalesce(F.col("_cap"), F.lit(0).cast("bigint")).alias("capacity"),
        F.lit(True).alias("valid"),
    )


def station_rows(latest: DataFrame) -> DataFrame:
    """One row per station of each network's latest valid detail."""
    rows = latest.select(
        "network_id", "fetched_at", F.posexplode(_stations(F.col("body"))).alias("pos", "e")
    )
    return rows.select(
        "network_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("e", "$.id", "string").alias("station_id"),
        _count(F.col("e"), "free_bikes").alias("free_bikes"),
        _count(F.col("e"), "empty_slots").alias("empty_slots"),
    )


def valid_details(details: DataFrame) -> DataFrame:
    """(network_id, fetched_at) of each detail whose body holds a stations array."""
    return details.where(_stations(F.col("body")).isNotNull()).select("network_id", "fetched_at")


def station_positions(latest: DataFrame) -> DataFrame:
    """(network_id, lat, lon, capacity) of each station in the latest valid details; lat
    and lon are null where they are no numbers."""
    stations = latest.select("network_id", F.explode(_stations(F.col("body"))).alias("e"))
    at = [json_number(F.col("e"), f"$.{c}itude").alias(c[:3]) for c in ("lat", "long")]
    return stations.select("network_id", *at, station_capacity(F.col("e")).alias("capacity"))


def _totals(stations: Column) -> Column:
    """Free bikes and capacity of a network's stations; null without a stations array."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("free_bikes"), zero.alias("capacity"))

    def add(sums: Column, e: Column) -> Column:
        free = F.coalesce(_count(e, "free_bikes"), zero)
        return F.struct(
            (sums["free_bikes"] + free).alias("free_bikes"),
            (sums["capacity"] + station_capacity(e)).alias("capacity"),
        )

    return F.aggregate(stations, start, add)


def detail_history(details: DataFrame) -> DataFrame:
    """(network_id, fetched_at, free_bikes, capacity) of every valid detail.

    Of several bodies of one network at one time, the greatest counts, valid or not. Only
    the bodies of such times are sorted; all others are summed up where they are read.
    """
    key = ["network_id", "fetched_at"]
    found = details.select(*key, F.sha2("body", 256).alias("digest"), _totals(_stations(F.col("body"))).alias("sums"))
    times = found.groupBy(*key).agg(
        F.max("sums").alias("sums"), (F.min("digest") != F.max("digest")).alias("several")
    )
    again = details.join(times.where("several"), key, "left_semi").groupBy(*key).agg(F.max("body").alias("body"))
    greatest = again.select(*key, _totals(_stations(F.col("body"))).alias("sums"))
    return (
        times.where("not several")
        .select(*key, "sums")
        .union(greatest)
        .where("sums is not null")
        .select(*key, "sums.free_bikes", "sums.capacity")
    )


def network_capacity(networks: DataFrame, capacities: DataFrame) -> DataFrame:
    """Capacity of each listed network; valid is false (capacity null) when it has
    no detail or its latest detail is invalid."""
    joined = networks.join(
        capacities.select("network_id", "capacity", F.col("valid").alias("_valid")),
        "network_id",
        "left",
    )
    return joined.select(
        "payload_id",
        "pos",
        "network_id",
        "label",
        "capacity",
        F.coalesce(F.col("_valid"), F.lit(False)).alias("valid"),
    )


def label_capacity(net_capacity: DataFrame) -> DataFrame:
    """One capacity per label: the last listed network wins; the label keeps the
    position of its first listing. Networks sharing a label are never summed."""
    agg = (
        net_capacity.where(F.col("valid") & F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            first_of("payload_id", "pos").alias("_first"),
            last_of("payload_id", "pos", "capacity").alias("_last"),
        )
    )
    return agg.select(
        "label",
        F.col("_first.payload_id").alias("first_payload_id"),
        F.col("_first.pos").alias("first_pos"),
        F.col("_last.capacity").alias("capacity"),
    )


def network_label_collisions(net_capacity: DataFrame) -> DataFrame:
    """Labels served by two or more distinct networks, with the surviving network
    and what summing them would have given."""
    per_network = (
        net_capacity.where(F.col("valid") & F.col("label").isNotNull())
        .groupBy("label", "network_id")
        .agg(last_of("payload_id", "pos", "capacity").alias("_last"))
    )
    per_label = per_network.groupBy("label").agg(
        F.count("network_id").alias("n_networks"),
        F.array_sort(F.collect_list("network_id")).alias("network_ids"),
        F.max(
            F.struct(
                F.col("_last.payload_id"), F.col("_last.pos"), F.col("network_id"), F.col("_last.capacity")
            )
        ).alias("_kept"),
        F.sum(F.when(F.col("network_id").isNotNull(), F.col("_last.capacity"))).alias("total_if_summed"),
    )
    return per_label.where(F.col("n_networks") >= 2).select(
        "label",
        F.col("n_networks").cast("bigint").alias("n_networks"),
        "network_ids",
        F.col("_kept.network_id").alias("kept_network_id"),
        F.col("_kept.capacity").alias("kept_capacity"),
        F.col("total_if_summed").cast("bigint").alias("total_if_summed"),
    )


def is_json_object(body: Column) -> Column:
    """Whether a body is one whole JSON object, with nothing after it."""
    return F.coalesce(F.schema_of_variant(whole_json(body)).startswith("OBJECT"), F.lit(False))


def read_bike_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per key occurrence of each saved JSON object, in written order.

    The object is read as map<string, variant>, which keeps key order and keys
    written twice; the value is a bigint only when the JSON value is an integer.
    A body that is not one whole JSON object, such as one with text after it, gives
    no rows.
    """
    entries = snapshots.where(is_json_object(F.col("body"))).select(
        "snapshot_id",
        "written_at",
        F.posexplode(F.from_json("body", "map<string,variant>")).alias("pos", "label", "_v"),
    )
    return entries.select(
        "snapshot_id",
        "written_at",
        F.col("pos").cast("int").alias("pos"),
        "label",
        F.when(
            F.schema_of_variant("_v").isin(*_INTEGER_TYPES), F.try_variant_get("_v", "$", "bigint")
        ).alias("value"),
    )


def snapshot_capacity(snapshot_rows: DataFrame) -> DataFrame:
    """Per label, the entry of the most recently written snapshot that holds it:
    its first position there and the value of its last occurrence there."""
    per_snapshot = snapshot_rows.groupBy("label", "written_at", "snapshot_id").agg(
        F.min("pos").alias("_pos"), last_of("pos", "value").alias("_v")
    )
    per_label = per_snapshot.groupBy("label").agg(
        F.max(F.struct("written_at", "snapshot_id", "_pos", F.col("_v.value").alias("capacity"))).alias("_w")
    )
    return per_label.select(
        "label",
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.snapshot_id").alias("snapshot_id"),
        F.col("_w._pos").alias("pos"),
        F.col("_w.capacity").alias("capacity"),
    )


def landed_bike_status(catalog: DataFrame, net_capacity: DataFrame) -> DataFrame:
    """One row on the landed bike payloads: how many there are, and which rules they break."""
    cat = parsed_catalog(catalog).agg(
        F.count(F.lit(1)).alias("n_catalog"),
        F.coalesce(F.max(F.col("status") == "unparsed"), F.lit(False)).alias("_unparsed"),
        F.coalesce(F.max(F.col("status") == "no_networks"), F.lit(False)).alias("_no_networks"),
    )
    nets = net_capacity.agg(
        F.count(F.lit(1)).alias("n_us_networks"),
        F.coalesce(F.sum(F.when(~F.col("valid"), 1).otherwise(0)), F.lit(0)).alias("n_invalid"),
    )
    # The network aggregates are single values, attached to the one catalog row as
    # scalar subqueries.
    return cat.select(
        "n_catalog",
        "_unparsed",
        "_no_networks",
        nets.select("n_us_networks").scalar().alias("n_us_networks"),
        nets.select("n_invalid").scalar().alias("n_invalid"),
    )


def bike_source_choice(status: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row deciding where this run's capacities come from, by ``landed_bike_status``.

    'snapshot' if a catalog body is not JSON; 'none' if a catalog body has no
    networks array; 'snapshot' if a listed US network has no valid latest
    detail; else 'live'. 'snapshot' becomes 'none' without any saved object.
    """
    snap = snapshots.agg(
        F.coalesce(F.max(is_json_object(F.col("body"))), F.lit(False)).alias("_has_snapshot")
    )
    fallback = F.when(F.col("_has_snapshot"), F.lit("snapshot")).otherwise(F.lit("none"))
    source = (
        F.when(F.col("_unparsed"), fallback)
        .when(F.col("_no_networks"), F.lit("none"))
        .when(F.col("n_invalid") > 0, fallback)
        .otherwise(F.lit("live"))
    )
    return status.withColumn("_has_snapshot", snap.scalar()).select(
        source.alias("source"),
        F.col("n_catalog").cast("bigint").alias("n_catalog"),
        F.col("n_us_networks").cast("bigint").alias("n_us_networks"),
        F.col("n_invalid").cast("bigint").alias("n_invalid"),
    )


def bike_measures(source: str, labels: DataFrame, snapshot_labels: DataFrame) -> DataFrame | None:
    """(label, name, ord, value) of the chosen source, or None for no update.

    ord orders the measures: catalog position for live capacities; write time,
    snapshot id and position for snapshot capacities.
    """
    if source == "live":
        m = labels.select(
            "label", F.struct("first_payload_id", "first_pos").alias("ord"), F.col("capacity").alias("value")
        )
    elif source == "snapshot":
        m = snapshot_labels.select(
            "label",
            F.struct("written_at", "snapshot_id", "pos").alias("ord"),
            F.col("capacity").alias("value"),
        )
    else:
        return None
    return m.withColumn("name", label_name(F.col("label")))


def invalid_bike_payloads(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Catalog and detail payloads that cannot be used, with the rule broken."""
    cat = (
        parsed_catalog(catalog)
        .where(F.col("status").isNotNull())
        .select(
            F.concat(F.lit("catalog_"), F.col("status")).alias("kind"),
            "payload_id",
            F.lit(None).cast("string").alias("network_id"),
            "fetched_at",
            F.lit(None).cast("boolean").alias("is_latest"),
        )
    )
    digest = F.sha2(F.col("body"), 256)
    latest = latest_details(details).select(
        "network_id", F.col("fetched_at").alias("_lf"), digest.alias("_ld")
    )
    distinct_rows = details.select(
        "network_id", "fetched_at", digest.alias("_d"), _stations(F.col("body")).isNull().alias("_bad")
    ).dropDuplicates(["network_id", "fetched_at", "_d", "_bad"])
    det = (
        distinct_rows.where("_bad")
        .join(latest, "network_id", "left")
        .select(
            F.lit("detail_invalid").alias("kind"),
            F.lit(None).cast("bigint").alias("payload_id"),
            "network_id",
            "fetched_at",
            ((F.col("fetched_at") == F.col("_lf")) & (F.col("_d") == F.col("_ld"))).alias("is_latest"),
        )
    )
    return cat.unionByName(det)
