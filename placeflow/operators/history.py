"""Measures as they stood at some time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.text import city_label

#: Readings are searched within spans of this length, so that a place with very many of
#: them is spread over tasks.
SPAN = "day"


def as_of(events: DataFrame, readings: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """Events with the newest reading of the same ``keys`` at or before them.

    Both tables have the ``keys`` and a time ``at``; readings have a ``value``, and of
    several at one time the greatest counts. Adds ``reading``, a struct of time and value,
    or null if there is none. Events with a null key or time have none.

    Within a day, events and readings are sorted together. What a day begins with is the
    last reading of the days before, found from one row per day.
    """
    span = F.date_trunc(SPAN, F.col(at)).alias("_span")
    reading = F.struct(F.col(at), F.col(value))
    kind = events.select(F.struct("*").alias("event")).schema["event"].dataType
    both = readings.where(F.col(value).isNotNull()).select(
        *keys, span, F.col(at).alias("_at"), F.lit(0).alias("_last"), reading.alias("_reading"),
        F.lit(None).cast(kind).alias("_event"),
    ).union(
        events.select(
            *keys, span, F.col(at).alias("_at"), F.lit(1).alias("_last"),
            F.lit(None).cast(readings.select(reading.alias("r")).schema["r"].dataType),
            F.struct("*"),
        )
    )
    so_far = Window.partitionBy(*keys, "_span").orderBy("_at", "_last").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy(*keys, "_span").agg(F.max("_reading").alias("_newest"))
    carried = spans.withColumn("_carried", F.max("_newest").over(before)).drop("_newest")
    found = both.withColumn("_reading", F.max("_reading").over(so_far)).where("_last = 1")
    return found.join(carried, [*keys, "_span"], "left").select(
        "_event.*", F.coalesce("_reading", "_carried").alias("reading")
    )


def bike_weather_history(
    details: DataFrame, networks: DataFrame, records: DataFrame, readings: DataFrame
) -> DataFrame:
    """Free bikes and capacity of each network at every fetch, with the temperature that
    was known by then in the city that its label names.

    ``details`` comes from ``detail_history``, ``networks`` from ``located_networks``,
    ``records`` are deduplicated, ``readings`` come from ``weather_readings``.
    """
    cities = records.select(city_label(F.col("city"), F.col("state")).alias("label"), "lat", "lon")
    events = details.join(networks.select("network_id", "label"), "network_id").join(cities, "label", "left")
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    known = as_of(events.where(placed), readings, ["lat", "lon"], "fetched_at", "temp_f")
    columns = ["network_id", "fetched_at", "label", "free_bikes", "capacity"]
    nowhere = F.lit(None).cast(known.schema["reading"].dataType).alias("reading")
    every = known.select(*columns, "reading").union(events.where(~placed).select(*columns, nowhere))
    return every.select(*columns, "reading.temp_f", F.col("reading.fetched_at").alias("read_at"))


def weather_bike_effect(history: DataFrame, records: DataFrame) -> DataFrame:
    """How the share of free bikes changes with each °F, per state.

    Each network is compared with its own means only, so that neither its size nor the
    climate of its city counts. Networks that were seen at one temperature only say nothing
    and are left out.
    """
    states = records.select(city_label(F.col("city"), F.col("state")).alias("label"), "state")
    seen = history.where("temp_f is not null and capacity > 0").select(
        "network_id", "label", F.col("temp_f").alias("x"), (F.col("free_bikes") / F.col("capacity")).alias("y")
    )
    # Sums around the means are exact enough only if the means are taken off first.
    means = seen.groupBy("network_id").agg(
        F.avg("x").alias("mx"), F.avg("y").alias("my"), (F.min("x") < F.max("x")).alias("varied")
    )
    apart = seen.join(means.where("varied"), "network_id").join(states, "label")
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    networks = apart.groupBy("state", "network_id").agg(
        F.sum(dx * dy).alias("xy"), F.sum(dx * dx).alias("xx"), F.count("*").alias("n")
    )
    return networks.groupBy("state").agg(
        (F.sum("xy") / F.sum("xx")).alias("effect"),
        F.count("*").alias("n_networks"),
        F.sum("n").alias("n_observations"),
    )


def _changes(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """What each day's value of a key adds to a sum and to a count of the newest values."""
    in_order = Window.partitionBy(*keys).orderBy("day")
    before = F.lag(value).over(in_order)
    return values.select(
        *keys,
        "day",
        (F.col(value) - F.coalesce(before, F.lit(0))).alias("change"),
        before.isNull().cast("bigint").alias("added"),
    )


def daily_state_history(
    records: DataFrame, readings: DataFrame, networks: DataFrame, details: DataFrame
) -> DataFrame:
    """Mean temperature and bike capacity per state as they stood at the end of each day
    on which a reading or a valid detail was fetched.

    ``networks`` are the listed US networks, ``details`` come from ``detail_history``. A
    label takes the newest detail of its last listed network that has had one so far.

    Only days on which a value changes are joined to states; sums of the changes so far
    give the means. So the work grows with the payloads, not with cities times days.
    """
    day = F.to_date("fetched_at").alias("day")
    temps = readings.groupBy("lat", "lon", day).agg(F.max(F.struct("fetched_at", "temp_f"))["temp_f"].alias("v"))
    at = records.groupBy("lat", "lon", "state").agg(F.count("*").alias("n"))
    weather = _changes(temps, ["lat", "lon"], "v").join(at, ["lat", "lon"])

    newest = details.groupBy("network_id", day).agg(F.max(F.struct("fetched_at", "capacity"))["capacity"].alias("v"))
    listed = networks.where("label is not null").select("network_id", "label", F.struct("payload_id", "pos").alias("at"))
    per_label = listed.join(newest, "network_id").groupBy("label", "day").agg(F.max(F.struct("at", "v")).alias("top"))
    # A later network takes the label over on the day of its first valid detail.
    so_far = Window.partitionBy("label").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ruling = per_label.withColumn("ruling", F.max("top.at").over(so_far)).where("top.at = ruling")
    labels = records.select(city_label(F.col("city"), F.col("state")).alias("label"), "state")
    bikes = _changes(ruling.select("label", "day", "top.v"), ["label"], "v").join(labels, "label")

    zero = F.lit(0)
    changes = weather.select(
        "state", "day",
        (F.col("change") * F.col("n")).alias("weather"), (F.col("added") * F.col("n")).alias("n_weather"),
        zero.cast("bigint").alias("bikes"), zero.cast("bigint").alias("n_bikes"),
    ).union(bikes.select("state", "day", zero.cast("double"), zero, "change", "added"))
    days = readings.select(day).union(details.select(day)).agg(F.array_sort(F.collect_set("day"))).scalar()
    every = records.select("state").distinct().withColumn("day", F.explode(days))
    sums = ["weather", "n_weather", "bikes", "n_bikes"]
    daily = changes.groupBy("state", "day").agg(*[F.sum(c).alias(c) for c in sums])
    until = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = every.join(daily, ["state", "day"], "left").select(
        "day", "state", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in sums]
    )
    return total.select(
        "day",
        "state",
        F.when(F.col("n_weather") > 0, F.col("weather") / F.col("n_weather")).alias("avg_weather"),
        F.when(F.col("n_bikes") > 0, F.col("bikes") / F.col("n_bikes")).alias("avg_bikes"),
        F.col("n_weather").cast("bigint").alias("n_weather"),
        F.col("n_bikes").cast("bigint").alias("n_bikes"),
    )
