"""Declared schemas of the landed inputs and the stored tables.

Nothing is inferred: every read names its schema, so a malformed file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CITY_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_PAYLOADS = T.StructType(
    [
        T.StructField("network_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BIKE_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SAVED_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STATES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("bikes", T.LongType()),
        T.StructField("pop", T.LongType()),
        T.StructField("temp_f", T.DoubleType()),
    ]
)

CITY_COLUMNS = [f.name for f in CITIES.fields]

# Landed and stored tables by the file name they are kept under.
TABLES = {
    "city_pages": CITY_PAGES,
    "relisted_pages": CITY_PAGES,
    "saved_reports": SAVED_REPORTS,
    "weather_payloads": WEATHER_PAYLOADS,
    "catalog_payloads": CATALOG_PAYLOADS,
    "detail_payloads": DETAIL_PAYLOADS,
    "bike_snapshot": BIKE_SNAPSHOT,
    "states": STATES,
    "city_bike": CITIES,
}
