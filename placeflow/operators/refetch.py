"""What should be fetched again before the next load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.operators.bikes import valid_details
from placeflow.sources.html import CITY_TABLE_CLASS, has_target_table


def stale_network_details(networks: DataFrame, details: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Networks without a valid detail from the last ``max_age_hours`` before the newest
    valid one of all, with the time of their own newest one.

    Age is measured from landed data, not from the clock, so a result can be repeated.
    """
    valid = valid_details(details).groupBy("network_id").agg(F.max("fetched_at").alias("last_valid_at"))
    valid = valid.checkpoint(eager=True)
    due = valid.agg(F.max("last_valid_at") - F.expr(f"interval {int(max_age_hours)} hours")).scalar()
    return (
        networks.select("network_id", "label")
        .join(valid, "network_id", "left")
        .where(F.col("last_valid_at").isNull() | (F.col("last_valid_at") < due))
    )


def lost_pages(pages: DataFrame, records: DataFrame, css_class: str = CITY_TABLE_CLASS) -> DataFrame:
    """Addresses whose newest fetch gives no city record.

    ``has_table`` tells a page whose rows don't parse from one without the table;
    ``good_page_id`` is the newest fetch of the address that does give records.
    """
    good = records.select("page_id").distinct().withColumn("good", F.lit(True))
    fetches = pages.select("page_id", "url", "fetched_at").join(good, "page_id", "left")
    lost = (
        fetches.groupBy("url")
        .agg(
            F.max(F.struct("fetched_at", "page_id", "good")).alias("newest"),
            F.max(F.when(F.col("good"), F.struct("fetched_at", "page_id"))).alias("last_good"),
        )
        .where("newest.good is null")
        .select("url", "newest.page_id", "newest.fetched_at", F.col("last_good.page_id").alias("good_page_id"))
    )
    return lost.join(pages.select("page_id", "html"), "page_id").select(
        "url", "page_id", "fetched_at", has_target_table(F.col("html"), css_class).alias("has_table"), "good_page_id"
    )
