"""Comparisons between runs: what moved since the last report, the last saved
capacities or the last load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.format import two_decimals
from placeflow.functions.text import strip_text
from placeflow.operators.bikes import is_json_object, read_bike_snapshot
from placeflow.operators.ordering import last_of

NUMBER = r"(None|[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
#: State, mean temperature, mean capacity and population; the state may hold commas.
REPORT_LINE = rf"(?s)^(.*),{NUMBER},{NUMBER},{NUMBER}$"


def saved_summary(reports: DataFrame) -> DataFrame:
    """(state, prev_avg_weather, prev_avg_bikes, prev_total_pop) of the newest saved
    report. Lines that are no summary line are skipped; of several lines for one
    state the last one counts."""
    newest = reports.orderBy(F.desc("written_at"), F.desc("report_id")).limit(1)
    lines = newest.select(F.posexplode(F.split("body", r"\r?\n")).alias("pos", "line"))

    def part(k: int, kind: str):
        return F.regexp_extract("line", REPORT_LINE, k).try_cast(kind)

    values = lines.where(F.col("line").rlike(REPORT_LINE)).select(
        "pos",
        part(1, "string").alias("state"),
        part(2, "double").alias("prev_avg_weather"),
        part(3, "double").alias("prev_avg_bikes"),
        part(4, "bigint").alias("prev_total_pop"),
    )
    names = ["prev_avg_weather", "prev_avg_bikes", "prev_total_pop"]
    last = values.groupBy("state").agg(F.max_by(F.struct(*names), "pos").alias("last"))
    return last.select("state", *[F.col(f"last.{c}").alias(c) for c in names])


def report_changes(summary: DataFrame, reports: DataFrame) -> DataFrame:
    """Each state's summary beside the one in the newest saved report."""
    now = summary.withColumn("avg_bikes", two_decimals(F.col("avg_bikes")).cast("double"))
    return now.select("state", "avg_weather", "avg_bikes", "total_pop").join(
        saved_summary(reports), "state", "full"
    )


def bike_capacity_drift(labels: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each label's live capacity beside the one in the newest saved JSON object."""
    objects = snapshots.where(is_json_object(F.col("body")))
    newest = objects.orderBy(F.desc("written_at"), F.desc("snapshot_id")).limit(1)
    saved = read_bike_snapshot(newest).groupBy("label").agg(last_of("pos", "value").alias("last"))
    return (
        labels.select("label", F.col("capacity").alias("live_capacity"))
        .join(saved.select("label", F.col("last.value").alias("saved_capacity")), "label", "full")
        .withColumn("drift", F.col("live_capacity") - F.col("saved_capacity"))
    )


def cursor_drift(ranked: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Listed cities that the load cursor misplaces under the current source order.

    'skipped': not stored though its rank is behind the cursor; 'again': stored, and
    to be loaded once more; 'twice': already stored more than once.
    """
    codes = states.select(F.col("id").alias("state_id"), strip_text(F.col("state")).alias("state"))
    stored = (
        cities.join(codes, "state_id")
        .groupBy("city", "state")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    loaded = cities.agg(F.count(F.lit(1))).scalar()
    times = F.size("ids")
    kind = (
        F.when(times >= 2, "twice")
        .when((times == 1) & (F.col("rank") > F.col("loaded")), "again")
        .when((times == 0) & (F.col("rank") <= F.col("loaded")), "skipped")
    )
    return (
        ranked.select("city", "state", "rank")
        .join(stored, ["city", "state"], "left")
        .withColumn("ids", F.coalesce("ids", F.array().cast("array<bigint>")))
        .withColumn("loaded", loaded)
        .select("city", "state", "rank", kind.alias("kind"), "ids")
        .where("kind is not null")
    )
