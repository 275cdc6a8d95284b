"""Saved text reports as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.operators.drift import NUMBER
from placeflow.sinks.files import REPORT_HEADER

#: State, mean temperature, mean capacity and population; the state may hold commas.
_LINE = rf"(?s)^(.*),{NUMBER},{NUMBER},([+-]?[0-9]+)$"


def checked_reports(reports: DataFrame) -> DataFrame:
    """Reports with their ``lines`` after the header, and why a report is refused, if so:
    'cut_off' (no line end at the end), 'bad_header' or 'bad_line'."""
    lines = F.split("body", "\n")
    inner = F.slice("_all", 2, F.greatest(F.size("_all") - 2, F.lit(0)))
    reason = (
        F.when(~F.col("body").endswith("\n"), "cut_off")
        .when(F.get("_all", 0) != REPORT_HEADER, "bad_header")
        .when(F.exists("lines", lambda line: ~line.rlike(_LINE)), "bad_line")
    )
    return reports.withColumn("_all", lines).withColumn("lines", inner).withColumn("reason", reason).drop("_all")


def report_history(checked: DataFrame) -> DataFrame:
    """One row per accepted report and state, with the change since the state's row in the
    report before. Of equal reports only the first one written counts; of several lines for
    one state, the last."""
    accepted = checked.where("reason is null")
    first = accepted.groupBy(F.sha2("body", 256)).agg(F.min(F.struct("written_at", "report_id")).alias("f"))
    rows = accepted.join(first.select("f.report_id"), "report_id", "left_semi").select(
        "report_id", "written_at", F.posexplode("lines").alias("pos", "line")
    )

    def part(k: int, kind: str) -> Column:
        return F.regexp_extract("line", _LINE, k).try_cast(kind)

    values = F.struct(
        "pos", part(2, "double").alias("avg_weather"), part(3, "double").alias("avg_bikes"),
        part(4, "bigint").alias("total_pop"),
    )
    last = rows.groupBy("report_id", "written_at", part(1, "string").alias("state")).agg(F.max(values).alias("v"))
    in_order = Window.partitionBy("state").orderBy("written_at", "report_id")
    return last.select("report_id", "written_at", "state", "v.avg_weather", "v.avg_bikes", "v.total_pop").withColumn(
        "pop_change", F.col("total_pop") - F.lag("total_pop").over(in_order)
    )
