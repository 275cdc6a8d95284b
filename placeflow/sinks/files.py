"""Text sinks: label-to-value JSON objects and the state report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.format import or_none, shortest_float_text, two_decimals

REPORT_HEADER = "State, Average Weather, Average Bikes, Total Population"


def _json_entry(label: Column, value: Column) -> Column:
    """'"label":value' with JSON escaping of the label and JSON number text."""
    obj = F.to_json(F.create_map(label, value))
    return F.substring(obj, 2, F.length(obj) - 2)


def json_object_lines(entries: DataFrame, label: str, value: str, pos: str) -> DataFrame:
    """The lines of one JSON object, keys in ``pos`` order, as (kind, pos, line).

    Each entry is its own line and every line but the first entry starts with
    a comma, so the object is built without knowing which entry is last.
    """
    spark = entries.sparkSession
    body = entries.select(
        F.lit(1).alias("kind"),
        F.col(pos).cast("bigint").alias("pos"),
        F.concat(
            F.when(F.col(pos) == 0, F.lit("  ")).otherwise(F.lit(", ")),
            _json_entry(F.col(label), F.col(value)),
        ).alias("line"),
    )
    edges = spark.range(2).select(
        (F.col("id") * 2).cast("int").alias("kind"),
        F.lit(0).cast("bigint").alias("pos"),
        F.when(F.col("id") == 0, F.lit("{")).otherwise(F.lit("}")).alias("line"),
    )
    return edges.unionByName(body)


def write_json_object(entries: DataFrame, path: str, label: str, value: str, pos: str) -> None:
    """Write one JSON object text file, replacing what is at ``path``.

    One file means one writer task; the rows reach it through a shuffle and an
    external sort, so a large object streams to disk instead of being held in
    memory.
    """
    (
        json_object_lines(entries, label, value, pos)
        .repartition(1)
        .sortWithinPartitions("kind", "pos")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def json_object_body(entries: DataFrame, label: str, value: str, pos: str) -> DataFrame:
    """One row holding the whole JSON object as a string, keys in ``pos`` order.

    A saved object is a single value, so its entries necessarily meet in one
    task; this is meant for label sets the size of a network catalog.
    """
    items = entries.select(F.struct(F.col(pos).alias("p"), _json_entry(F.col(label), F.col(value)).alias("e")).alias("x"))
    return items.agg(
        F.concat(
            F.lit("{\n  "),
            F.array_join(F.transform(F.array_sort(F.collect_list("x")), lambda s: s["e"]), ",\n  "),
            F.lit("\n}"),
        ).alias("body")
    )


def report_lines(summary: DataFrame) -> DataFrame:
    """(line_no, line): the header, then one line per state in code-point order.

    The window runs over one row per state, a set bounded by the state codes.
    """
    spark = summary.sparkSession
    header = spark.range(1).select(F.lit(0).cast("bigint").alias("line_no"), F.lit(REPORT_HEADER).alias("line"))
    lines = summary.select(
        F.row_number().over(Window.orderBy("state")).cast("bigint").alias("line_no"),
        F.concat_ws(
            ",",
            or_none(F.col("state")),
            or_none(shortest_float_text(F.col("avg_weather"))),
            or_none(two_decimals(F.col("avg_bikes"))),
            or_none(F.col("total_pop").cast("string")),
        ).alias("line"),
    )
    return header.unionByName(lines)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report lines as one text file in line order."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)
