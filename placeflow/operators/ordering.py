"""Source-order helpers.

DataFrames are unordered, so every source carries its order as columns
(page_id, row_pos; payload_id, pos; ...). Ranking all rows by that order with a
plain ``row_number().over(Window.orderBy(...))`` would pull the whole table
into one task, so ``add_positions`` range-partitions the rows instead, numbers
them inside each partition and adds the row counts of the partitions before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.session import checkpoint_root

_LOCAL_BITS = (1 << 33) - 1


def add_positions(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add a 1-based position of each row in ``order`` (a unique ordering).

    The sorted, numbered rows are checkpointed once so that the per-partition
    numbering and the partition offsets always describe the same data, even if
    an executor is lost and a stage re-runs.
    """
    checkpoint_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def first_of(*cols: str) -> Column:
    """Smallest struct of the given order columns: the first occurrence."""
    return F.min(F.struct(*cols))


def last_of(*cols: str) -> Column:
    """Largest struct of the given columns: the order columns first, then the
    values carried from the last occurrence."""
    return F.max(F.struct(*cols))
