"""The trie of conversation prefixes: which conversations begin alike, and how far.

Most prefixes belong to one conversation only. A count-min sketch finds them without a
shuffle: it never counts too few, so a prefix that it counts once is in no other
conversation, and its node is finished where it is. Only prefixes that may be shared are
grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.llm.common import PACKETS, WORD_PATTERN, map_rows, packets, saved, unpack

#: Rows of the sketch, and the most cells that a row has. The sketch reaches every task as
#: one bit for each cell, 12 MB at most. Beyond about as many prefixes as a row has cells,
#: more of them are grouped for nothing; results stay the same.
SKETCH_ROWS, MOST_CELLS = 3, 2**25
#: Counted cells that one group adds up at a time, about.
SHARD_CELLS = 2**20

PATHS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("words", pa.int64()),
        ("last", pa.bool_()),
    ]
)


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's prefixes, from the empty one to the whole.

    ``node`` is a digest of all turns of the prefix, ``parent`` that of the prefix without
    its last turn, ``words`` counts the words of that turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        "turn",
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("said"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("words"),
        F.lit(1).alias("given"),
    )
    nothing = [F.lit(None).cast("bigint"), F.lit(None).cast("binary"), F.lit(0).cast("bigint"), F.lit(0)]
    rows = said.union(conversations.select("conv_id", *nothing).distinct())

    def walk(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, found in groupby(rows, lambda row: row["conv_id"]):
            here = {"conv_id": conversation, "depth": 0, "node": bytes(16), "parent": None, "words": 0}
            for row in found:
                if row["given"]:
                    yield {**here, "last": False}
                    node = blake2b(here["node"] + row["said"], digest_size=16).digest()
                    here = {"conv_id": conversation, "depth": here["depth"] + 1, "node": node,
                            "parent": here["node"], "words": row["words"]}
            yield {**here, "last": True}

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said")
    return map_rows(in_order, PATHS, walk)


def _cells(digests: list[bytes], width: int) -> np.ndarray:
    """The cells of some prefixes in each row of the sketch; rows lie one after another."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    cells = (halves[:, 0] + rows * (halves[:, 1] | np.uint64(1))) & np.uint64(width - 1)
    return cells + rows * np.uint64(width)


def shared_cells(paths: DataFrame, width: int, shards: int) -> np.ndarray:
    """One bit for each cell of a count-min sketch of all prefixes: counted twice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.unique(_cells(batch.column("node").to_pylist(), width), return_counts=True)
                yield from packets(0, *cells, shards).to_batches()

    def add(table: pa.Table) -> pa.Table:
        cells = np.concatenate(unpack(table.column("hashes"), "<u8")) // np.uint64(shards)
        counts = np.concatenate(unpack(table.column("counts"), "<u4"))
        found = np.bincount(cells.astype(np.int64), counts, -(-SKETCH_ROWS * width // shards)) > 1
        return pa.table({"shard": table.column("shard")[:1], "bits": pa.array([np.packbits(found).tobytes()])})

    shared = np.zeros(SKETCH_ROWS * width, bool)
    counted = paths.select("node").mapInArrow(count, PACKETS).groupBy("shard")
    for row in counted.applyInArrow(add, "shard int, bits binary").toLocalIterator():
        part = shared[row.shard :: shards]
        part[:] = np.unpackbits(np.frombuffer(row.bits, np.uint8), count=len(part))
    return np.packbits(shared)


def screened_paths(paths: DataFrame) -> DataFrame:
    """Paths with ``shared`` and ``parent_shared``: whether other conversations may have
    the same prefix, or the same parent. False is certain."""
    n = max(paths.count(), 1)
    width = min(MOST_CELLS, 1 << (4 * n - 1).bit_length())
    bits = paths.sparkSession.sparkContext.broadcast(
        shared_cells(paths, width, -(-SKETCH_ROWS * n // SHARD_CELLS))
    )

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shared(digests: list[bytes]) -> pa.Array:
            cells = _cells(digests, width)
            found = bits.value[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1
            return pa.array(found.all(axis=0))

        for batch in batches:
            parents = [x or bytes(16) for x in batch.column("parent").to_pylist()]
            flags = [shared(batch.column("node").to_pylist()), shared(parents)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *flags], [*batch.schema.names, "shared", "parent_shared"]
            )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema.fields)
    return paths.mapInArrow(screen, f"{kinds}, shared boolean, parent_shared boolean")


def _shared_nodes(paths: DataFrame) -> DataFrame:
    """Nodes of prefixes that may be shared, each counted exactly.

    What a node adds to the totals of the nodes above it is added to the path of its
    smallest conversation, which leads through all of them; totals along each path are then
    summed by node.
    """
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("last").cast("bigint")).alias("n_ends"),
        F.max("words").alias("words"),
    )
    added = nodes.select(
        "conv_id",
        "depth",
        F.lit(1).alias("first"),
        (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = upwards.rowsBetween(Window.unboundedPreceding, 0)
    # A path that goes on where no other conversation does ends in a leaf of its own.
    tail = (F.lag("depth").over(upwards).isNull() & ~F.col("last")).cast("bigint")
    along = (
        paths.select("conv_id", "depth", "node", "last")
        .join(added, ["conv_id", "depth"], "left")
        .withColumn("tail", tail)
        .select(
            "node",
            (F.col("tail") + F.coalesce(F.lag("first").over(upwards), F.lit(0))).alias("children"),
            F.sum(F.col("tail") + F.coalesce("leaf", F.lit(0))).over(so_far).alias("leaves"),
            F.sum(F.coalesce("saved", F.lit(0))).over(so_far).alias("saved"),
        )
    )
    totals = along.groupBy("node").agg(
        F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    return nodes.join(totals, "node")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' turns, and which conversations end at its nodes.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns follow
    each other by ``turn`` (nulls first; equal ones in a fixed order). A null role or text
    counts as empty. ``conversations`` (conv_id) may name some that have no turns.

    A node is a distinct sequence of first turns; the root is the empty one. Nodes: node,
    conv_id (smallest that begins so), depth, parent_conv_id, n_convs, n_ends, n_children,
    n_leaves (childless nodes at or below it) and saved_tokens (words that need not be
    read again if each node at or below it is read once). Ends: node, conv_id and whether
    the node is ``shared``. Empty tables give no rows.
    """
    named = turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = saved(conversation_paths(turns, named), "conversation-paths")
    paths = saved(screened_paths(paths), "screened-paths")
    nodes = saved(_shared_nodes(paths.where("shared")), "shared-prefixes")

    counts = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    single = paths.where("not shared").select(
        "node", "conv_id", "depth", "parent", "parent_shared",
        one.alias("n_convs"),
        F.col("last").cast("bigint").alias("n_ends"),
        (~F.col("last")).cast("bigint").alias("n_children"),
        one.alias("n_leaves"),
        none.alias("saved_tokens"),
    )

    def under(rows: DataFrame, parent: str) -> DataFrame:
        return rows.select("node", "conv_id", "depth", F.expr(parent).alias("parent_conv_id"), *counts)

    columns = ["node", "conv_id", "depth", "parent", *counts]
    below = nodes.select(*columns).union(single.where("parent_shared").select(*columns))
    # Parents of many nodes make large join partitions, which adaptive execution splits.
    # The root, the largest of them, needs no join. A parent that isn't shared belongs to
    # the conversation itself.
    parents = nodes.where("depth > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    smallest = paths.agg(F.min("conv_id")).scalar()
    top = below.where("depth <= 1").withColumn("smallest", smallest)
    trie = (
        under(single.where("not parent_shared and depth > 0"), "conv_id")
        .union(under(top, "if(depth = 1, smallest, null)"))
        .union(under(below.where("depth > 1").join(parents, "parent", "left"), "coalesce(parent_conv_id, conv_id)"))
        .union(under(single.where("not parent_shared and depth = 0"), "cast(null as bigint)"))
    )
    return trie, paths.where("last").select("node", "conv_id", "shared")
