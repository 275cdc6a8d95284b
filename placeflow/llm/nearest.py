"""Nearest vectors by a forest of sorted hash strings.

Each tree hashes a vector to a string of 64 bits, one for each side of a random
hyperplane, and keeps the strings sorted. A query descends in every tree to the
vectors that share its longest prefix; then all trees ascend together, one bit at a
time, until the prefixes cover enough candidates. These are compared exactly. How long
a prefix is needed thus follows the data: dense regions use long ones, sparse regions
short ones.

Vectors are dealt out to blocks of bounded size, each with a forest of its own, and
queries to chunks; every task searches one block for one chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.common import read

NEAREST = 10
TREES = 16
BLOCK = 8192
QUERY_CHUNK = 4096
#: Candidates, counted once per tree, at which the ascent stops: this share of the
#: block for every tree.
CANDIDATE_SHARE = 0.06


class HashPrefixForest:
    """Sorted hash strings of a set of vectors, and candidates for queries."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.planes = draw.standard_normal((trees, vectors.shape[1], 64))
        # Centring makes the hyperplanes cut through the middle of the data.
        self.centre = vectors.mean(axis=0)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One 64-bit string per tree (row) and vector (column)."""
        weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        sides = [(vectors - self.centre) @ p > 0 for p in self.planes]
        return np.stack([np.where(s, weights, np.uint64(0)).sum(axis=1) for s in sides])

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query, the vectors under the longest prefix length at which all
        trees together cover at least ``enough`` of them (or everything)."""
        strings = self.strings(queries)
        shape = strings.shape
        low, high = np.zeros(shape, np.int64), np.full(shape, self.order.shape[1])
        waiting = np.ones(shape[1], bool)
        for length in range(64, 0, -1):
            rest = np.uint64((1 << (64 - length)) - 1)
            at = np.flatnonzero(waiting)
            for tree, row in enumerate(self.sorted):
                begin = strings[tree, at] & ~rest
                low[tree, at] = np.searchsorted(row, begin, side="left")
                high[tree, at] = np.searchsorted(row, begin | rest, side="right")
            waiting[at] = (high[:, at] - low[:, at]).sum(axis=0) < enough
            if not waiting.any():
                break
        low[:, waiting], high[:, waiting] = 0, self.order.shape[1]
        return [
            np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.order, lo, hi, strict=True)]))
            for lo, hi in zip(low.T, high.T, strict=True)
        ]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all of them zero."""
    wrong = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return vectors.where(
        F.col("vec_id").isNotNull() & ~wrong & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEAREST,
    block: int = BLOCK,
    trees: int = TREES,
    share: float = CANDIDATE_SHARE,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller id. A row
    is never its own neighbour. Vectors that are null, all zero or have a null or
    non-finite component take no part, and only vectors of equal length are compared.
    Repeated ids count once. Fewer than ``k`` candidates are all returned, an empty
    table gives no rows, and other columns are not read.
    """
    base, asked = usable(vectors), usable(queries)
    blocks = max(1, -(-base.count() // block))
    chunks = max(1, -(-asked.count() // QUERY_CHUNK))

    def deal(rows: DataFrame, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        return rows.select(
            "vec_id",
            "embedding",
            F.size("embedding").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name),
        )

    keys = ["length", "block", "chunk"]
    base = deal(base, blocks, "block", chunks, "chunk")
    asked = deal(asked, chunks, "chunk", blocks, "block")

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        return flat.reshape(table.num_rows, -1)

    def search(have: pa.Table, want: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if have.num_rows and want.num_rows:
            ids, first = np.unique(have.column("vec_id").to_numpy(), return_index=True)
            points, targets = matrix(have)[first], matrix(want)
            forest = HashPrefixForest(points, trees)
            enough = max(100 * k, int(share * trees * len(ids)))
            for query, target, near in zip(
                want.column("vec_id").to_pylist(),
                targets,
                forest.candidates(targets, enough),
                strict=True,
            ):
                near = near[ids[near] != query]
                apart = np.sqrt(((points[near] - target) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], apart))[:k]
                found.append((np.full(len(best), query), ids[near][best], apart[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
        return pa.table(arrays, names=["query_id", "vec_id", "score"])

    found = (
        base.groupBy(*keys)
        .cogroup(asked.dropDuplicates(["vec_id", "block"]).groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all embeddings."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
