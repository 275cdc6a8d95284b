"""Mixing sources to target weights by balanced sampling.

Every source gets a number of words to contribute. Documents of a source are then
taken a whole number of times, and one time more for some of them. Which ones is
decided by the cube method: inclusion probabilities move through the null space of
the balancing constraints (number of documents, number of words) until they are 0
or 1, first in cells of each source, then over what the cells leave undecided, and
at last a landing step rounds the two documents that remain.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.common import WORD_PATTERN, read, saved

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Documents of a source that one task balances together.
CELL_ROWS = 20_000

#: Documents of all sizes that a flight leaves for the landing step to choose from.
SPARE = 10

NEARLY = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float):
    """Per source, the words it has and those it should give to the mix.

    ``sizes`` has one row per source with its ``source_size``. The sources, in
    code-point order with null last, take the weights in turn and divide ``share``
    times all words by weight. No source gives more than ``most`` times its words;
    what it can't give is divided among the others. One row per source, so the
    windows hold no more rows than there are sources.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.element_at(cycle, F.pmod(rank - 1, len(weights)) + 1))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in the order of limit per weight. `level` is what a
    # unit of weight gets if exactly the sources before this one are at their limit.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    taken = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", (total - taken) / F.sum("weight").over(rest))
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    rows = rows.withColumn("common", F.max(below).over(everything))
    target = F.coalesce(F.least("most", F.col("common") * F.col("weight")), F.col("most"))
    return rows.select("source", "source_size", target.alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and the sum of chance times size stay
    the same. ``SPARE`` evenly spaced ones are left as they are; of the others, at
    most two remain between."""
    chance = chance.copy()
    draw = random.Random(seed).random
    active: list[int] = []
    open_ = np.flatnonzero((chance > NEARLY) & (chance < 1 - NEARLY)).tolist()
    spare = {len(open_) * k // SPARE for k in range(SPARE)}
    waiting = iter([i for k, i in enumerate(open_) if k not in spare])
    p, s = chance.tolist(), size.tolist()
    while True:
        for i in waiting:
            active.append(i)
            if len(active) == 3:
                break
        if len(active) < 3:
            break
        a, b, c = active
        step = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        moves = [(p[i], d) for i, d in zip(active, step, strict=True) if d]
        up = min((1 - x if d > 0 else x) / abs(d) for x, d in moves)
        down = min((x if d > 0 else 1 - x) / abs(d) for x, d in moves)
        move = up if draw() * (up + down) < down else -down
        for i, d in zip(active, step, strict=True):
            p[i] = min(1.0, max(0.0, p[i] + move * d))
            if p[i] < NEARLY or p[i] > 1 - NEARLY:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last undecided chances so that the words taken stay closest to
    what was expected; of equal choices, the one with fewer documents."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    want = (chance[open_] * size[open_]).sum()
    choices = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
    off = np.abs(choices @ size[open_] - want).round(6)
    chance = chance.copy()
    chance[open_] = choices[np.lexsort((choices.sum(axis=1), off))[0]]
    return chance


def _balanced(pdf: pd.DataFrame, last: bool) -> pd.DataFrame:
    # By size, so that the evenly spaced documents left for landing are of all sizes.
    pdf = pdf.sort_values(["size", "turn", "doc_id"], ascending=[False, True, True])
    pdf = pdf.reset_index(drop=True)
    size = pdf["size"].to_numpy(float)
    chance = fly(pdf["chance"].to_numpy(float), size, int(pdf["turn"].iloc[0]))
    return pdf.assign(chance=land(chance, size) if last else chance)


def mix_copies(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: int = MOST_COPIES,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words). Returns these with
    ``source_size``, ``target`` and ``copies``, from 0 to ``most``. Rows that share
    ``doc_id`` and ``source`` are taken together. Null ids and null sources are
    values like any other; an empty table gives no rows. The choice depends on the
    rows alone, not on how they are partitioned, so reruns agree.
    """
    units = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    targets = source_targets(by_source, weights, share, most)
    targets = targets.join(
        by_source.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s")
    same = F.col("source").eqNullSafe(F.col("of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    turn = F.xxhash64(F.lit("mix"), "doc_id", "source")
    cells = F.greatest(F.ceil(F.col("n") / cell_rows), F.lit(1))
    kinds = (
        "doc_id bigint, source string, size bigint, source_size bigint, target double, "
        "whole bigint, chance double, turn bigint, cell bigint"
    )
    flown = saved(
        units.join(targets.withColumnRenamed("source", "of"), same)
        .withColumn("rate", F.round(rate, 12))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.floor("rate").alias("whole"),
            (F.col("rate") - F.floor("rate")).alias("chance"),
            turn.alias("turn"),
            F.pmod(F.xxhash64(turn), cells).alias("cell"),
        )
        .groupBy("source", "cell")
        .applyInPandas(lambda pdf: _balanced(pdf, last=False), kinds),
        "source-mixing",
    )
    open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = (
        flown.where(open_)
        .groupBy("source")
        .applyInPandas(lambda pdf: _balanced(pdf, last=True), kinds)
    )
    decided = flown.where(~open_).unionByName(landed)
    copies = (F.col("whole") + F.col("chance")).cast("bigint")
    chosen = decided.select(
        F.col("doc_id").alias("unit_id"),
        F.col("source").alias("unit_source"),
        "source_size",
        "target",
        copies.alias("copies"),
    )
    return sizes.join(
        chosen,
        F.col("doc_id").eqNullSafe(F.col("unit_id"))
        & F.col("source").eqNullSafe(F.col("unit_source")),
    ).drop("unit_id", "unit_source")


def word_counts(docs: DataFrame) -> DataFrame:
    """Id, source and number of words of each document; a null text has none."""
    words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("size"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, all columns kept."""
    copies = mix_copies(saved(word_counts(docs), "document-sizes"), **options)
    wanted = (
        copies.where("copies > 0")
        .groupBy(F.col("doc_id").alias("__id"), F.col("source").alias("__source"))
        .agg(F.max("copies").alias("__copies"))
    )
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source"))
    repeated = docs.join(wanted, same).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))
    )
    return repeated.select(*[docs[c] for c in docs.columns])


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 150% of all words, with the
    sources weighing 3, 1, 2 in turn and no document taken more than twice."""
    sizes = saved(word_counts(read(spark, data_dir, "documents")), "document-sizes")
    return mix_copies(sizes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
