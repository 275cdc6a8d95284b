"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

Documents with equal sets are one from the start. The least values of many universal
hash functions make up a signature; documents that agree on a band of it meet at one
member of their bucket, and links whose signatures are too far apart are dropped.
What hangs together then is a family. Large families are first split by their rare
shingles, which keeps similar documents together and parts those that only share a
template. Inside each family the full sets are compared, so that every link is exact
and none inside it is missed. Families that are still large are cut into blocks, and
each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.common import mix64, raw_texts, read, saved, slices
from placeflow.llm.components import connected_components

WORDS = 5
SIMILAR_PERCENT = 85
#: Minima in a band, and how often bands may miss a pair that is just similar enough.
BAND_ROWS, MISSED = 5, 5.2e-7
#: Share of equal minima that a link to a bucket's meeting point needs. It is far
#: below the final similarity, since two similar documents may meet at a third one.
MEETING_SHARE = 0.4
#: Documents of a family that are compared in one task.
BLOCK = 2048
#: Bits that tell most documents outside all families from their members.
FILTER_BITS = 2**24
#: Counters that tell rare shingles from frequent ones, shared by many shingles each.
RARITY_BINS = 2**18


def bands_for(percent: int) -> int:
    """Bands that a pair of this similarity needs: 25 for 85 percent, 37 for 80."""
    agree = min((percent / 100) ** BAND_ROWS, 1 - MISSED)
    return math.ceil(math.log(MISSED) / math.log1p(-agree))


def hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of the universal hash functions, the same in every task."""
    draw = np.random.default_rng(20240229)
    factors = draw.integers(0, 2**63, bands * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, draw.integers(0, 2**63, bands * BAND_ROWS, np.uint64)


class _WordHashes(dict):
    """Hash of each word, computed once while the word stays in memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: bytes, hashes: dict[bytes, int], width: int = WORDS) -> np.ndarray:
    """Distinct hashes of the runs of ``width`` words of a text, A-Z in lower case.

    A text of fewer words gives a single one for all of them; one without words none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(ids) - width + 1)
    total = np.full(runs, min(len(ids), width), np.uint64)
    for k in range(min(width, len(ids))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + runs]
    return np.unique(mix64(total))


def signatures(sets: list[np.ndarray], factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over each (non-empty) set."""
    every = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found = np.empty((len(factors), len(sets)), np.uint64)
    value = np.empty_like(every)
    for k, (a, b) in enumerate(zip(factors, offsets, strict=True)):
        np.multiply(every, a, out=value)
        np.add(value, b, out=value)
        found[k] = np.minimum.reduceat(value, starts)
    return found.T


FEATURES = (
    "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, "
    "bands array<bigint>, signature binary"
)


def features(docs: DataFrame, n_bands: int) -> DataFrame:
    """Size, fingerprint, band keys and signature of each document's shingle set."""
    factors, offsets = hash_functions(n_bands)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches):
            sets = [shingles(t, hashes) for t in raw_texts(batch.column("text"))]
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            short: list = [None] * len(sets)
            if full:
                least = signatures([sets[k] for k in full], factors, offsets)
                keys = np.zeros((len(full), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
                for r in range(BAND_ROWS):
                    keys = mix64(keys ^ least[:, r::BAND_ROWS]) + np.uint64(r)
                top = (least >> np.uint64(48)).astype("<u2")
                for row, k in enumerate(full):
                    bands[k] = keys[row].view(np.int64)
                    short[k] = top[row].tobytes()
            # The least values are small numbers; their low bits tell them apart better.
            sums = [int(mix64(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets]
            xors = [int(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(xors, np.uint64).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(short, pa.binary()),
                ],
                [c.split()[0] for c in FEATURES.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(describe, FEATURES)


def meeting_links(found: DataFrame) -> DataFrame:
    """Links (a, b) from each document to a chosen one of every bucket it is in.

    The chosen one differs from band to band. A bucket of n documents gives n - 1
    links, whatever its size. Links between clearly different signatures are dropped.
    """
    rows = found.select("doc_id", F.explode("bands").alias("band"))
    first = F.min(F.struct(F.xxhash64("band", "doc_id").alias("turn"), "doc_id"))
    centres = (
        rows.groupBy(F.col("band").alias("bucket"))
        .agg(first["doc_id"].alias("centre"), F.count("*").alias("n"))
        .where("n > 1")
    )
    links = (
        rows.join(centres, F.col("band") == F.col("bucket"))
        .where("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )
    of = {c: found.select(F.col("doc_id").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab"}

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(
                    batch.num_rows, -1
                )
                for c in ("sa", "sb")
            )
            near = (one == two).mean(axis=1) >= MEETING_SHARE
            yield batch.select(["a", "b"]).filter(pa.array(near))

    pairs = links.join(of["a"], "a").join(of["b"], "b").select("a", "b", "sa", "sb")
    return pairs.mapInArrow(verify, "a bigint, b bigint")


def exact_links(sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) of similar sets, as many as connect all that hang together.

    With ``side``, only sets of different sides are compared.
    """
    order = np.argsort([-len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    kinds, every = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sides = None if side is None else side[order]
    group = np.arange(len(sets))
    marked = np.zeros(len(kinds), bool)
    found = []
    for i in range(len(order) - 1):
        # Sets are sorted by size: only those up to `last` can be similar enough.
        last = int(np.searchsorted(-sizes, -sizes[i] * percent / 100, side="right"))
        open_ = group[i + 1 : last] != group[i]
        if sides is not None:
            open_ &= sides[i + 1 : last] != sides[i]
        if not open_.any():
            continue
        own = every[starts[i] : starts[i + 1]]
        marked[own] = True
        hits = marked[every[starts[i + 1] : starts[last]]]
        shared = np.add.reduceat(hits, starts[i + 1 : last] - starts[i + 1], dtype=np.int64)
        marked[own] = False
        union = sizes[i] + sizes[i + 1 : last] - shared
        for j in np.flatnonzero(open_ & (100 * shared >= percent * union)) + i + 1:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(order[i]), int(order[j])))
    return found


def likely_members(docs: DataFrame, families: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all members of a family, and of some other documents.

    Most documents belong to no family, and this spares their texts the shuffle of the
    join that follows. Each member sets one bit of FILTER_BITS; that bounds what is
    broadcast, whatever the number of documents. The fuller the bits, the more others pass.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    marks = (
        families.select(place("node").alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(bit).alias("marks"))
    )
    return (
        docs.select("doc_id", "text", place("doc_id").alias("place"))
        .join(F.broadcast(marks), F.shiftright("place", 6) == F.col("word"))
        .where(F.getbit("marks", (F.col("place") % 64).cast("int")) == 1)
        .select("doc_id", "text")
    )


def _add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, with the packed hashes of its shingles."""
    hashes = _WordHashes()
    for batch in slices(batches):
        sets = [shingles(t, hashes).tobytes() for t in raw_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"]
        )


def rarest(ids: np.ndarray, often: np.ndarray, percent: int) -> np.ndarray:
    """So many of the rarest of a set's sorted shingles that any set with ``percent`` of the
    union in common has one of them among its own rarest.

    A similar set shares at least ``percent`` of this one, so it can lack all but the last of
    these. That holds for every order that is the same for all sets, however rough ``often`` is.
    """
    kept = len(ids) - -(-percent * len(ids) // 100) + 1
    return ids[np.argsort(often[ids % np.uint64(len(often))], kind="stable")[:kept]]


def split_by_rare_shingles(
    docs: DataFrame, families: DataFrame, percent: int, block: int
) -> DataFrame:
    """The families (node, component), with those of more than ``block`` members split
    into smaller ones. Similar documents stay together; members that can have no similar
    one are left out."""
    sizes = families.groupBy(F.col("component").alias("family")).agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > block).select("family")
    members = saved(families.join(large, F.col("component") == F.col("family")), "large-families")
    if members.isEmpty():
        return families
    sets = saved(
        likely_members(docs, members)
        .join(members, F.col("doc_id") == F.col("node"))
        .select("doc_id", "family", "text")
        .mapInArrow(_add_shingles, "doc_id bigint, family bigint, shingles binary"),
        "large-family-shingles",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BINS, np.int64)
        for batch in slices(batches):
            ids = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            total += np.bincount((ids % np.uint64(RARITY_BINS)).astype(np.int64), minlength=RARITY_BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    counts = sets.select("shingles").mapInArrow(count, "bin bigint, n bigint")
    table = counts.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(RARITY_BINS, np.int64)
    often[table.column("bin").to_numpy()] = table.column("n").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(often)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            family = mix64(batch.column("family").to_numpy().view(np.uint64))
            rare = [
                mix64(rarest(np.frombuffer(x, np.uint64), shared.value, percent) ^ f).view(np.int64)
                for x, f in zip(batch.column("shingles").to_pylist(), family, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "rare"]
            )

    rare = saved(sets.mapInArrow(select, "doc_id bigint, rare array<bigint>"), "rare-shingles")
    rows = rare.select("doc_id", F.explode("rare").alias("shingle"))
    least = rows.groupBy(F.col("shingle").alias("of")).agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
    )
    links = rows.join(least.where("a < last"), F.col("shingle") == F.col("of")).select(
        "a", F.col("doc_id").alias("b")
    )
    others = families.join(large, F.col("component") == F.col("family"), "left_anti")
    return saved(others.unionByName(connected_components(links)), "families")


def family_links(docs: DataFrame, families: DataFrame, percent: int, block: int) -> DataFrame:
    """Exact links between the members (node, component) of each family."""
    sizes = families.groupBy(F.col("component").alias("family")).agg(F.count("*").alias("n"))
    total = families.count()
    blocks = F.ceil(F.col("n") / block).cast("int")
    members = (
        families.join(sizes, F.col("component") == F.col("family"))
        .withColumn("blocks", blocks)
        .select(
            F.col("node").alias("member"),
            "family",
            "blocks",
            F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
        )
    )

    rows = (
        likely_members(docs, families)
        .join(members, F.col("doc_id") == F.col("member"))
        .select("doc_id", "family", "blocks", "block", "text")
        .mapInArrow(
            _add_shingles, "doc_id bigint, family bigint, blocks int, block int, shingles binary"
        )
    )
    # Each pair of blocks of a large family is a cell; small families share cells.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = rows.select("*", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    shared_cell = F.pmod(F.xxhash64("family"), F.lit(max(1, total // block)))
    cell = F.when(F.col("blocks") == 1, shared_cell).otherwise(F.xxhash64("family", "low", "high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        keys = np.stack([table.column(c).to_numpy() for c in ("family", "low", "high")])
        block_of = table.column("block").to_numpy()
        order = np.lexsort((ids, *keys))
        changes = np.flatnonzero((np.diff(keys[:, order], axis=1) != 0).any(axis=0)) + 1
        texts = table.column("shingles").combine_chunks()
        links: list[tuple[int, int]] = []
        for rows_ in np.split(order, changes):
            rows_ = rows_[np.concatenate([[True], np.diff(ids[rows_]) != 0])]
            if len(rows_) < 2:
                continue
            sets = [np.frombuffer(texts[int(k)].as_py(), np.uint64) for k in rows_]
            across = keys[1, rows_[0]] != keys[2, rows_[0]]
            found = exact_links(sets, block_of[rows_] if across else None, percent)
            links += [(int(ids[rows_[i]]), int(ids[rows_[j]])) for i, j in found]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (
        rows.withColumn("cell", cell)
        .select("cell", "doc_id", "family", "low", "high", "block", "shingles")
        .groupBy("cell")
        .applyInArrow(compare, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, block: int = BLOCK
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the smallest id that
    links lead to; ``kept`` marks that document. Texts without words are linked with
    nothing. Rows that share an id count as one document; a row without an id is
    never linked and always kept. An empty table gives no rows.
    """
    found = saved(features(docs, bands_for(percent)), "near-duplicate-features")
    sets = ["n_shingles", "set_sum", "set_xor"]
    full = found.where("n_shingles > 0 and doc_id is not null")
    classes = saved(full.groupBy(*sets).agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = full.join(
        classes.select([F.col(c).alias(f"of_{c}") for c in sets] + ["first"]),
        (F.col("doc_id") == F.col("first")) & (F.col("set_sum") == F.col("of_set_sum")),
    ).dropDuplicates(["doc_id"])
    firsts = saved(firsts.select("doc_id", "bands", "signature"), "distinct-sets")
    families = saved(connected_components(meeting_links(firsts)), "families")
    named = docs.where("doc_id is not null")
    families = split_by_rare_shingles(named, families, percent, block)
    links = family_links(named, families, percent, block)
    components = connected_components(links)
    roots = classes.join(components, F.col("first") == F.col("node"), "left").select(
        *[F.col(c).alias(f"of_{c}") for c in sets],
        F.coalesce("component", "first").alias("root"),
    )
    same = [F.col(c) == F.col(f"of_{c}") for c in sets]
    root = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (
        found.select("doc_id", *sets)
        .join(roots, same, "left")
        .select("doc_id", "n_shingles", root.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over all whole texts."""
    return near_duplicates(read(spark, data_dir, "documents"))
