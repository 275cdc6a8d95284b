"""Dropping lines that many documents share, such as menus and notices.

Distinct lines are counted in shards. Each shard builds a minimal perfect hash
over its distinct line hashes; the hash numbers an array of fingerprints and an
array of document counts, so that a line costs a few bytes and no string is kept,
shuffled or joined. Documents are handled in buckets: a bucket asks each shard
about its distinct lines once, however often they occur in it, and gets back those
that are too frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeflow.llm.common import (
    BUCKET,
    PACKETS,
    bucketed,
    mix64,
    packets,
    raw_texts,
    read,
    unpack,
)

MIN_DOCUMENTS = 10


class MinimalPerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1 in about three bits a key.

    Level by level, keys that fall alone on a bit are placed there; the others go
    on to the next level. A key's number is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray, bits_per_key: float = 2.0):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = max(64, int(bits_per_key * len(keys)))
            at = self._position(keys, len(self.levels), size)
            taken = np.bincount(at, minlength=size)
            alone = taken == 1
            ranks = placed + np.concatenate([[0], np.cumsum(self._words(alone))])
            self.levels.append((size, np.packbits(alone, bitorder="little"), ranks))
            placed += int(alone.sum())
            keys = keys[~alone[at]]
        self.size = placed

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return (mix64(keys ^ seed) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _words(bits: np.ndarray) -> np.ndarray:
        """Set bits in each run of 64, for ranks."""
        return np.add.reduceat(bits.astype(np.int64), np.arange(0, len(bits), 64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key outside the set, any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, bits, ranks) in enumerate(self.levels):
            at = self._position(keys[left], level, size)
            hit = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            spots = at[hit]
            first = spots >> 6 << 6
            padded = np.concatenate([bits, np.zeros(8, np.uint8)])
            word = padded[(first[:, None] >> 3) + np.arange(8)].copy().view("<u8")[:, 0]
            below = word & ((np.uint64(1) << (spots & 63).astype(np.uint64)) - np.uint64(1))
            found[left[hit]] = ranks[spots >> 6] + np.bitwise_count(below)
            left = left[~hit]
        return found


class LineCounts:
    """In how many documents each distinct line of a shard occurs, without lines."""

    def __init__(self, hashes: list[np.ndarray], counts: list[np.ndarray]):
        every = np.concatenate(hashes)
        distinct = np.unique(every)
        self.index = MinimalPerfectHash(distinct)
        self.fingerprints = np.zeros(len(distinct), np.uint32)
        self.fingerprints[self.index.number(distinct)] = self.fingerprint(distinct)
        totals = np.bincount(
            self.index.number(every), np.concatenate(counts), minlength=len(distinct)
        )
        self.counts = np.minimum(totals, 2**32 - 1).astype(np.uint32)

    @staticmethod
    def fingerprint(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.uint32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Documents that hold each line; 0 for a line that was never counted."""
        at = self.index.number(hashes)
        known = (at >= 0) & (self.fingerprints[at] == self.fingerprint(hashes))
        return np.where(known, self.counts[at], 0)


def line_hashes(lines: list[bytes], least_chars: int) -> list[int | None]:
    """Hash of each line's key: stripped, A-Z in lower case; None if the key has
    fewer than ``least_chars`` characters."""
    keys = [line.strip().lower() for line in lines]
    return [
        xxhash.xxh3_64_intdigest(k)
        if len(k) >= least_chars and (least_chars <= 1 or len(k.decode()) >= least_chars)
        else None
        for k in keys
    ]


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, least_chars: int = 1
) -> DataFrame:
    """The documents without the lines that at least ``min_documents`` of them hold.

    Lines are compared by their key: without white space at both ends and with A-Z
    in lower case. Keys of fewer than ``least_chars`` characters are never dropped.
    All columns stay; ``text`` holds the remaining lines, ``n_lines`` the number of
    lines before and ``n_dropped`` of those dropped (columns of these two names are
    replaced). A null or empty text counts as one empty line and comes back empty.
    A repeated row counts as a document of its own. An empty table gives no rows.
    """
    if least_chars < 1:
        raise ValueError("an empty key cannot be told from a blank line")
    rows, shards = bucketed(docs.drop("n_lines", "n_dropped"))

    def ask(table: pa.Table) -> pa.Table:
        seen = [
            np.fromiter({h for h in line_hashes(t.split(b"\n"), least_chars) if h is not None}, "u8")
            for t in raw_texts(table.column("text").combine_chunks())
        ]
        hashes, counts = np.unique(np.concatenate(seen), return_counts=True)
        return packets(table.column(BUCKET)[0].as_py(), hashes, counts, shards)

    def answer(table: pa.Table) -> pa.Table:
        hashes = unpack(table.column("hashes"), "<u8")
        known = LineCounts(hashes, unpack(table.column("counts"), "<u4"))
        frequent = [h[known.of(h) >= min_documents].tobytes() for h in hashes]
        table = table.set_column(2, "hashes", pa.array(frequent, pa.binary()))
        return table.set_column(3, "counts", pa.nulls(len(frequent), pa.binary()))

    def drop(table: pa.Table, answers: pa.Table) -> pa.Table:
        frequent = {h for part in unpack(answers.column("hashes"), "<u8") for h in part.tolist()}
        texts, n_lines, n_dropped = [], [], []
        for text in raw_texts(table.column("text").combine_chunks()):
            lines = text.split(b"\n")
            hashes = line_hashes(lines, least_chars)
            kept = [x for x, h in zip(lines, hashes, strict=True) if h not in frequent]
            texts.append(b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        at = table.column_names.index("text")
        table = table.set_column(at, "text", pa.array(texts, pa.binary()).cast(pa.string()))
        table = table.append_column("n_lines", pa.array(n_lines, pa.int64()))
        return table.append_column("n_dropped", pa.array(n_dropped, pa.int64())).drop([BUCKET])

    answers = (
        rows.groupBy(BUCKET)
        .applyInArrow(ask, PACKETS)
        .groupBy("shard")
        .applyInArrow(answer, PACKETS)
        .where(F.length("hashes") > 0)
    )
    result = T.StructType(
        [*docs.drop("n_lines", "n_dropped").schema.fields]
        + [T.StructField(c, T.LongType()) for c in ("n_lines", "n_dropped")]
    )
    return rows.groupBy(BUCKET).cogroup(answers.groupBy("bucket")).applyInArrow(drop, result)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping the lines shared by ten or more documents leaves of each one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
