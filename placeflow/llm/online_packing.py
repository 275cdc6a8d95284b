"""Packing documents into fixed-length token sequences as they stream by.

Each partition keeps a bounded number of open windows. A document's remainder
goes into the open window that it fills best; if it fits into none, the fullest
window is closed and a new one opened. Windows still open at the end of a
partition are merged with those of other partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.common import read, saved, slices, text_column
from placeflow.llm.tokenizer import encoder, vocabulary_path

LENGTH = 2048
OPEN_WINDOWS = 64
#: Partitions whose leftover windows are merged together: 64 partitions leave at
#: most 64 * 64 windows of 2,048 tokens, 32 MB of ids.
FAN_IN = 64
#: A window that is closed with at least so much room takes the head of the
#: document that did not fit, instead of padding.
MIN_CUT = 16

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)


class OpenWindows:
    """Best-fit placement into at most ``limit`` open windows of ``length`` tokens."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self._room: list[tuple[int, int]] = []  # (free tokens, window), ascending

    def place(self, size: int) -> tuple[int, int, int]:
        """(window, offset, tokens taken): all of ``size``, or less if the rest has
        to go elsewhere."""
        at = bisect_left(self._room, (size, -1))
        if at == len(self._room):
            if len(self._room) == self.limit:
                room, window = self._room.pop(0)
                if room >= MIN_CUT:
                    return window, self.length - room, room
            self._room.append((self.length, self.next_id))
            self.next_id += 1
            at = len(self._room) - 1
        room, window = self._room.pop(at)
        if room > size:
            insort(self._room, (room - size, window))
        return window, self.length - room, size

    def open(self) -> set[int]:
        return {window for _, window in self._room}


def pack_online(
    docs: DataFrame,
    vocabulary: str,
    length: int = LENGTH,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = 1,
) -> DataFrame:
    """Pieces of all documents, each at its place in a sequence of ``length`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone. Every id lies in exactly one piece: ``start`` counts the ids of the
    document before the piece, ``ids`` holds the piece as little-endian unsigned
    32-bit integers, and ``offset`` is its place in sequence ``sequence_id``,
    without gaps from 0. Repeated rows are packed each on its own, an empty table
    gives no pieces, and columns other than ``doc_id`` and ``text`` are not read.

    The pieces are written once to the shared checkpoint folder, so that merging
    the leftover windows does not encode the texts again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        part = TaskContext.get().partitionId()
        windows = OpenWindows(length, open_windows, first_id=part << 32)
        held: dict[int, list[tuple]] = {}
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True
            ):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                total, start = len(ids), 0
                while start < total:
                    if total - start >= length:
                        window, offset, size = windows.next_id, 0, length
                        windows.next_id += 1
                    else:
                        window, offset, size = windows.place(total - start)
                    piece = (doc_id, start, size, total, ids[start : start + size].tobytes())
                    held.setdefault(window, []).append((*piece, window, offset))
                    start += size
            still = windows.open()
            for window in [w for w in held if w not in still]:
                rows += held.pop(window)
            yield _pieces(rows, closed=True)
        yield _pieces([row for rows in held.values() for row in rows], closed=False)

    written = saved(
        docs.select("doc_id", text_column().alias("text")).mapInArrow(
            pack, PIECES + ", closed boolean, part bigint"
        ),
        "online-packing",
    )
    merged = (
        written.where("not closed")
        .groupBy((F.col("part") / FAN_IN).cast("bigint").alias("merge_group"))
        .applyInPandas(lambda pdf: merge_leftovers(pdf, length), PIECES)
    )
    return written.where("closed").drop("closed", "part").unionByName(merged)


def _pieces(rows: list[tuple], closed: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
    part = TaskContext.get().partitionId()
    arrays += [pa.array([closed] * len(rows), pa.bool_()), pa.array([part] * len(rows), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, [*names, "closed", "part"])


def merge_leftovers(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Pack the pieces of windows that were left open, longest first.

    All windows may stay open now, and the sequences take over ids of the windows
    that they replace, of which there are at least as many.
    """
    pieces = pieces.sort_values(
        ["length", "doc_id", "start", "sequence_id", "offset"],
        ascending=[False, True, True, True, True],
    )
    old = np.unique(pieces["sequence_id"])
    windows = OpenWindows(length, limit=len(pieces) + 1, first_id=0)
    placed = [windows.place(n) for n in pieces["length"].tolist()]
    if windows.next_id > len(old):  # longest-first needed more windows: keep them as they are
        return pieces[[c.split()[0] for c in PIECES.split(", ")]]
    return pieces.assign(
        sequence_id=[int(old[w]) for w, _, _ in placed], offset=[o for _, o, _ in placed]
    )[[c.split()[0] for c in PIECES.split(", ")]]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return piece_digests(pack_online(read(spark, data_dir, "documents"), vocabulary_path()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
