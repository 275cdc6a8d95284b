"""Packed token-id matrices for training, with little padding.

Documents are packed in pools of a bounded number of tokens by best-fit
decreasing: pieces go from the longest to the shortest into the sequence that
they fill best, which a segment tree over free capacities finds in log(length)
steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from placeflow.llm.common import read, slices, text_column
from placeflow.llm.tokenizer import encoder, vocabulary_path

LENGTH = 2048
#: Tokens packed together: 4,096 sequences, 16 MB of ids in a task.
POOL_TOKENS = 2**23

SEQUENCES = (
    "sequence_id bigint, n_tokens int, input_ids binary, cu_seqlens array<int>, "
    "position_ids binary, doc_ids array<bigint>, starts array<bigint>"
)


class CapacityTree:
    """Sequences by free capacity, in a segment tree that counts those below each
    node; finds the least capacity that is large enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.bins[capacity].append(sequence)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the tightest fit, or None."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.bins[capacity].pop()


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of the pieces of each sequence; no size may exceed ``length``."""
    tree, packed = CapacityTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            found = length, len(packed)
            packed.append([])
        capacity, sequence = found
        packed[sequence].append(i)
        if capacity > sizes[i]:
            tree.add(capacity - sizes[i], sequence)
    return packed


def pack_matrices(
    docs: DataFrame,
    vocabulary: str,
    length: int = LENGTH,
    end_id: int = 1,
    pad_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """One row per packed sequence, a row of the training matrix.

    A document is its token ids and ``end_id`` (for a null or empty text, that id
    alone). Documents of more than ``length`` ids are split into full pieces and a
    rest, without losing an id. ``input_ids`` holds ``length`` little-endian
    unsigned integers, of 16 bits if the vocabulary allows it, else of 32;
    places from ``n_tokens`` on hold ``pad_id``. ``cu_seqlens`` has the cumulative
    lengths of the pieces, from 0 to ``n_tokens``; ``position_ids`` (16 or 32 bits
    by ``length``) starts again at 0 with each piece. ``doc_ids`` and ``starts``
    name each piece's document and the number of its ids before the piece.

    Repeated rows are packed each on its own, an empty table gives no sequences,
    and columns other than ``doc_id`` and ``text`` are not read. Texts are packed
    where they are read, so nothing is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        kind = id_type(encode.size)
        next_id = TaskContext.get().partitionId() << 32
        pool: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for batch in slices(batches):
            for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True
            ):
                ids = np.append(encode.encode(text), np.uint32(end_id)).astype(kind)
                held += len(ids)
                pool += [(doc_id, s, ids[s : s + length]) for s in range(0, len(ids), length)]
                if held >= pool_tokens:
                    for out in _sequences(pool, length, pad_id, kind, next_id):
                        next_id += out.num_rows
                        yield out
                    pool, held = [], 0
        yield from _sequences(pool, length, pad_id, kind, next_id)

    return docs.select("doc_id", text_column().alias("text")).mapInArrow(pack, SEQUENCES)


def id_type(size: int) -> str:
    """The smallest unsigned type that holds ``size`` different ids."""
    return "<u2" if size <= 2**16 else "<u4"


def _sequences(
    pool: list[tuple[int, int, np.ndarray]], length: int, pad_id: int, kind: str, first_id: int
) -> Iterator[pa.RecordBatch]:
    packed = best_fit_decreasing([len(ids) for _, _, ids in pool], length)
    counting = np.arange(length, dtype=id_type(length))
    for at in range(0, len(packed), 512):
        rows = []
        for k, members in enumerate(packed[at : at + 512], first_id + at):
            pieces = [pool[i] for i in members]
            ends = np.cumsum([0] + [len(ids) for _, _, ids in pieces])
            matrix_row = np.full(length, pad_id, kind)
            positions = np.zeros(length, counting.dtype)
            for (_, _, ids), begin, end in zip(pieces, ends[:-1], ends[1:], strict=True):
                matrix_row[begin:end] = ids
                positions[begin:end] = counting[: end - begin]
            rows.append(
                (
                    k,
                    int(ends[-1]),
                    matrix_row.tobytes(),
                    ends.tolist(),
                    positions.tobytes(),
                    [doc for doc, _, _ in pieces],
                    [start for _, start, _ in pieces],
                )
            )
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary()]
        kinds += [pa.list_(pa.int64())] * 2
        columns = zip(zip(*rows, strict=True), kinds, strict=True)
        names = [c.split()[0] for c in SEQUENCES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)


def document_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_matrices(read(spark, data_dir, "documents"), vocabulary_path())
