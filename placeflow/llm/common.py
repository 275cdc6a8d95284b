"""What the document operators share: reading tables, keeping intermediate
tables in the shared folder, and running numpy code over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.session import new_work_dir

#: A word is a run of anything but the space and the controls from tab to
#: carriage return; ``bytes.split()`` cuts at the same six bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Documents that one step of a Python loop handles together.
SLICE_ROWS = 256


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write a table into the session's shared checkpoint folder and read it back.

    This cuts lineage and keeps costly columns from being computed twice; the
    files survive the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_column(name: str = "text") -> Column:
    """The text, with null read as an empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that Python objects of
    only a few documents exist at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null gives no bytes."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (multiply and xor-shift twice)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: Name of the column that deals documents out to buckets.
BUCKET = "__bucket"
#: Text of about this size is handled together in one bucket.
BUCKET_BYTES = 24 * 2**20


def bucketed(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """Documents with a bucket number from the hash of their id and text, and how many
    buckets there are: as many as keep each near ``bucket_bytes`` of text. The text is
    hashed too, as many rows may have no id or the same one."""
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    count = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    return docs.withColumn(BUCKET, bucket), int(count)


#: Distinct key hashes of one bucket that belong to one shard, with a count each.
PACKETS = "bucket int, shard int, hashes binary, counts binary"
PACKET_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("shard", pa.int32()),
        ("hashes", pa.binary()),
        ("counts", pa.binary()),
    ]
)


def packets(bucket: int, hashes: np.ndarray, counts: np.ndarray, shards: int) -> pa.Table:
    """Split a bucket's distinct 64-bit hashes and their counts by shard."""
    shard = (hashes % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = [
        (k, order[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
    ]
    return pa.table(
        [
            pa.array([bucket] * len(rows), pa.int32()),
            pa.array([k for k, _ in rows], pa.int32()),
            pa.array([hashes[at].astype("<u8").tobytes() for _, at in rows], pa.binary()),
            pa.array([counts[at].astype("<u4").tobytes() for _, at in rows], pa.binary()),
        ],
        schema=PACKET_SCHEMA,
    )


def unpack(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """Numpy views of a column of packed integers."""
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


#: Spark's names for the Arrow types of columns made in Python.
SPARK_TYPES = {
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.list_(pa.int64()): "array<bigint>",
    pa.list_(pa.string()): "array<string>",
}


def map_rows(
    rows: DataFrame,
    schema: pa.Schema,
    step: Callable[[Iterator[dict]], Iterator[dict]],
    size: Callable[[dict], int] = lambda row: 1,
    batch_size: int = 4096,
) -> DataFrame:
    """Rows through a generator that sees one partition as a stream of dicts.

    Only what the generator holds is in memory, and one batch of results, which is sent
    on once the ``size`` of its rows adds up to ``batch_size``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for row in step(row for batch in slices(batches) for row in batch.to_pylist()):
            found.append(row)
            held += size(row)
            if held >= batch_size:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return rows.mapInArrow(run, ", ".join(f"{f.name} {SPARK_TYPES[f.type]}" for f in schema))


def joined_sha256(
    rows: DataFrame, key: str, order: list[str | Column], value: str, separator: str
) -> DataFrame:
    """(key, sha256): the SHA-256 of each key's values, joined in order, in lower-case hex.

    ``key`` is one column, ``value`` holds strings. A key's values pass through one task as a
    stream, as the hash is sequential, but are never held there together.
    """

    def digests(found: Iterator[dict]) -> Iterator[dict]:
        for k, group in groupby(found, lambda row: row[key]):
            digest = sha256()
            for n, row in enumerate(group):
                digest.update((separator * (n > 0) + row[value]).encode())
            yield {key: k, "sha256": digest.hexdigest()}

    ordered = rows.repartition(key).sortWithinPartitions(key, *order).select(key, value)
    kind = next(k for k, name in SPARK_TYPES.items() if name == rows.schema[key].dataType.simpleString())
    return map_rows(ordered, pa.schema([(key, kind), ("sha256", pa.string())]), digests)
