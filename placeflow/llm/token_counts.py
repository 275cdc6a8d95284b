"""Exact token counts of whole documents, however long they are."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.common import read, slices
from placeflow.llm.tokenizer import encoder, vocabulary_path


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """One row per document with the length of its text in bytes and tokens.

    A null or empty text has 0 bytes and 0 tokens; repeated rows are counted
    each on its own; columns other than ``doc_id`` and ``text`` are not read.
    ``over_limit`` tells whether a document has more than ``limit`` tokens.
    The count needs no shuffle: each text is encoded where it is read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in slices(batches):
            tokens = [len(encode(x)) if x else 0 for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (
        docs.select("doc_id", "text", size.alias("n_bytes"))
        .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, marking those of more than 1,024 tokens."""
    return token_counts(read(spark, data_dir, "documents"), vocabulary_path())
