"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
data folder, and returns a DataFrame. All but the last return documents again, with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.common import read, saved
from placeflow.llm.line_dedup import drop_shared_lines
from placeflow.llm.near_duplicates import near_duplicates
from placeflow.llm.online_packing import pack_online
from placeflow.llm.source_mixing import mix_documents
from placeflow.llm.tokenizer import vocabulary_path
from placeflow.llm.toxicity import THRESHOLD, fit, toxicity

#: Documents with at least this much of their shingles in common are copies.
SIMILAR_PERCENT = 80


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, as learned from the labels of the data folder."""
    model = fit(docs, read(spark, data_dir, "labels"))
    return toxicity(docs, model).where(F.col("score") < THRESHOLD).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them have in common."""
    kept = drop_shared_lines(docs).drop("n_lines", "n_dropped")
    if "n_chars" in kept.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("bigint"))
    return kept.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    copies = near_duplicates(docs, SIMILAR_PERCENT).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, from never to twice."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, at their places in sequences of 2,048."""
    return pack_online(docs, vocabulary_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_shared_lines),
    ("near dedup", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder. What each stage returns is
    written to the shared checkpoint folder before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
