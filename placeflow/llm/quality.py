"""Quality rules whose limits follow the data.

Plain measures of each text are taken once. Their usual range is then learned for
every language and source from mergeable quantile sketches, and a document is
rejected if a measure lies far outside the range of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.common import raw_texts, read, saved, slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A group with fewer documents than this uses the ranges of its language, and a
#: language with fewer those of all documents.
MIN_GROUP = 200
SKETCH_K = 400

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
)

#: Each measure is a count divided by another. Its limits lie ``SPREADS`` times the
#: distance between the quartiles outside them; the third value is the least such
#: distance, for groups in which nearly all documents are alike.
MEASURES = {
    "word_length": ("word_chars", "n_words", 0.5),
    "symbols": ("n_symbols", "n_words", 0.05),
    "capitals": ("n_capitals", "n_words", 0.1),
    "exclamations": ("n_exclamations", "n_words", 0.05),
    "repeated_words": ("n_repeat_words", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1),
}
SPREADS = 4.0


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a three-word window which occurs more than once."""
    if len(ids) < 4:
        return 0
    pairs = (ids[:-2] << 32) | ids[1:-1]
    if ids.max() >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
        windows = (pairs << 32) | ids[2:]
    else:
        windows = (ids[:-2] << 40) | (ids[1:-1] << 20) | ids[2:]
    _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_measures(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = text.split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
        text.count(b"!"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [text_measures(t) for t in raw_texts(batch.column("text"))]
            counts = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "lang", "source")] + counts,
                ["doc_id", "lang", "source", *COUNTS],
            )

    kinds = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(measure, kinds)


def usual_ranges(counts: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Lower and upper limit of each measure for every ``lang`` and ``source``.

    Quantile sketches are built where the rows are and merged, so that a source
    with most of the rows costs no more than others. Groups of fewer than
    ``min_group`` documents take the limits of their language, and languages with
    fewer those of all documents; their sketches are merged from those of the groups.
    """
    groups = saved(
        counts.groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES],
        ),
        "quality-sketches",
    )
    languages = groups.groupBy(F.col("lang").alias("language")).agg(
        F.sum("n").alias("n_language"),
        *[F.kll_merge_agg_double(m).alias(f"language_{m}") for m in MEASURES],
    )
    every = groups.agg(F.struct(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])).scalar()
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("language"))).withColumn("every", every)
    limits = []
    for name, (_, _, least) in MEASURES.items():
        sketch = (
            F.when(F.col("n") >= min_group, F.col(name))
            .when(F.col("n_language") >= min_group, F.col(f"language_{name}"))
            .otherwise(F.col(f"every.{name}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = SPREADS * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"{name}_min"), (high + spread).alias(f"{name}_max")]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judged(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    A document fails at once if it has fewer than 50 words or if more than half of
    them repeat. Others are kept unless a measure lies outside the usual range of
    their language and source, or of a larger group where that one has fewer than
    ``min_group`` documents. A null text has no words and fails; null languages
    and sources form groups of their own; repeated rows are judged each on its own;
    an empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    counts = saved(measured(docs), "quality-counts").withColumn("base_failed", failed)
    counts = counts.withColumns(
        {m: F.try_divide(F.col(a), F.col(b)) for m, (a, b, _) in MEASURES.items()}
    )
    ranges = usual_ranges(counts.where(~F.col("base_failed")), min_group)
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(
        F.col("of_source")
    )
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return counts.join(ranges, same, "left").select(
        "doc_id", "lang", "source", *COUNTS, "base_failed", kept.alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of all documents, and which of them to keep."""
    return judged(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
