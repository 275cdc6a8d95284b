"""Scoring whole documents with a recurrent language model trained on them.

Word counts come from all training documents. Documents are handled in buckets, and a
bucket exchanges each distinct word once with the shard that counts it, so that
nothing grows with the number of word occurrences but the texts themselves. Frequent
words get tokens of their own; a rarer word is a token for how often it was seen, times
its share among the words seen about as often. The network is trained in all buckets at
the same time, and their parameters are averaged after each round.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.common import (
    BUCKET,
    PACKETS,
    bucketed,
    packets,
    raw_texts,
    read,
    saved,
    text_column,
    unpack,
)
from placeflow.llm.recurrent import RecurrentModel

#: Words with tokens of their own, at most.
VOCABULARY = 2048
ROUNDS = 2
LESSON_TOKENS = 2048
#: Tokens that are scored side by side in a task.
SCORE_TOKENS = 8_000_000
#: Added to every count by the unigram baseline.
ADDED = 0.1

#: Stands for the end of a text, which counts as a token; no word hashes to it but by chance.
END = xxhash.xxh3_64_intdigest(b" end of text ")
BANDS = 65


def held_out() -> Column:
    """A tenth of the documents, by the CRC-32 of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


class _Words(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: bytes | None) -> int:
        number = self[word] = len(self)
        return number


def _numbered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words of all texts, the number among these of each token, one
    text after another, and the length of each text. What depends on the word alone is
    then worked out once for each distinct word."""
    words = _Words({None: 0})
    parts = []
    for text in raw_texts(table.column("text").combine_chunks()):
        split = text.lower().split()
        split.append(None)
        parts.append(np.fromiter(map(words.__getitem__, split), np.int32, len(split)))
    del words[None]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    lengths = np.array([len(x) for x in parts])
    return np.append(np.uint64(END), hashes), np.concatenate(parts), lengths


def band(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen word, else the number of binary digits of its count."""
    return np.where(counts > 0, np.frexp(counts.astype(float))[1], 0)


def counted_words(rows: DataFrame, shards: int) -> DataFrame:
    """For each bucket, its distinct words with their counts in all training texts;
    and, in rows with bucket -1, the count of each distinct word once."""

    def ask(table: pa.Table) -> pa.Table:
        distinct, numbers, lengths = _numbered(table)
        learned = np.repeat(~table.column("held_out").to_numpy(), lengths)
        counts = np.bincount(numbers[learned], minlength=len(distinct)).astype(np.uint32)
        return packets(table.column(BUCKET)[0].as_py(), distinct, counts, shards)

    def answer(table: pa.Table) -> pa.Table:
        hashes = unpack(table.column("hashes"), "<u8")
        distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.concatenate(unpack(table.column("counts"), "<u4"))
        totals = np.bincount(at, counts, minlength=len(distinct)).astype("<u8")
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        answers = [x.astype("<u8").tobytes() for x in np.split(totals[at], cuts)]
        table = table.set_column(3, "counts", pa.array(answers, pa.binary()))
        seen = totals > 0
        own = [[-1], [table.column("shard")[0].as_py()]]
        own += [[distinct[seen].tobytes()], [totals[seen].tobytes()]]
        arrays = [pa.array(c, t) for c, t in zip(own, table.schema.types, strict=True)]
        return pa.concat_tables([table, pa.table(arrays, schema=table.schema)])

    return (
        rows.groupBy(BUCKET)
        .applyInArrow(ask, PACKETS)
        .groupBy("shard")
        .applyInArrow(answer, PACKETS)
    )


class Vocabulary:
    """Frequent words by hash, and the bands of the others."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, bands: np.ndarray):
        """``bands``: per band, distinct words, their occurrences, and the occurrences
        that fall in it if each word is judged by its other occurrences."""
        self.distinct, self.tokens = int(bands[:, 0].sum()), int(bands[:, 1].sum())
        below = np.cumsum(bands[::-1, 0])[::-1]  # words in this band or a higher one
        # Band 0, that of unseen words, always stays a token.
        self.first_band = max(1, int(np.argmax(np.append(below, 0) <= VOCABULARY)))
        own = band(counts) >= self.first_band
        words, counts = words[own], counts[own]
        self.size = len(words)
        by_hash = np.argsort(words)
        self.hashes, self.number = words[by_hash], by_hash
        self.band_total = np.maximum(bands[:, 1], 1)
        rare = bands[: self.first_band, 2].astype(float)
        self.frequency = np.concatenate([counts, rare])
        self.start = int(self.encode(np.array([END], np.uint64), np.array([0]))[0])

    def encode(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Token of each word: its own, or that of the band of its count."""
        rare = np.minimum(band(counts), max(0, self.first_band - 1))
        tokens = self.size + rare
        if self.size:
            at = np.minimum(np.searchsorted(self.hashes, hashes), self.size - 1)
            tokens = np.where(self.hashes[at] == hashes, self.number[at], tokens)
        return tokens.astype(np.int32)


def vocabulary(counted: DataFrame) -> Vocabulary:
    """Statistics of all distinct words, and those with tokens of their own."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, counts in zip(*(unpack(batch.column(k), "<u8") for k in (0, 1)), strict=True):
                kinds = band(counts)
                sums = [np.bincount(kinds, minlength=BANDS), np.bincount(kinds, counts, BANDS)]
                sums.append(np.bincount(band(counts - np.uint64(1)), counts, BANDS))
                top = np.lexsort((hashes, -counts.astype(np.int64)))[:VOCABULARY]
                ids = np.concatenate([np.arange(BANDS), hashes[top].view(np.int64)])
                columns = [np.arange(len(ids)) < BANDS, ids]
                columns += [np.concatenate([s.astype(np.int64), counts[top].view(np.int64)]) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["is_band", "id", "words", "n", "others"]
                )

    stats = saved(
        counted.where("bucket = -1")
        .select("hashes", "counts")
        .mapInArrow(summarise, "is_band boolean, id bigint, words bigint, n bigint, others bigint"),
        "word-statistics",
    )
    sums = [F.sum(c).alias(c) for c in ("words", "n", "others")]
    bands = np.zeros((BANDS, 3), np.int64)
    for row in stats.where("is_band").groupBy("id").agg(*sums).collect():
        bands[row.id] = row[1:]
    top = stats.where("not is_band").orderBy(F.desc("n"), "id").limit(VOCABULARY).collect()
    words = np.array([r.id for r in top], np.int64).view(np.uint64)
    return Vocabulary(words, np.array([r.n for r in top], np.int64), bands)


ENCODED = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
    "rare_score double, tokens binary, lesson binary, bucket int"
)


def encoded(rows: DataFrame, counted: DataFrame, words: Vocabulary) -> DataFrame:
    """Documents as token numbers, with what needs only the counts: the baseline's
    score, and the log-probability of the rarer words within their bands.

    ``lesson`` holds the tokens of all documents that are not held out. There each word counts as if
    this occurrence were not known, so that the network learns how often new texts
    bring unseen words.
    """
    shared = rows.sparkSession.sparkContext.broadcast(words)
    smoothed = math.log10(words.tokens + ADDED * (words.distinct + 1))

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        vocab = shared.value
        known = np.concatenate(unpack(answers.column("hashes"), "<u8"))
        totals = np.concatenate(unpack(answers.column("counts"), "<u8"))
        order = np.argsort(known)
        hashes, numbers, lengths = _numbered(table)
        counts = totals[order][np.searchsorted(known[order], hashes)].astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        tokens = vocab.encode(hashes, counts)  # as all that follows, one for each distinct word
        rare = (tokens >= vocab.size) & (counts > 0)
        inside = np.where(rare, np.log10(np.maximum(counts, 1) / vocab.band_total[band(counts)]), 0)
        base = np.log10(counts + ADDED) - smoothed
        lessons = vocab.encode(hashes, np.maximum(counts - 1, 0))
        held = table.column("held_out").to_pylist()
        cuts = starts[1:]
        columns = [
            table.column("doc_id"),
            table.column("held_out"),
            lengths,
            np.add.reduceat((counts > 0).astype(np.int64)[numbers], starts),
            np.add.reduceat(base[numbers], starts),
            np.add.reduceat(inside[numbers], starts),
            [x.tobytes() for x in np.split(tokens.astype("<u2")[numbers], cuts)],
            [
                None if out else x.tobytes()
                for x, out in zip(np.split(lessons.astype("<u2")[numbers], cuts), held, strict=True)
            ],
            table.column(BUCKET),
        ]
        names = [c.split()[0] for c in ENCODED.split(", ")]
        kinds = {"lesson": pa.binary(), "tokens": pa.binary()}
        arrays = [
            c if isinstance(c, pa.ChunkedArray) else pa.array(c, kinds.get(n))
            for n, c in zip(names, columns, strict=True)
        ]
        return pa.table(arrays, names=names)

    asked = counted.where("bucket >= 0")
    return rows.groupBy(BUCKET).cogroup(asked.groupBy("bucket")).applyInArrow(encode, ENCODED)


def _practice(shared: Broadcast, start: int) -> Callable[[pa.Table], pa.Table]:
    """One pass over a bucket's lessons from the shared parameters."""

    def practise(table: pa.Table) -> pa.Table:
        own = shared.value.copy()
        table = table.sort_by("doc_id")
        # Parts of long texts are learned side by side; only scoring needs them whole.
        texts = [
            x[k : k + LESSON_TOKENS].astype(np.int32)
            for x in unpack(table.column("lesson"), "<u2")
            for k in range(0, len(x), LESSON_TOKENS)
        ]
        own.train(texts, start)
        return pa.table(
            [
                pa.array([table.column("bucket")[0].as_py()], pa.int32()),
                pa.array([len(texts)], pa.int64()),
                pa.array([own.pack()], pa.binary()),
            ],
            names=["part", "texts", "parameters"],
        )

    return practise


def trained(documents: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> RecurrentModel:
    """Train in every bucket at once and average the parameters after each round."""
    model = RecurrentModel(words.frequency, words.size)
    lessons = documents.where("lesson is not null").select("bucket", "doc_id", "lesson")
    kinds = "part int, texts bigint, parameters binary"

    def average(table: pa.Table) -> pa.Table:
        weights = table.column("texts").to_numpy()
        total = sum(
            w * np.frombuffer(x.as_py(), "<f4").astype(float)
            for w, x in zip(weights, table.column("parameters"), strict=True)
        )
        mean = (total / weights.sum()).astype("<f4").tobytes()
        part = table.column("part")[0].as_py() // 16
        return pa.table(
            [pa.array([part], pa.int32()), pa.array([int(weights.sum())]), pa.array([mean])],
            names=["part", "texts", "parameters"],
        )

    for _ in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast(model)
        practise = _practice(shared, words.start)
        states = saved(lessons.groupBy("bucket").applyInArrow(practise, kinds), "training-round")
        while states.count() > 16:
            group = F.floor(F.col("part") / 16).alias("group")
            states = saved(states.groupBy(group).applyInArrow(average, kinds), "training-round")
        last = states.toArrow()
        if last.num_rows:
            model.unpack(average(last).column("parameters")[0].as_py())
    return model


def language_scores(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Log10-probability of each whole text under the trained network.

    ``docs`` has ``doc_id`` and ``text``. Tokens are the words, A-Z in lower case, and
    one end of text. ``n_known`` counts tokens seen in training texts, ``train_tokens``
    all tokens of those; ``base_score`` is the score by smoothed word frequencies alone.
    Null and empty texts consist of their end. Repeated rows are scored, and learned
    from, each on its own. An empty table gives no rows.
    """
    out = F.coalesce(held_out(), F.lit(False))
    rows = docs.select("doc_id", text_column().alias("text"), out.alias("held_out"))
    rows, shards = bucketed(rows)
    counted = saved(counted_words(rows, shards), "word-counts")
    words = vocabulary(counted)
    documents = saved(encoded(rows, counted, words), "encoded-documents")
    model = documents.sparkSession.sparkContext.broadcast(trained(documents, words, rounds))
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
    start = words.start

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("n_tokens").to_numpy()) // SCORE_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                texts = [np.frombuffer(x, "<u2") for x in part.column("tokens").to_pylist()]
                found = model.value.log_likelihoods(texts, start) / math.log(10)
                found += part.column("rare_score").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(found)], [*names, "score"]
                )

    return (
        documents.select(*names, "rare_score", "tokens")
        .mapInArrow(
            score,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
            "base_score double, score double",
        )
        .withColumn("train_tokens", F.lit(words.tokens).cast("bigint"))
    )


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents beside those of word frequencies."""
    return language_scores(read(spark, data_dir, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
