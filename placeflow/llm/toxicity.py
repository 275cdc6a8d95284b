"""Toxicity scores from two character models, one of toxic and one of other texts,
and from the stems that toxic texts use far more often.

Both models are interpolated Kneser-Ney models of the characters of words. Their longer
contexts are counted by class; the shortest are counted over both classes together,
so that characters rarely seen in one of them do not decide. A word is as toxic as
the difference of its two log-likelihoods, divided by its length, and a text as toxic
as its most toxic word: one insult in a long page is enough, and inflected or newly
composed forms are recognised by their stems.

A stem made of common syllables looks ordinary to these models and also begins a few
words of other texts, so what counts there is how often a text uses it for its length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeflow.llm.common import raw_texts, read, slices, text_column

#: Longer contexts find fewer toxic texts. Stems are grams, so it is at least 5.
ORDER = 5
#: Contexts of fewer characters than this are counted over both classes.
SHARED_CONTEXT = 2
DISCOUNT = 0.75
#: Stems are the first characters of a word, so many of them.
STEM_CHARS = (3, 4)
#: A stem is typical if so many toxic texts have it, and if it is so many times as
#: frequent in toxic texts as in others.
STEM_TEXTS, STEM_RATIO = 3, 20
#: The models are fitted on at most so many labelled documents of each class, those
#: with the smallest hash of their id.
FIT_DOCUMENTS = 5_000
#: One fitting document in so many sets the scale of the score instead.
CALIBRATION_SHARE = 5
THRESHOLD = 0.7
CACHED_WORDS = 400_000


def word_grams(word: str, order: int = ORDER) -> list[str]:
    """Each character of a word, and of its end, after up to ``order - 1`` others."""
    padded = f"\n{word} "
    return [padded[max(0, i - order + 1) : i + 1] for i in range(1, len(padded))]


def word_stems(word: str) -> set[str]:
    """The stems of a word, as ``word_grams`` writes them."""
    padded = f"\n{word} "
    return {padded[: n + 1] for n in STEM_CHARS if n < len(padded)}


def typical_stems(
    toxic: Mapping[str, int],
    other: Mapping[str, int],
    spread: Mapping[str, tuple[int, int]],
    words: tuple[int, int],
) -> dict[str, tuple[float, float]]:
    """Stems typical of toxic texts, each with the logarithm of how much more frequent
    it is in the toxic texts that have it than in other texts, and the difference.

    ``spread``: how many toxic texts have a stem, and how many words these texts have;
    ``words``: the words of all other and of all toxic texts.
    """
    found = {}
    for stem, (texts, around) in spread.items():
        often = toxic.get(stem, 0) + 0.5
        usual = (other.get(stem, 0) + 0.5) / max(1, words[0])
        if texts >= STEM_TEXTS and often / max(1, words[1]) > STEM_RATIO * usual:
            rate = often / (around + 1)
            found[stem] = math.log(rate / usual), rate - usual
    return found


class KneserNey:
    """Interpolated Kneser-Ney model of characters."""

    def __init__(self, top: Mapping[str, int], shared: set[str], order: int):
        """``top``: how often the class has each gram; ``shared``: those of all classes."""
        self.counts: list[Mapping[str, int]] = [top]
        own, both = set(top), shared
        for length in range(order - 1, 0, -1):
            both = {g[1:] for g in both if len(g) > 1}
            source = shared if length <= SHARED_CONTEXT else own
            fewer = Counter(g[1:] for g in source if len(g) > 1)
            self.counts.append(fewer)
            own, shared = set(fewer), both
        self.context: list[dict[str, list[int]]] = []
        for counts in self.counts:
            seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for gram, n in counts.items():
                entry = seen[gram[:-1]]
                entry[0] += n
                entry[1] += 1
            self.context.append(dict(seen))

    def backoff(self, context: str, level: int = 0) -> float:
        """What is left for characters not seen after this context."""
        total, kinds = self.context[level].get(context, (0, 0))
        return DISCOUNT * kinds / total if total else 1.0

    def probability(self, gram: str, level: int = 0) -> float:
        if level == len(self.counts) or not gram:
            return 1 / 1000
        total = self.context[level].get(gram[:-1], (0, 0))[0]
        own = max(self.counts[level].get(gram, 0) - DISCOUNT, 0) / total if total else 0.0
        return own + self.backoff(gram[:-1], level) * self.probability(gram[1:], level + 1)


class ToxicityModel:
    """Log-likelihood ratios of words and of stems, and their scale from 0 to 1."""

    def __init__(
        self,
        toxic: Mapping[str, int],
        other: Mapping[str, int],
        order: int = ORDER,
        stems: Mapping[str, tuple[float, float]] | None = None,
    ):
        self.order = order
        self.stems = stems or {}
        self.weights, self.bias = (0.0, 0.0), -10.0
        self.fitted = bool(toxic and other)
        shared = set(toxic) | set(other)
        models = [KneserNey(x, shared, order) for x in (toxic, other)] if self.fitted else []
        self.ratio = {
            g: math.log(models[0].probability(g) / models[1].probability(g))
            for g in (shared if self.fitted else ())
        }
        self._models = models
        self._words: dict[bytes, tuple[float, tuple[str, ...]]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": {}}

    def _gram(self, gram: str) -> float:
        found = self.ratio.get(gram)
        if found is None:
            toxic, other = (m.probability(gram) for m in self._models)
            found = self.ratio[gram] = math.log(toxic / other)
        return found

    def word(self, word: bytes) -> float:
        grams = word_grams(word.decode().lower(), self.order)
        return sum(map(self._gram, grams)) / len(grams)

    def strongest(self, text: bytes) -> tuple[float, float]:
        """The ratio of the most toxic word, and the logarithm of that of the stem that is
        used most beyond its usual rate; 0 at least, also for a text without words."""
        if not self.fitted:
            return 0.0, 0.0
        most, known = 0.0, self._words
        if len(known) > CACHED_WORDS:
            known.clear()
        used: dict[str, int] = {}
        words = text.split()
        for word, n in Counter(words).items():
            found = known.get(word)
            if found is None:
                stems = word_stems(word.decode().lower()) & self.stems.keys()
                found = known[word] = self.word(word), tuple(stems)
            if found[0] > most:
                most = found[0]
            for stem in found[1]:
                used[stem] = used.get(stem, 0) + n
        beyond = 0.0
        for stem, n in used.items():
            ratio, excess = self.stems[stem]
            beyond = max(beyond, n * ratio - len(words) * excess)
        return most, math.log1p(beyond)

    def calibrate(self, strongest: np.ndarray, toxic: np.ndarray, toxic_share: float) -> None:
        """Logistic regression on held-back documents, weighted so that ``toxic_share``
        of them are toxic, however many of each class were drawn."""
        if not self.fitted or toxic.all() or not toxic.any():
            self.fitted = False
            return
        x = np.column_stack([strongest, np.ones(len(strongest))])
        share = np.where(toxic, toxic_share / toxic.sum(), (1 - toxic_share) / (~toxic).sum())
        w = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-(x @ w)))
            slope = x.T @ (share * (p - toxic)) + 1e-4 * w * [1, 1, 0]
            curve = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag([1e-4, 1e-4, 1e-9])
            w -= np.linalg.solve(curve, slope)
        self.weights, self.bias = (float(w[0]), float(w[1])), float(w[2])

    def score(self, text: bytes) -> float:
        if not self.fitted:
            return 0.0
        word, stem = self.strongest(text)
        total = self.weights[0] * word + self.weights[1] * stem + self.bias
        return 1 / (1 + math.exp(-max(-500.0, total)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are for testing: a third, by the CRC-32 of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit(
    docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS, order: int = ORDER
) -> ToxicityModel:
    """Fit the two models on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic``. At most ``fit_documents`` documents of
    each class take part, so that what reaches Spark's driver is bounded however
    large the tables are. The score still follows the share of toxic documents among
    all usable labels. If a class has none, every score is 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    turn = F.xxhash64(F.lit("fit"), "doc_id")
    chosen = [
        usable.where(F.col("toxic") == k).orderBy(turn, "doc_id").limit(fit_documents)
        for k in (0, 1)
    ]
    chosen = chosen[0].unionByName(chosen[1]).withColumn(
        "scale", F.pmod(turn, F.lit(CALIBRATION_SHARE)) == 0
    )
    sample = docs.select("doc_id", text_column().alias("text")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter(), Counter()
        stems_of: dict[bytes, set[str]] = {}
        texts: Counter[str] = Counter()
        around: Counter[str] = Counter()
        for batch in slices(batches):
            kinds = batch.column("toxic").to_pylist()
            for text, kind in zip(raw_texts(batch.column("text")), kinds, strict=True):
                split = text.split()
                words[kind].update(split)
                if kind:
                    stems: set[str] = set()
                    for word in set(split):
                        if word not in stems_of:
                            stems_of[word] = word_stems(word.decode().lower())
                        stems |= stems_of[word]
                    texts.update(stems)
                    around.update(dict.fromkeys(stems, len(split)))
        for kind, seen in enumerate(words):
            grams: Counter[str] = Counter()
            for word, n in seen.items():
                for gram in word_grams(word.decode().lower(), order):
                    grams[gram] += n
            # The empty gram stands for all words.
            grams[""] = seen.total()
            columns = [pa.array([kind] * len(grams), pa.int32())]
            columns += [pa.array(list(grams), pa.string())]
            columns += [pa.array(list(grams.values()), pa.int64())]
            columns += [pa.array([c[g] * kind for g in grams], pa.int64()) for c in (texts, around)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "gram", "n", "texts", "around"])

    grams = (
        sample.where(~F.col("scale"))
        .select("text", "toxic")
        .mapInArrow(count, "kind int, gram string, n bigint, texts bigint, around bigint")
        .groupBy("kind", "gram")
        .agg(*[F.sum(c).alias(c) for c in ("n", "texts", "around")])
        .toArrow()
    )
    by_kind: tuple[dict[str, int], dict[str, int]] = ({}, {})
    spread: dict[str, tuple[int, int]] = {}
    for kind, gram, n, texts, around in zip(*(c.to_pylist() for c in grams.columns), strict=True):
        by_kind[kind][gram] = n
        if texts:
            spread[gram] = texts, around
    words = by_kind[0].pop("", 0), by_kind[1].pop("", 0)
    stems = typical_stems(by_kind[1], by_kind[0], spread, words)
    model = ToxicityModel(by_kind[1], by_kind[0], order, stems)
    if model.fitted:
        rows = strongest_words(sample.where("scale"), model).toArrow()
        toxic, *found = (c.to_numpy() for c in rows.columns)
        labelled = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
        model.calibrate(np.column_stack(found), toxic == 1, labelled[1] / sum(labelled.values()))
    return model


def strongest_words(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``toxic`` with the ratios of each text's most toxic word and stem."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.strongest(t) for t in raw_texts(batch.column("text"))]
            word, stem = (pa.array([x[k] for x in found], pa.float64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), word, stem], ["toxic", "word", "stem"])

    return docs.select("toxic", "text").mapInArrow(measure, "toxic int, word double, stem double")


def toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of the documents with a ``score``.

    The score is 0 to 1, higher for texts that are likelier toxic; only the text
    enters into it. Null and empty texts get the score of a text without any toxic
    word. Repeated rows are scored each on its own, and an empty table gives no
    rows. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    keep = docs.columns if keep is None else keep
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(t) for t in raw_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(scores, pa.float64())],
                [*keep, "score"],
            )

    kinds = [docs.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())]
    return docs.select(*{*keep, "text"}).mapInArrow(measure, T.StructType(kinds))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = fit(docs, read(spark, data_dir, "labels"))
    scores = toxicity(docs, model, keep=["doc_id"])
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
