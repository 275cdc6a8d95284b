"""Document operators on small rows made up for these tests: nulls, empty texts,
repeated rows, extra columns and a long text."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from placeflow.llm import (
    language_model,
    line_dedup,
    matrix_packing,
    near_duplicates,
    nearest,
    online_packing,
    quality,
    source_mixing,
    token_counts,
    toxicity,
)
from placeflow.llm.recurrent import NONE, RecurrentModel, lay_out
from placeflow.llm.tokenizer import ByteEncoder, vocabulary_path

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
KINDS = "doc_id bigint, text string, lang string, source string, score string, n_lines int"
BASE = " ".join(f"word{k}" for k in range(60))
ROWS = [
    (1, BASE, "en", "a"),
    (2, BASE.upper(), "en", "a"),
    (3, BASE + " more", None, None),
    (4, None, "en", "b"),
    (5, "", "en", "b"),
    (6, "Menu\n" + "long text, " * 3000, "en", "b"),
    (7, "few words", "en", "a"),
    (7, "few words", "en", "a"),
    *[(k, f"{k} own\n menu ", "en", "c") for k in range(10, 19)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", 0) for r in ROWS], KINDS)


@needs_vocabulary
def test_chunks_give_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary_path())
    chunked = ByteEncoder(vocabulary_path(), chunk_chars=50, overlap_chars=4)
    for text in ["a b, c's " * 40, "x" * 400, " " * 300 + "é", "漢字。" * 90, "<|endoftext|>" * 30]:
        assert chunked.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert chunked.widened


@needs_vocabulary
def test_long_texts_without_latin_punctuation_are_spliced():
    from tokenizers import Tokenizer

    # Made-up runs of Chinese characters, with and without full stops.
    signs = "".join(map(chr, np.random.default_rng(2).integers(0x4E00, 0x5500, 200_000)))
    whole = Tokenizer.from_file(vocabulary_path())
    for text, widens in [("。".join(signs[k : k + 40] for k in range(0, len(signs), 40)), False), (signs, True)]:
        encoder = ByteEncoder(vocabulary_path())
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
        assert (encoder.widened > 0) == widens


@needs_vocabulary
def test_token_counts_and_packing_round_trip(docs):
    encode = ByteEncoder(vocabulary_path()).encode
    counts = token_counts.token_counts(docs, vocabulary_path()).collect()
    expected = Counter((i, len(encode(t or ""))) for i, t, *_ in ROWS)
    assert Counter((r.doc_id, r.n_tokens) for r in counts) == expected

    whole = Counter((i, *encode(t or "").tolist(), 1) for i, t, *_ in ROWS)
    pieces = online_packing.pack_online(docs, vocabulary_path(), length=64).collect()
    places: dict = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == np.cumsum([0] + [n for _, n in found])[:-1].tolist()
        assert sum(n for _, n in found) <= 64
    assert sum(p.length for p in pieces) == sum(len(x) - 1 for x in whole.elements())

    matrix = matrix_packing.pack_matrices(docs, vocabulary_path(), length=64).collect()
    parts: dict = {}
    for row in matrix:
        ids = np.frombuffer(row.input_ids, "<u2")
        positions = np.frombuffer(row.position_ids, "<u2")
        cuts = zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:], strict=False)
        for doc, start, a, b in cuts:
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault((doc, start), []).append(ids[a:b].tolist())
    first = [x for (doc, start), found in parts.items() if start == 0 for x in found]
    assert len(first) == len(ROWS)
    long = sum((parts[6, s][0] for s in sorted(s for d, s in parts if d == 6)), [])
    assert (6, *long) in whole


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    assert found[1].n_words == 60 and found[1].kept and not found[1].base_failed
    assert found[4].n_words == 0 and found[4].base_failed and not found[4].kept
    assert quality.text_measures(b"a b c x a b c\n\nq\nq")[3:5] == (1, 6)


def test_quality_limits_follow_the_group_that_is_large_enough(spark):
    # Made-up texts: plain ones, and ones full of signs in a language with few documents
    # and in one where most texts are like that.
    plain = " ".join(f"word{k}" for k in range(80))
    signs = " ".join(f"w{k}##" for k in range(80))
    rows = [(k, f"{plain} {k}", "en", f"s{k % 2}") for k in range(60)]
    rows += [(100 + k, f"{signs} {k}", "xx", "s0") for k in range(3)]
    rows += [(200 + k, f"{signs} {k}", "code", f"s{k}") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judged(docs, min_group=10).where("kept").collect()}
    assert kept == {*range(60), *range(200, 212)}


def test_near_duplicates_and_chains(spark, docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[k].component_id for k in (1, 2, 3, 4, 5, 7)] == [1, 1, 1, 4, 5, 7]
    assert found[4].n_shingles == 0 and found[7].n_shingles == 1
    words = [f"w{k}" for k in range(200)]
    chain = [(k, " ".join(words[4 * k : 4 * k + 120])) for k in range(20)]
    links = near_duplicates.near_duplicates(
        spark.createDataFrame(chain, "doc_id bigint, text string"), block=4
    )
    assert {r.component_id for r in links.collect()} == {0}


def test_near_duplicates_against_all_pairs(spark):
    # Made-up documents that fill one template, some of them near copies of others.
    draw = np.random.default_rng(11)
    template = [f"t{k}" for k in range(90)]
    texts: list[list[str]] = []
    for k in range(300):
        if k % 3 == 0 or not texts:
            texts.append(template + [f"own{k}x{j}" for j in range(45)])
        else:
            text = list(texts[draw.integers(len(texts))])
            for at in draw.integers(0, len(text), draw.integers(0, 5)):
                text[at] = f"new{k}x{at}"
            texts.append(text)
    sets = [{tuple(t[j : j + 5]) for j in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(
        [(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string"
    )
    for block in (2048, 20):
        found = near_duplicates.near_duplicates(docs, block=block).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_documents_of_one_template_are_parted(spark):
    # Made-up documents: two thirds are the same, none is similar enough to another.
    template = " ".join(f"t{k}" for k in range(90))
    rows = [(k, template + "".join(f" own{k}x{j}" for j in range(45))) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    family = spark.range(200).selectExpr("id as node", "0L as component")
    assert near_duplicates.split_by_rare_shingles(docs, family, 85, 50).count() == 0
    assert near_duplicates.split_by_rare_shingles(docs, family, 85, 200).count() == 200


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{k}" for k in range(220)]
    # 176 of 216 shingles in common.
    rows = [(1, " ".join(words[:200])), (2, " ".join(words[20:]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert [r.doc_id for r in kept.collect()] == [1]
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 2
    assert near_duplicates.bands_for(85) == 25 and near_duplicates.bands_for(80) == 37


def test_shared_lines(docs):
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert found[10].text == "10 own" and found[10].n_dropped == 1
    assert found[6].text.startswith("long text") and found[4].text == "" and found[4].n_lines == 1
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    index = line_dedup.MinimalPerfectHash(keys)
    assert sorted(index.number(keys)) == list(range(len(keys)))


def test_toxicity_on_held_out_labels(spark):
    rows = [
        (k, f"some plain words and {'zorgish' if k % 2 else 'friendly'} talk {k}", k % 2)
        for k in range(300)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    scores = toxicity.toxicity(docs, model).where(toxicity.held_out()).collect()
    assert scores and all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scores)
    unlabelled = toxicity.fit(docs.drop("toxic"), docs.drop("text").limit(0))
    assert unlabelled.score(b"anything") == 0


def test_toxic_stem_of_ordinary_syllables(spark):
    # Made-up syllables: toxic texts use words that begin with "keri" again and again,
    # a third of the others do so once in a much longer text.
    draw = np.random.default_rng(7)
    parts = ["ke", "ri", "ma", "to", "lu", "sen", "da", "vo"]

    def text(k: int) -> str:
        words = ["".join(draw.choice(parts, 4)) for _ in range(60 if k % 4 == 0 else 300)]
        words = [w for w in words if not w.startswith("keri")]
        marked = 6 if k % 4 == 0 else int(k % 4 == 1)
        return " ".join(words + ["keri" + "".join(draw.choice(parts, 2)) for _ in range(marked)])

    rows = [(k, text(k), int(k % 4 == 0)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    scores = toxicity.toxicity(docs, model).where(toxicity.held_out()).collect()
    right = [(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scores]
    assert np.mean(right) > 0.95


def test_toxicity_keeps_its_scale_when_few_documents_are_drawn(spark):
    # Made-up words: "zorgish" is in every toxic text and in one of ten others.
    rows = [
        (k, f"plain {'zorgish' if k % 10 == 0 or k % 100 < 10 else 'friendly'} talk", int(k % 10 == 0))
        for k in range(6000)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    parts = docs.drop("toxic"), docs.drop("text")
    whole, drawn = (toxicity.fit(*parts, n).score(b"plain zorgish talk") for n in (10_000, 300))
    assert 0.4 < whole < 0.65 and abs(whole - drawn) < 0.12


def test_mix_reaches_its_targets(spark, docs):
    rows = [(k, f"s{k % 5}", 1 + k * 7919 % 400) for k in range(1000)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = source_mixing.mix_copies(sizes, cell_rows=50).toPandas()
    mixed["taken"] = mixed["size"] * mixed.copies
    total = mixed.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (abs(total.taken - total.target) <= 0.01 * total.target).all()
    assert mixed.copies.between(0, 2).all()
    assert source_mixing.mix_documents(docs).columns == docs.columns


def test_language_model_counts_every_token(docs):
    found = language_model.language_scores(docs, rounds=1).collect()
    tokens = {i: len((t or "").split()) + 1 for i, t, *_ in ROWS}
    assert len(found) == len(ROWS)
    assert all(r.n_tokens == tokens[r.doc_id] and r.score < 0 for r in found)
    learned = sum(tokens[r.doc_id] for r in found if not r.held_out)
    assert {r.train_tokens for r in found} == {learned}


def test_language_model_trains_on_all_that_is_not_held_out(docs, monkeypatch):
    seen, train = [], language_model.trained

    def watched(documents, words, rounds):
        seen.append(documents.where("held_out = (lesson is null)").count())
        return train(documents, words, rounds)

    monkeypatch.setattr(language_model, "trained", watched)
    language_model.language_scores(docs, rounds=1)
    assert seen == [len(ROWS)]


def test_each_distinct_word_is_worked_out_once():
    texts = ["One two\tTWO", None, "", "two three one " * 50]
    hashes, numbers, lengths = language_model._numbered(pa.table({"text": texts}))
    assert lengths.tolist() == [4, 1, 1, 151] and len(hashes) == 4
    tokens = [w for t in texts for w in [*(t or "").lower().encode().split(), b" end of text "]]
    assert hashes[numbers].tolist() == [xxhash.xxh3_64_intdigest(w) for w in tokens]


def test_slopes_of_the_network_against_finite_differences():
    draw = np.random.default_rng(2)
    model = RecurrentModel(np.arange(103, 0, -1), words=100, hidden=4)
    for x in model.p.values():
        x += draw.normal(0, 0.5, x.shape)
    texts = [draw.integers(0, 103, n).astype(np.int32) for n in (14, 9, 5, 3, 2)]
    laid = lay_out(texts, 2)  # some texts begin where another one ends
    [(tokens, places, before, first, state)] = model._windows(laid, 7, 32)
    slopes = model._gradients(tokens, places != NONE, before, first, state)
    for name, (rows, slope) in slopes.items():
        found = np.zeros_like(model.p[name])
        found[rows] = slope
        for at in zip(*np.unravel_index(np.argsort(-abs(found), axis=None)[:12], found.shape), strict=True):
            kept, loss = model.p[name][at], []
            for step in (0.01, -0.01):
                model.p[name][at] = kept + step
                loss.append(-model.log_likelihoods(texts, 7).sum() / sum(map(len, texts)))
            model.p[name][at] = kept
            assert found[at] == pytest.approx((loss[0] - loss[1]) / 0.02, rel=0.02, abs=1e-4)


def test_nearest_vectors_against_brute_force(spark):
    points = np.random.default_rng(3).standard_normal((400, 8)).round(3)
    rows = [(k, v.tolist()) for k, v in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=5).collect()
    hits = 0
    for q in (0, 100, 200, 300):
        apart = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(400), apart)) if k != q][:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert hits >= 18 and {r.query_id for r in found} == {0, 100, 200, 300}


@needs_vocabulary
def test_empty_table(docs):
    none = docs.limit(0)
    for result in (
        token_counts.token_counts(none, vocabulary_path()),
        online_packing.pack_online(none, vocabulary_path()),
        matrix_packing.pack_matrices(none, vocabulary_path()),
        quality.judged(none),
        near_duplicates.near_duplicates(none),
        line_dedup.drop_shared_lines(none),
        source_mixing.mix_documents(none),
        language_model.language_scores(none),
    ):
        assert result.count() == 0
