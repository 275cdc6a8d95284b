"""The document queries as a user runs them, on a small folder made up for these tests,
against plain Python versions of what they return."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from placeflow.llm import language_model, line_dedup, online_packing, source_mixing, token_counts
from placeflow.llm.common import WORD_PATTERN, bucketed
from placeflow.llm.tokenizer import vocabulary_path

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
LONG = "A rather long text, with 漢字 and more. " * 2500
TEXTS = [
    None,
    "",
    " \t\n\x0b",
    LONG,
    "No break \x1c here\r\nMENU \n\nmenu",
    "<|endoftext|> it's",
    *[f" Menu\nown line {k}\n\n" + "some words again " * (3 * k) for k in range(30)],
    "same text",
    "same text",
]
SOURCES = ["b", "a", None, "c"]
ROWS = [(k * 7, text, "en", SOURCES[k % 4]) for k, text in enumerate(TEXTS)]


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def token_ids():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary_path())
    return {i: whole.encode(t or "", add_special_tokens=False).ids for i, t, *_ in ROWS}


@needs_vocabulary
def test_token_counts(spark, folder, token_ids):
    found = token_counts.document_token_counts(spark, folder).collect()
    assert {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {
        (i, len((t or "").encode()), len(token_ids[i]), len(token_ids[i]) > 1024) for i, t, *_ in ROWS
    }


@needs_vocabulary
def test_packed_pieces_give_back_every_document(spark, folder, token_ids):
    pieces = online_packing.packed_documents(spark, folder).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(of_document) == set(token_ids)
    for i, found in of_document.items():
        ids, at = [*token_ids[i], 1], 0
        for p in sorted(found, key=lambda p: p.start):
            part = np.array(ids[at : at + p.length], "<u4").tobytes()
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, crc32(part), len(ids))
            at += p.length
        assert at == len(ids)
    for found in of_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048


def test_lines_of_many_documents_are_dropped(spark, folder):
    keys = {i: [lower(x.strip(" \t\n\x0b\x0c\r")) for x in (t or "").split("\n")] for i, t, *_ in ROWS}
    holders = Counter(key for found in keys.values() for key in set(found))
    expected = set()
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i], strict=True) if not k or holders[k] < 10]
        digest = sha256("\n".join(kept).encode()).hexdigest()
        expected.add((i, len(lines), len(lines) - len(kept), digest))
    found = line_dedup.documents_without_shared_lines(spark, folder).collect()
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == expected


def test_mix_targets(spark, folder):
    sizes = defaultdict(int)
    for _, text, _, source in ROWS:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    targets, left, share = {}, set(order), 1.5 * sum(sizes.values())
    while left:
        unit = share / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * unit > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if full else weights[s] * unit for s in full or left}
        share -= sum(targets[s] for s in full)
        left = left - full if full else set()
    found = {r.doc_id: r for r in source_mixing.mixed_words(spark, folder).collect()}
    assert len(found) == len(ROWS)
    for i, text, _, source in ROWS:
        r = found[i]
        assert (r.size, r.source_size) == (len(words(text)), sizes[source])
        assert math.isclose(r.target, targets[source]) and 0 <= r.taken <= 2 * r.size


def test_baseline_of_the_language_model(spark, folder):
    tokens = {i: [*words(lower(t or "")), None] for i, t, *_ in ROWS}
    held = {i: crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(x for i, found in tokens.items() if not held[i] for x in found)
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    found = language_model.document_language_scores(spark, folder).collect()
    assert len(found) == len(ROWS) and any(held.values())
    for r in found:
        own = tokens[r.doc_id]
        known = sum(counts[x] > 0 for x in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), known, total)
        base = sum(math.log10((counts[x] + 0.1) / below) for x in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_rows_without_an_id_are_dealt_to_many_buckets(spark):
    rows = [(None, f"text {k}") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    dealt, count = bucketed(docs, bucket_bytes=100)
    assert count > 10 and dealt.select("__bucket").distinct().count() > 10
