"""Token counts and token alignment against the libraries' results on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pitlane.llm import token_counts, token_links
from pitlane.llm.byte_pieces import ByteVocabulary

SIGNS = [*"abT  '  \n\t.,!?é中😀 　\x1c\x85᠎19<>_-", "<|endoftext|>", "<s>", "'re", " the", "\r\n", "word", "▁"]


def model(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    made = ["".join(r.choices(SIGNS, k=r.randint(0, 80), weights=[3] * (len(SIGNS) - 1) + [0.1])) for _ in range(1500)]
    return ["", " ", "  ", "a", " a ", "\x00", "▁", "word " * 300, "a" * 3000, "\n" * 400 + "x", *made]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_ids_and_spliced_counts_equal_the_library(texts, name, plain):
    vocabulary = ByteVocabulary(model(name), plain)
    expected = [e.ids for e in vocabulary.library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == expected
    for window, overlap in ((5, 1), (64, 8)):
        assert token_counts.count_tokens(vocabulary, texts[:300], window, overlap) == list(map(len, expected[:300]))


def test_counted_rows(spark):
    long = "A fairly long line, of words. " * 5000
    table = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, long, 7), (3, long, 7), (None, "a<|endoftext|>b", 7)],
                                  "doc_id long, text string, n_tokens int")
    counted = token_counts.with_token_count(table, model("byte_bpe_50k.json"))
    library = ByteVocabulary(model("byte_bpe_50k.json")).library
    n = len(library.encode(long).ids)
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 3, n, n]
    assert token_counts.with_token_count(table.limit(0), model("byte_bpe_50k.json")).count() == 0


def plain_alignment(a: list[int], b: list[int], spelled_a: list[bytes], spelled_b: list[bytes], text: str):
    """Every pair of tokens is tried for overlap; groups end where tokens of both end."""
    if not text or b"".join(spelled_a) != f" {text}".encode() or b"".join(spelled_b) != f" {text}".encode():
        return 0, 0, 0, 0, "", {}
    ends_a, ends_b = (np.cumsum(list(map(len, s))).tolist() for s in (spelled_a, spelled_b))
    linked = [(a[i] << 32) | b[j] for i, e in enumerate(ends_a) for j, f in enumerate(ends_b)
              if max(e - len(spelled_a[i]), f - len(spelled_b[j])) < min(e, f)]
    groups, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        own = [",".join(str(x) for x, e in zip(ids, ends, strict=True) if last < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(own))
        last = end
    return len(a), len(b), len(groups), len(linked), ";".join(groups), {p: linked.count(p) for p in linked}


def test_alignment_equals_a_search_of_all_pairs(texts):
    texts = [t for t in texts if len(t) < 200]
    aligner = token_links.Aligner(model("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model("piece_bpe_32k.model"))
    for text, found in zip(texts, aligner.align(texts), strict=True):
        a, b = aligner.a.library.encode(f" {text}", add_special_tokens=False).ids, library.encode(text)
        expected = plain_alignment(a, b, [aligner.spelled_a[i] for i in a], [aligner.spelled_b[i] for i in b], text)
        assert (*found[:5], dict(zip(found[5].tolist(), found[6].tolist(), strict=True))) == expected, text


def test_product_of_sparse_rows():
    r = np.random.default_rng(3)
    a, b = r.integers(0, 3, (7, 5)), r.integers(0, 3, (5, 9))
    sparse = lambda m: token_links.Rows(np.r_[0, np.cumsum((m > 0).sum(1))], np.nonzero(m)[1], m[m > 0], m.shape[1])
    found, full = token_links.product(sparse(a), sparse(b)), np.zeros((7, 9), int)
    full[np.repeat(np.arange(7), np.diff(found.start)), found.column] = found.value
    assert (full == a @ b).all()


@pytest.mark.parametrize("few", [0, 10**6])
def test_link_counts(spark, monkeypatch, few):
    monkeypatch.setattr(token_links, "BROADCAST_PAIRS", few)
    key = lambda a, b: (a << 32) | b
    rows = [(0, [key(1, 9), key(2, 9)], [3, 1]), (1, [key(2, 9), key(2, 8)], [2, 1]), (2, [], []), (3, [key(4, 8)], [1])]
    table = spark.createDataFrame(rows, "row long, pairs array<long>, times array<int>")
    found = {r.row: (r.n_best, r.count_sum) for r in token_links.with_link_counts(table, "row").collect()}
    # both pairs of id 9 are linked three times, and both of id 8 once
    assert found == {0: (4, 12), 1: (3, 7), 2: (0, 0), 3: (1, 1)}


def test_aligned_rows(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (3, "same text"), (3, "same text"), (4, "a ▁ b")], "doc_id long, text string")
    found = token_links.with_alignment(table, model("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
    assert sorted((r.doc_id, r.alignment.n_links > 0) for r in found.collect()) == [(1, False), (2, False), (3, True), (3, True), (4, False)]
    assert found.limit(0).count() == 0 and found.select(F.sum("alignment.n_a")).first()[0] == 4
