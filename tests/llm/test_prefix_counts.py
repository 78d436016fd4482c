"""Token counts of prefixes against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm.prefixcounts import PrefixCounter, bytes_within, document_token_counts, prefix_counts, tokens_before

# Made up for the test: words, signs and pieces of letters that a normaliser composes or changes.
PIECES = [
    "the", "running", "I'LL", "don't", "'s", "'re", "'r", "'", "''", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "　",
    "12", "½", "É", "é", "́", "İ", "K", "Σ", "ß", "한글", "한", "हिन्दी", "中文", "👩‍👩", "\x00",
    "?", "!!", "...", "</w>", "<|endoftext|>", "<|endoftext|", "<|startoftext|>", "aaaaaaa", "x" * 40,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=3)), max_size=7).map("".join))
def test_every_prefix_has_the_librarys_count(counter, library, text):
    steps = np.frombuffer(next(counter.steps([text.encode()])), np.int8)
    assert len(steps) == len(text.encode())
    for n in range(len(text) + 1):
        assert steps[:len(text[:n].encode())].sum(dtype=int) == library(text[:n]), text[:n]


def test_counts_of_odd_rows(spark, tokenizer_file, library):
    texts = [None, "", " \n ", "Hello, world!", "Hello, world!", "word " * 30_000, "Ab1é" * 20_000]
    docs = spark.createDataFrame(
        [(k // 2 if k else None, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int"
    )
    got = sorted((r.n_bytes, r.n_tokens) for r in prefix_counts(docs, tokenizer_file).collect())
    assert got == sorted((len((t or "").encode()), library(t or "")) for t in texts)
    assert prefix_counts(docs.limit(0), tokenizer_file).count() == 0


def test_budget_questions_are_answered_by_the_steps(spark, tokenizer_file, library):
    text = "Überlange Wörter, 漢字 and 12 numbers: <|endoftext|> isn't the end. " * 3
    docs = spark.createDataFrame([(k, text) for k in range(0, 90, 7)], "doc_id long, text string")
    counted = prefix_counts(docs, tokenizer_file).withColumn("fits", bytes_within("steps", "doc_id"))
    for r in counted.withColumn("fitting_tokens", tokens_before("steps", "fits")).collect():
        fits = [n for n in range(len(text) + 1) if library(text[:n]) <= r.doc_id]
        assert r.fits == len(text[:fits[-1]].encode())
        assert r.fitting_tokens == library(text[:fits[-1]])


def test_all_documents_of_a_folder(spark, sf0001, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_token_counts(spark, sf0001).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        k: (len(t.encode()), library(t), library(t) > 2048) for k, t in docs.items()
    }
