"""The corpus pipeline on small tables with odd rows and columns named like its own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, kept string, n_dropped int, text_hash int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = [a + b + c for a in ("ta", "re", "mo", "xi", "lu") for b in ("n", "sti", "ra", "lo", "va", "ke") for c in "aeiou"]

    def text(n: int) -> str:
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))

    shared = text(1)
    texts = [text(8) for _ in range(20)] + [f"{text(6)}\n{shared}" for _ in range(3)]
    texts += [texts[4] + " end", texts[5], "too short", "", None, "same words again " * 60, text(3000)]
    return [(k, t, "en", "s", len(t or ""), "a", "b", 7, 8) for k, t in enumerate(texts)]


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.collect())


def test_stages_keep_what_they_should(spark, scratch, rows):
    rows = [*rows, rows[2], (None, rows[3][1] + " of no one", *rows[3][2:])]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, scratch)
    assert good.schema == docs.schema
    bad = {25, 26, 27, 28}
    assert sorted(map(repr, good.collect())) == sorted(repr(r) for r in docs.collect() if r.doc_id not in bad)

    unique = corpus_pipeline.drop_repeated_lines(spark, docs.where("doc_id is not null"), scratch)
    assert unique.columns == docs.columns
    found = {r.doc_id: r for r in unique.collect()}
    assert 24 not in found and found[21].text == "\n".join(rows[21][1].split("\n")[:-1]) and found[20].text == rows[20][1]
    assert all(r.n_chars == len(r.text or "") or r.text is None for r in found.values())
    assert {r[5:] for r in found.values()} == {("a", "b", 7, 8)}

    single = corpus_pipeline.keep_one_of_each_group(spark, docs.where("doc_id is not null"), scratch)
    assert single.schema == docs.schema
    assert ids(single) == [k for k in range(30) if k not in (23, 24)]


def test_pipeline_packs_what_is_left(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*range(24), 29}

    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
