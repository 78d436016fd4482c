"""Corpus operators against plain Python on small tables that hold odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from salesmart.llm import bpe, idcoder, idfiles, jaccard, language, lines, neighbours, packing, pages, quality, sharding

from ..plans import physical_plan

SCHEMA = "doc_id long, text string, lang string, ids string, row long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = [a + b for a in ("ta", "Ré", "mo", "x") for b in ("n", "sti", "", "lo", "ß")]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    near = [t + " end" for t in texts[:8] if len(t) > 200]
    odd = ["", " \n\t", "one", "ONE two three", "a  b \n\n   c", texts[0], "same line of text\n" * 5, "word " * 3000]
    return [(i, t, "en", "clash", i) for i, t in enumerate(texts + near + odd)] + [(900, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def awkward(spark, rows):
    """The same with a row repeated and one without an id."""
    return spark.createDataFrame([*rows, rows[3], (None, "text of no one in particular", "en", "", 1)], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_repeated_lines_stay_in_the_first_document(docs, awkward, rows):
    holders = defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[line.strip(" \t\n\r\x0b\f").lower()].add(i)
    kept = {r["doc_id"]: r for r in lines.drop_lines(docs, lines.line_bitmaps(docs)).collect()}
    for i, t, *_ in rows:
        want = [s for s in (t or "").split("\n") if len(k := s.strip(" \t\n\r\x0b\f").lower()) < 10 or min(holders[k]) == i]
        assert (kept[i]["text"] or "") == "\n".join(want) and kept[i]["ids"] == (None if t is None else "clash")
    assert lines.drop_lines(awkward, lines.line_bitmaps(awkward)).count() == len(rows) + 2


def test_near_duplicates_equal_all_pairs(docs, awkward, rows):
    sets = {}
    for i, t, *_ in rows:
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard.near_duplicates(awkward).where("doc_id is null").first()["component_id"] is None


def test_repeated_ids_lose_only_their_copies(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(1, one), (5, one + " end"), (5, two), (6, three), (6, three), (7, four), (7, four + " end"), (8, None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"], (r["text"] or "").removesuffix(" end")) for r in kept) == [(1, one), (5, two), (6, three), (7, four), (8, "")]


def test_a_group_links_through_intermediate_sets():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 300).astype(np.uint64)
    chain = [np.sort(np.concatenate((base[k * 10:], rng.integers(0, 1 << 60, k * 10).astype(np.uint64)))) for k in range(12)]
    got = jaccard.link_group(chain, 80)
    sets = [set(s.tolist()) for s in chain]
    root = list(range(12))
    for _ in range(12):
        for i in range(12):
            for j in range(12):
                if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    assert got.tolist() == root


def test_shards_are_even_and_slots_have_no_gaps(awkward, rows):
    slots = defaultdict(list)
    for r in sharding.assign_shards(awkward, shards=7).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(map(len, slots.values())) == len(rows) + 2


def test_text_figures_equal_plain_counts(docs, rows):
    got = {r["doc_id"]: r for r in quality.text_figures(docs, ["doc_id"]).collect()}
    for i, t, *_ in rows:
        w = (t or "").split()
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for d in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))


def test_cutoffs_need_enough_labels_and_reject_few_good_documents():
    few = [("en", "symbol_share", 0, 30, 5), ("en", "symbol_share", 20, 0, 40)]
    many = [("en", "symbol_share", 0, 9000, 5), ("en", "symbol_share", 10, 900, 1), ("en", "symbol_share", 20, 0, 400)]
    assert quality.choose_cutoffs(few) == {}
    assert 0.5 < quality.choose_cutoffs(many)["en"]["symbol_share"] <= 1
    assert abs(quality.binomial_tail(2, 10, 0.3) - 0.3827827864) < 1e-9


@pytest.mark.parametrize("ids", [[], [5], list(range(9000)), [2**32 - 1, 0] * 50, [7] * 20000])
def test_id_blocks_round_trip_and_show_damage(ids):
    blocks = idcoder.encode_blocks(np.array(ids, np.uint32))
    assert [i for b in idcoder.decode_blocks(blocks) for i in b.tolist()] == ids if ids else blocks == []
    if ids:
        damaged = blocks[0][:4] + bytes([blocks[0][4] ^ 1]) + blocks[0][5:]
        with pytest.raises(ValueError):
            list(idcoder.decode_blocks([damaged]))


def test_written_ids_and_packed_pieces_hold_every_token(spark, docs, awkward, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    idfiles.write_ids(docs, f"{scratch}/ids", path, end_id=2, files=3)
    start = 0
    for r in idfiles.read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, [*want[r["doc_id"]], 2])
        start += len(want[r["doc_id"]]) + 1
    packed = packing.pack_documents(docs, path, end_id=0, capacity=64).orderBy("doc_id", "piece").collect()
    found, places = defaultdict(list), defaultdict(list)
    for r in packed:
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == {i: [*ids, 0] for i, ids in want.items()}
    for s in places.values():
        assert [o for o, _ in sorted(s)] == [sum(n for _, n in sorted(s)[:k]) for k in range(len(s))] and sum(n for _, n in s) <= 64
    assert packing.pack_documents(awkward, path, end_id=0).where("doc_id is null").count() == 1


def test_bpe_equals_tiktoken(docs, rows):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()}
    for i, t, *_ in rows:
        assert np.frombuffer(out[i]["ids"], "<u4").tolist() == known.encode_ordinary(t or "")
        assert out[i]["decoded"] == (t or "").encode()


def bigram_scores(documents):
    """The number of learned tokens, and every id's log10 probability by the formula."""
    learned, pairs = Counter(), Counter()
    texts = [(i, [*words(t), b" "]) for i, t, *_ in documents]
    for i, w in texts:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            learned.update(w)
            pairs.update(zip([b"", *w], w))
    total, size = sum(learned.values()), sum(learned.values()) + 0.5 * (len(learned) + 1)
    want = defaultdict(float)
    for i, w in texts:
        want[i] = sum(
            np.log10((pairs[v, x] + language.PRIOR * (learned[x] + 0.5) / size) / (learned[v or b" "] + language.PRIOR))
            for v, x in zip([b"", *w], w)
        )
    return total, want


def test_language_model_equals_its_formula(awkward, rows):
    total, want = bigram_scores([*rows, rows[3], (None, "text of no one in particular")])
    for r in language.score_documents(awkward).collect():
        assert r["train_tokens"] == total and abs(r["score"] - want[r["doc_id"]]) < 1e-3 * r["n_tokens"]


def test_uses_of_a_frequent_pair_are_spread_over_shards(spark, monkeypatch):
    documents = [(i, "of the " * 10 + f"word{i} word{i % 7}") for i in range(400)]
    score = language._score

    def bounded(*model):
        run = score(*model)

        def check(key, table):
            uses = sum(m for n, m in zip(table["words"].to_pylist(), table["tokens"].to_pylist()) if n)
            if uses > 1500:
                raise ValueError(f"{uses} tokens in a shard planned for 500")
            return run(key, table)

        return check

    monkeypatch.setattr(language, "SHARD_TOKENS", 500)
    monkeypatch.setattr(language, "_score", bounded)
    total, want = bigram_scores(documents)
    found = language.score_documents(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert len(found) == 400 and {r["train_tokens"] for r in found} == {total}
    assert all(abs(r["score"] - want[r["doc_id"]]) < 1e-3 * r["n_tokens"] for r in found)


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = sum(len(set(np.argsort(-(units @ units[q]))[1:6].tolist()) & set(ids)) for q, ids in found.items())
    assert sorted(found) == list(range(0, 600, 50)) and hits >= 0.9 * 5 * len(found)


def test_queries_copied_to_every_block_are_not_broadcast(spark, scratch):
    spark.range(1, 200).selectExpr("id as vec_id", "array(id, 1.0D) as embedding").write.parquet(f"{scratch}/embeddings.parquet")
    assert "Broadcast" not in physical_plan(neighbours.embedding_neighbours(spark, scratch))


def test_page_text_loses_markup_and_site_templates(spark):
    article = "<article><h1>Title &amp; more</h1><p>Text <b>of</b> page {0}<br>two<div class='comments'>no</div></article>"
    rows = [(i, "https://a.example/x", f"<nav>menu</nav><div>Member of a ring</div>{article.format(i)}<script>'<p>'</script>") for i in range(8)]
    rows += [(20, "https://b.example/", f"<div>Member of a ring</div><p>Own text {k}</p>") for k in range(2)]
    rows += [(30 + i, "https://c.example/", f"<div><span>Join us</span></div><p>Page {i}</p>") for i in range(8)] + [(50, None, None), (51, "x", "a < b")]
    out = defaultdict(list)
    for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        out[r["page_id"]].append(r["text"])
    assert out[3] == ["Title & more Text of page 3 two"] and out[33] == ["Page 3"]
    assert sorted(out[20]) == [f"Member of a ring Own text {k}" for k in range(2)] and out[50] == [""] and out[51] == ["a < b"]


def test_articles_published_at_many_addresses_keep_their_text(spark):
    body = "<h1>Found</h1><section><p>A comet was found.</p><ul><li>It is green.</li></ul></section>"
    wrapped = "<article><div>{0}<div>Rate this page</div></div></article>"
    plain = "<div>Rate this page</div><div>{0}</div>"
    rows = []
    for host, page in (("a", wrapped), ("b", plain)):
        rows += [(host, f"https://{host}.example/found?from={i}", page.format(body)) for i in range(9)]
        rows += [(f"{host}{i}", f"https://{host}.example/{i}", page.format(f"<p>Other text {i}</p>")) for i in range(9)]
    out = defaultdict(set)
    for r in pages.main_text(spark.createDataFrame(rows, "name string, url string, html string")).collect():
        out[r["name"]].add(r["text"])
    assert out["a"] == out["b"] == {"Found A comet was found. It is green."}
    assert out["a4"] == out["b4"] == {"Other text 4"}


@pytest.mark.parametrize("around", [
    "<div class='content-sidebar-wrap'>{}</div>", "<div class='layout has-sidebar'><div id='header-offset'>{}</div></div>",
    "<main><div class='has-comments'>{}</div></main>", "<div class='with-nav'><main>{}</main><div class='nav'>Menu</div></div>",
])
def test_names_of_layouts_do_not_drop_their_article(around):
    article = "<article><p>Own text</p><div class='share'>Share</div></article><div class='sidebar'>Side</div>"
    assert pages.Page(around.format(article)).text(set()) == "Own text"


def test_comments_that_are_articles_are_dropped():
    comments = "<div id='comments' class='comments-area'><article>First!</article></div>"
    for page in (f"<main><article>Own text</article>{comments}</main>", f"<div class='has-sidebar'><article>Own text</article>{comments}</div>"):
        assert pages.Page(page).text(set()) == "Own text"


def test_only_frequent_subtrees_of_a_host_are_gathered(spark):
    rows = [("https://a.example/", f"<div>All</div><div>Part {i // 5}</div><p>Page {i}</p>") for i in range(100)]
    found = pages.site_templates(spark.createDataFrame(rows, "url string, html string"))
    assert [len(r["templates"]) for r in found.collect()] == [1]
    # The share is judged below the aggregate that gathers.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("pages")


def test_empty_tables_give_no_rows(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        lines.drop_lines(none, lines.line_bitmaps(none)), jaccard.near_duplicates(none), sharding.assign_shards(none),
        quality.judge(none, labels), packing.pack_documents(none, path, 0), language.score_documents(none),
        pages.main_text(none.select(F.lit("").alias("url"), F.col("text").alias("html"))),
    ]
    idfiles.write_ids(none, f"{scratch}/none", path, 2)
    assert [r.count() for r in [*results, idfiles.read_ids(spark, f"{scratch}/none")]] == [0] * 8
