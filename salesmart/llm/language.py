"""Scoring documents with a bigram language model learned from part of them.

The probability of a word after another is (c(pair) + M * P(word)) / (c(context) + M),
with P from smoothed word counts. Its logarithm is a term that depends on the
word and its context, less one that depends on the context alone. So tokens are
dealt out by word once: a shard counts its own words and their contexts, keeps
them as an Elias-Fano trie and scores every document's tokens against it. Only
sums per document travel on. Words too frequent for one shard are counted
beforehand and spread by context; pairs too frequent for one shard are counted
beforehand as well, and spread by document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bytehash import mix, segment_hashes, text_slices, words
from salesmart.llm.eliasfano import Trie
from salesmart.session import ensure_checkpoint_dir

#: Weight of the word's own probability, in counts.
PRIOR = 300.0
#: Tokens that a shard is planned for.
SHARD_TOKENS = 2_500_000
#: Folds by a checksum of the id; documents of this fold are held out.
FOLDS, HELD_OUT = 5, 1

_END = mix(np.array([1], np.uint64))
_START = mix(np.array([2], np.uint64))
_SLICE = 1 << 23
_ROWS = 1 << 15


def _held_out(doc_ids: list[int | None]) -> np.ndarray:
    return np.array([zlib.crc32(str(d).encode()) % FOLDS == HELD_OUT for d in doc_ids], bool)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashes of its tokens and tokens per row, ends included, for runs of rows."""
    for part in range(0, len(column), _ROWS):
        for row, data, bounds in text_slices(column.slice(part, _ROWS), _SLICE):
            starts, ends, counts = words(data, bounds)
            yield part + row, np.insert(segment_hashes(data, starts, ends), np.cumsum(counts), _END[0]), counts + 1


def _contexts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Upper half of the hash before each token, in its document."""
    before = np.concatenate((_START, tokens[:-1]))
    before[np.cumsum(counts) - counts] = _START[0]
    return (before >> np.uint64(32)).astype(np.uint32)


def _pair_names(tokens: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(tokens + mix(contexts.astype(np.uint64)))


def _places(values: np.ndarray, ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the values are in an ascending array, and where in it these are."""
    if not len(ascending):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    found = np.flatnonzero(ascending[at] == values)
    return found, at[found]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learned = ~_held_out(batch.column(0).to_pylist())
        for row, tokens, counts in _tokens(batch.column(1)):
            found, n = np.unique(tokens[np.repeat(learned[row:row + len(counts)], counts)], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])


def _count_pairs(frequent: np.ndarray):
    """Counts pairs of frequent words; a pair is no more frequent than either of its words."""
    contexts = np.unique(np.append(frequent, _START) >> np.uint64(32)).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = ~_held_out(batch.column(0).to_pylist())
            for row, tokens, counts in _tokens(batch.column(1)):
                before = _contexts(tokens, counts)
                chosen, _ = _places(tokens, frequent)
                chosen = chosen[np.repeat(learned[row:row + len(counts)], counts)[chosen]]
                chosen = chosen[_places(before[chosen], contexts)[0]]
                found, n = np.unique(_pair_names(tokens[chosen], before[chosen]), return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return run


def _deal(shards: int, frequent: np.ndarray, frequent_pairs: np.ndarray):
    """Packs tokens by shard: distinct words, uses of each, then context and document of every use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            held = _held_out(doc_ids)
            for row, tokens, counts in _tokens(batch.column(1)):
                before = _contexts(tokens, counts)
                document = np.repeat(np.arange(len(counts), dtype=np.uint16), counts)
                key = tokens.copy()
                often, _ = _places(tokens, frequent)
                key[often] = names = _pair_names(tokens[often], before[often])
                often = often[_places(names, frequent_pairs)[0]]
                key[often] = mix(document[often].astype(np.uint64) + np.uint64(base + row))
                document |= np.repeat(held[row:row + len(counts)], counts).astype(np.uint16) << np.uint16(15)
                shard = ((key >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((tokens, shard))
                tokens, before, document, shard = tokens[order], before[order], document[order], shard[order]
                new = np.flatnonzero(np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (shard[1:] != shard[:-1]))))
                uses = np.diff(np.append(new, len(tokens))).astype(np.uint32)
                edges = np.searchsorted(shard, np.arange(shards + 1))
                word_edges = np.searchsorted(new, edges)
                filled = np.flatnonzero(np.diff(edges))
                known = np.array([d is not None for d in doc_ids[row:row + len(counts)]], np.int64)
                names = np.array([d or 0 for d in doc_ids[row:row + len(counts)]], np.int64)
                about = np.stack((names, known, held[row:row + len(counts)].astype(np.int64), counts))
                packed = [
                    b"".join((
                        tokens[new[word_edges[s]:word_edges[s + 1]]].tobytes(), uses[word_edges[s]:word_edges[s + 1]].tobytes(),
                        before[edges[s]:edges[s + 1]].tobytes(), document[edges[s]:edges[s + 1]].tobytes(),
                    ))
                    for s in filled.tolist()
                ]
                # One shard also passes on what the documents are; such a row has no words.
                columns = [
                    np.append(filled, (base + row) % shards), np.full(len(filled) + 1, base + row),
                    np.append(np.diff(word_edges)[filled], 0), np.append(np.diff(edges)[filled], len(counts)),
                    pa.array([*packed, about.tobytes()], pa.binary()),
                ]
                yield pa.record_batch(
                    [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                    names=["shard", "first_row", "words", "tokens", "packed"],
                )
            base += len(doc_ids)

    return run


def _score(
    total: int, distinct: int, frequent: np.ndarray, frequent_counts: np.ndarray,
    frequent_pairs: np.ndarray, frequent_pair_counts: np.ndarray,
):
    size = total + 0.5 * (distinct + 1)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        tokens, contexts, rows, held = ([np.zeros(0, t)] for t in (np.uint64, np.uint32, np.int64, bool))
        firsts, sizes, out, slices = [], [], [], []
        for first, n, m, packed in zip(*(table.column(c).to_pylist() for c in ("first_row", "words", "tokens", "packed"))):
            if not n:
                firsts.append(first)
                sizes.append(-m)
                out.append(packed)
                continue
            found = np.frombuffer(packed, np.uint64, n)
            tokens.append(np.repeat(found, np.frombuffer(packed, np.uint32, n, 8 * n)))
            contexts.append(np.frombuffer(packed, np.uint32, m, 12 * n))
            document = np.frombuffer(packed, np.uint16, m, 12 * n + 4 * m)
            rows.append((len(slices) << 16) + (document & np.uint16(0x7FFF)).astype(np.int64))
            slices.append(first)
            held.append(document >> np.uint16(15) != 0)
        tokens, contexts, rows, held = (np.concatenate(c) for c in (tokens, contexts, rows, held))

        # Uses of frequent pairs are only partly here; their counts are known.
        spread, _ = _places(tokens, frequent)
        of_spread, place = _places(_pair_names(tokens[spread], contexts[spread]), frequent_pairs)
        spread, spread_counts = spread[of_spread], frequent_pair_counts[place]
        learned = ~held
        learned[spread] = False
        order = np.lexsort((contexts, tokens))
        order = order[learned[order]]
        w, c = tokens[order], contexts[order]
        new_word = np.concatenate(([True], w[1:] != w[:-1]))[: len(w)]
        new_pair = new_word | np.concatenate(([True], c[1:] != c[:-1]))[: len(w)]
        vocabulary = w[new_word]
        counts = np.diff(np.append(np.flatnonzero(new_word), len(w)))
        pairs = np.flatnonzero(new_pair)
        pair_counts = np.diff(np.append(pairs, len(w)))
        children = np.diff(np.append(np.flatnonzero(new_word[pairs]), len(pairs)))
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, vocabulary), len(frequent) - 1)
            counts = np.where(frequent[at] == vocabulary, frequent_counts[at], counts)
        share = (counts + 0.5) / size
        trie = Trie(vocabulary, children, c[pairs], np.log10(pair_counts + PRIOR * np.repeat(share, children)))

        seen = np.zeros(len(tokens), np.int64)
        if len(vocabulary):
            at = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
            seen = np.where(vocabulary[at] == tokens, counts[at], 0)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
            seen = np.where(frequent[at] == tokens, frequent_counts[at], seen)
        base = np.log10((seen + 0.5) / size)
        at, found = trie.find(tokens, contexts)
        score = base + np.log10(PRIOR)
        score[found] = trie.pair_logs(at[found])
        score[spread] = np.log10(spread_counts + PRIOR * (seen[spread] + 0.5) / size)
        # What a word's count takes off the token that follows it; nothing follows an end.
        score -= np.where(tokens == _END[0], 0.0, np.log10(seen + PRIOR))

        documents, place = np.unique(rows, return_inverse=True)
        known = np.bincount(place, seen > 0).astype(np.uint32)
        sums = [np.bincount(place, x) for x in (base, score)]
        edges = np.searchsorted(documents >> 16, np.arange(len(slices) + 1)).tolist()
        for first, low, high in zip(slices, edges, edges[1:]):
            firsts.append(first)
            sizes.append(high - low)
            columns = (sums[0], sums[1], known, (documents & 0xFFFF).astype(np.uint16))
            out.append(b"".join(c[low:high].tobytes() for c in columns))
        return pa.table([pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(out, pa.binary())],
                        names=["first_row", "size", "packed"])

    return run


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """Sums the shards' parts for one slice of documents; the part of negative size says what they are."""
    parts = list(zip(table.column("size").to_pylist(), table.column("packed").to_pylist()))
    n, about = next((-m, p) for m, p in parts if m < 0)
    names, named, held, counts = np.frombuffer(about, np.int64).reshape(4, n)
    base, score, known = np.zeros(n), np.zeros(n), np.zeros(n, np.int64)
    for m, packed in parts:
        if m > 0:
            document = np.frombuffer(packed, np.uint16, m, 20 * m)
            base[document] += np.frombuffer(packed, np.float64, m)
            score[document] += np.frombuffer(packed, np.float64, m, 8 * m)
            known[document] += np.frombuffer(packed, np.uint32, m, 16 * m)
    return pa.table({"doc_id": pa.array(names, mask=named == 0), "held_out": held != 0, "n_tokens": counts,
                     "n_known": known, "base_score": base, "score": score})


def _collected(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in ascending order and their counts."""
    rows = sorted((r[0] % (1 << 64), r[1]) for r in counts.collect())
    return np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.int64)


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document's log10 probability: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` needs doc_id and text. Tokens are words, A to Z in lower case, and
    an end; a null or blank text is an end alone. Documents whose id's checksum
    falls into the held-out fold are scored but not learned from; a null id
    counts as the text ``None``. ``base_score`` uses smoothed word counts alone.
    Repeated rows count and are scored each; an empty table gives no rows.
    """
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ensure_checkpoint_dir(docs.sparkSession)
    counts = typed.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = 1 + total // SHARD_TOKENS
    # At most eight times as many words, and as many pairs, as shards can be this frequent.
    too_many = F.col("n") * 8 * shards > total
    frequent, frequent_counts = _collected(counts.where(too_many))
    pairs = pair_counts = np.zeros(0, np.uint64)
    if shards > 1:
        found = typed.mapInArrow(_count_pairs(frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        pairs, pair_counts = _collected(found.where(too_many))
    if len(of_ends := frequent_counts[frequent == _END[0]]):
        ends = int(of_ends[0])
    else:
        ends = counts.where(F.col("word") == int(_END.view(np.int64)[0])).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    dealt = typed.mapInArrow(
        _deal(shards, frequent, pairs), "shard long, first_row long, words long, tokens long, packed binary"
    )
    parts = dealt.groupBy("shard").applyInArrow(
        _score(total, distinct, frequent, frequent_counts, pairs, pair_counts), "first_row long, size long, packed binary"
    )
    whole = parts.groupBy("first_row").applyInArrow(
        _add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return whole.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") - float(np.log10(ends + PRIOR))).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probabilities of all documents under a bigram model learned from four fifths of them."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"))
