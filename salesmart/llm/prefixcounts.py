"""The number of tokens of every prefix of a text, found once and then only looked up.

For vocabularies whose words end in a marked symbol (BPE with ``</w>``). A
dynamic program walks along each word: the last token of a prefix is the one
that stays apart from the last token of the prefix before it, so every prefix
costs a few lookups and no encoding. Counts are kept as one signed step for
each byte of the text; sums of steps answer how many tokens the first bytes
have, and how much of a text fits into a budget.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

END = "</w>"
TOKEN_LIMIT = 2048
#: Distinct words, chunks and token pairs remembered by one Python worker, of each kind.
REMEMBERED = 1 << 20
#: Bytes of text whose new words are learned together.
GROUP_BYTES = 1 << 23
NEVER = 1 << 60

_SPACES = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256))
#: Letters, single digits and other characters, by the letters that stand for their kinds.
_RUNS = re.compile("L+|N|S+")
_LETTERS = re.compile(r"[^\W\d_]+")
_SIMPLE = re.compile("[a-z]+|[0-9]|[^a-z0-9]+")
_JOINING = re.compile(r"['\s]")
_CONTRACTED = re.compile("'(?:[stmd]|re|ve|ll)")
#: A character and those after it that may be composed with it.
_COMPOSED = regex.compile(r"(?s).[\p{M}\u1160-\u11FF]*")
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Merges:
    """Which tokens can stand side by side in an encoding, by the merges that build them."""

    def __init__(self, merges: list[tuple[str, str]]):
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in merges}
        self._apart: dict[tuple[str, str], bool] = {}
        self._edges: dict[tuple[str, int], list[tuple[str, int]]] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stand at one end of a token while it is built, and the rank that uses each up."""
        if (token, side) not in self._edges:
            edge, symbol, used = [], token, NEVER
            while symbol in self._parts:
                edge.append((symbol, used))
                parts = self._parts[symbol]
                symbol, used = parts[side], self._rank[parts]
            self._edges[token, side] = [*edge, (symbol, used)]
        return self._edges[token, side]

    def _meet(self, a: str, b: str, before: int) -> bool:
        """Whether a merge of lower rank than ``before`` joins the end of ``a`` with the start of ``b``."""
        for x, x_used in self._edge(a, 1):
            for y, y_used in self._edge(b, 0):
                rank = self._rank.get((x, y), NEVER)
                # Of merges with one rank the leftmost comes first.
                if rank < before and rank < x_used and rank <= y_used:
                    return True
        return False

    def apart(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when they follow each other."""
        known = self._apart.get((a, b))
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            known = self._apart[a, b] = not self._meet(a, b, NEVER)
        return known

    def reachable(self, symbols: list[str]) -> set[str]:
        """The tokens, out of ``symbols`` and merged ones, that encoding their own characters gives."""
        found = set(symbols) - self._parts.keys()
        for token, (a, b) in self._parts.items():
            if a in found and b in found and not self._meet(a, b, self._rank[a, b]):
                found.add(token)
        return found


def _reach(texts: Iterable[str]) -> dict[str, int]:
    """For the last two characters of every text, the length of the longest that ends so."""
    reach: dict[str, int] = {}
    for text in texts:
        reach[text[-2:]] = max(len(text), reach.get(text[-2:], 1))
    return reach


class PrefixCounter:
    """Steps of the token count along texts, for one ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        special = [t["content"] for t in content["added_tokens"]]
        self._merges = Merges([tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        tokens = self._merges.reachable([t for t in model["vocab"] if t not in special])
        self._tokens = tokens
        self._open_reach = _reach(t for t in tokens if not t.endswith(END))
        self._closed_reach = _reach(t.removesuffix(END) for t in tokens if t.endswith(END))
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        tokenizer = Tokenizer.from_file(path)
        self._normal = tokenizer.normalizer.normalize_str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._words: dict[str, bytes] = {}
        self._chunks: dict[bytes, bytes] = {b"": b""}
        self._form = cache(self._form_of)
        self._kind = cache(self._kind_of)

    def _form_of(self, c: str) -> str:
        """The normalised character if it is as long as the original, else nothing."""
        form = self._normal(c)
        return form if len(form.encode()) == len(c.encode()) else ""

    def _kind_of(self, c: str) -> str:
        """L, N, S or W: how the tokenizer's own pattern treats a character."""
        first = self._cut("a" + c)
        if first[0][1] == (0, 2):
            return "L"
        if len(first) == 1:
            return "W"
        return "S" if self._cut("?" + c)[0][1] == (0, 2) else "N"

    def _learn(self, words: Iterable[str]) -> None:
        """Finds the steps for each byte of normalised words that the pattern does not cut.

        In alphabetical order, so that a word goes on from the prefix it shares with the one before.
        """
        before, last, counts, ended = "", [""], [0], [0]
        tokens, apart = self._tokens, self._merges.apart
        for word in sorted(words):
            text = word.encode().decode("latin-1").translate(_WRITTEN)
            shared = len(os.path.commonprefix([before, text]))
            del last[shared + 1:], counts[shared + 1:], ended[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                pair = text[max(0, end - 2):end]
                for start in range(max(0, end - self._closed_reach.get(pair, 1)), end):
                    token = text[start:end] + END
                    if token in tokens and (not start or apart(last[start], token)):
                        ended.append(counts[start] + 1)
                        break
                for start in range(max(0, end - self._open_reach.get(pair, 1)), end):
                    token = text[start:end]
                    if token in tokens and (not start or apart(last[start], token)):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            before = text
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            # A count differs from the next by less than the longest token, so it fits into a byte.
            if word.isascii():
                steps = bytes([b - a & 255 for a, b in pairwise(ended)])
            else:
                bounds = [0, *accumulate(len(c.encode()) for c in word)]
                steps = b"".join((ended[b] - ended[a] & 255).to_bytes(b - a, "little") for a, b in pairwise(bounds))
            self._words[word] = steps

    def _known_word(self, word: str) -> bytes:
        if word not in self._words:
            self._learn([word])
        return self._words[word]

    def _normalised(self, text: str) -> bytes:
        """Steps for each byte of a text that normalising does not change."""
        kinds = "".join(map(self._kind, text))
        steps, at = [], 0
        for run in _RUNS.finditer(kinds):
            start, end = max(run.start(), at), run.end()
            if run.start() > at:
                steps.append(bytes(len(text[at:run.start()].encode())))
            if start == end:
                continue
            short = _CONTRACTED.match(text, start) if text[start:end] == "'" else None
            if short:
                end = short.end()
                whole = _total(self._known_word(short[0]))
                steps.append(self._known_word("'"))
                if end - start == 3:
                    steps.append(self._known_word(text[start + 1]))
                steps.append(np.int8(whole - (end - start - 1)).tobytes())
            else:
                steps.append(self._known_word(text[start:end]))
            at = end
        return b"".join(steps) + bytes(len(text[at:].encode()))

    def _changed(self, text: str) -> bytes:
        """Steps for a text that normalising changes: every prefix of its words is normalised by itself."""
        parts: list[str] = []
        kind = ""
        for group in _COMPOSED.findall(text):
            form = self._normal(group)
            # What follows a letter or a sign may belong to its word, and letters to the apostrophe before them.
            if not kind or kind in "NW" or (kind != self._kind(form[0]) and parts[-1][-1] != "'"):
                parts.append(group)
            else:
                parts[-1] += group
            kind = self._kind(form[-1])
        steps = []
        for part in parts:
            before = 0
            for n, c in enumerate(part, 1):
                count = _total(self._normalised(self._normal(part[:n])))
                steps.append(np.int8(count - before).tobytes() + bytes(len(c.encode()) - 1))
                before = count
        return b"".join(steps)

    def _plain(self, text: str) -> bytes:
        """Steps for a text in which special tokens count as ordinary characters."""
        if text.isascii():
            lower = text.lower()
            # Without an apostrophe or white space, words are what the simple pattern finds.
            return self._normalised(lower) if _JOINING.search(lower) else b"".join(map(self._known_word, _SIMPLE.findall(lower)))
        form = "".join(map(self._form, text))
        return self._normalised(form) if self._normal(text) == form else self._changed(text)

    def _chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        steps, at = [], 0
        for found in self._special.finditer(text):
            # Until its last character has come, a special token is ordinary text that may belong to a word before it.
            started = self._plain(text[at:found.end() - 1])
            whole = _total(self._plain(text[at:found.start()])) + 1
            steps += [started, np.int8(whole - _total(started)).tobytes()]
            at = found.end()
        return b"".join([*steps, self._plain(text[at:])])

    def steps(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """How the token count changes with each byte of UTF-8 texts; a character counts at its first byte."""
        for group in _groups(texts):
            chunks = [text.translate(_SPACES).split(b" ") for text in group]
            new = set(chain.from_iterable(chunks)) - self._chunks.keys()
            if len(self._chunks) + len(new) > REMEMBERED:
                self._chunks = {b"": b""}
                new = set(chain.from_iterable(chunks)) - {b""}
            self._learn(set(_LETTERS.findall(b" ".join(new).decode().lower())) - self._words.keys())
            self._chunks.update((chunk, self._chunk(chunk)) for chunk in new)
            for of_text in chunks:
                yield b"\0".join(map(self._chunks.__getitem__, of_text))


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


@cache
def _counter(tokenizer_file: str) -> PrefixCounter:
    """One for each Python worker."""
    return PrefixCounter(tokenizer_file)


def prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, steps.

    ``steps`` holds a signed byte for each UTF-8 byte of the text; the first n
    of them add up to the number of tokens of the text cut after n bytes (within
    a character: after it). ``docs`` needs doc_id and text; other columns are
    ignored. A null or empty text has no tokens, texts of any length are counted
    whole, null ids and repeated rows are kept, an empty table gives no rows.
    Time grows with a text's length, except for words of decomposed letters,
    where it grows with the square of the word's.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            steps = list(counter.steps(t.as_py() or b"" for t in batch.column(1).cast(pa.binary())))
            yield pa.record_batch(
                [batch.column(0), pa.array(map(len, steps), pa.int64()), pa.array(map(_total, steps), pa.int64()),
                 pa.array(steps, pa.binary())],
                names=["doc_id", "n_bytes", "n_tokens", "steps"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, steps binary")


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, n_bytes: pd.Series) -> pd.Series:
    """The number of tokens of a text's first ``n_bytes`` bytes, by its steps."""
    return pd.Series([_total(s[:n]) for s, n in zip(steps, n_bytes)], dtype="int64")


@F.pandas_udf(LongType())
def bytes_within(steps: pd.Series, n_tokens: pd.Series) -> pd.Series:
    """The length in bytes of a text's longest prefix of whole characters with at most ``n_tokens`` tokens."""
    return pd.Series([_fitting(np.frombuffer(s, np.int8), n) for s, n in zip(steps, n_tokens)], dtype="int64")


def _fitting(steps: np.ndarray, budget: int) -> int:
    counts = np.cumsum(steps, dtype=np.int64)
    return int(np.flatnonzero(np.concatenate(([0], counts)) <= budget)[-1])


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether each is longer than 2,048 tokens."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = prefix_counts(docs, os.path.join(tokenizers, "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
