"""Byte-level BPE encoding and decoding of whole texts with numpy.

Distinct pieces of text are sorted into matrices of similar length, one piece
a row. In each round every row merges its leftmost pair of least rank; pairs
are looked up in a hash table, and rows without a pair left leave the matrix.
Pieces longer than any matrix are merged through a heap instead, with the same
result.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.chunks import ChunkEncoder

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Widths of the matrices, and cells in one of them at most.
WIDTHS = (2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64, 128)
CELLS = 1 << 19
_SLOTS = 1 << 21
_NO_RANK = np.int32(np.iinfo(np.int32).max)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class PairTable:
    """Open-addressing hash table from a pair of ids to the rank of their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.keys = np.full(_SLOTS, -1, np.int64)
        self.values = np.full(_SLOTS, _NO_RANK)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) % _SLOTS

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], _NO_RANK)
        rest = np.flatnonzero((found != keys) & (found >= 0))
        while len(rest):
            slot[rest] = (slot[rest] + 1) % _SLOTS
            found = self.keys[slot[rest]]
            hit = found == keys[rest]
            out[rest[hit]] = self.values[slot[rest[hit]]]
            rest = rest[~hit & (found >= 0)]
        return out


class Bpe:
    """A vocabulary with its merges; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = ranks
        self.table = PairTable(ranks)
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes."""
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        size = np.array([len(p) for p in pieces])
        ids = self.bytes_to_ids[data]
        columns = np.arange(width)
        rank = np.where(
            columns[1:] < size[:, None], self.table.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1), _NO_RANK
        )
        done: list[bytes] = [b""] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            at = rank.argmin(axis=1)
            each = np.arange(len(row))
            least = rank[each, at]
            over = least == _NO_RANK
            if over.any():
                for r, n, found in zip(row[over].tolist(), size[over].tolist(), ids[over]):
                    done[r] = found[:n].astype("<u4").tobytes()
                more = ~over
                row, size, ids, rank, at, least = row[more], size[more], ids[more], rank[more], at[more], least[more]
                each = np.arange(len(row))
                if not len(row):
                    break
            width = ids.shape[1]
            behind = np.minimum(columns[:width - 1] + (columns[:width - 1] > at[:, None]), width - 1)
            ids[each, at] = least
            ids = np.take_along_axis(ids, behind, axis=1)
            size -= 1
            rank = np.take_along_axis(rank, np.minimum(behind[:, :-1], width - 2), axis=1)
            if width > 2:
                rank[:, -1][size < width - 1] = _NO_RANK
                for side in (at - 1, at):
                    inside = np.flatnonzero((side >= 0) & (side < size - 1))
                    k = side[inside]
                    rank[inside, k] = self.table.ranks(ids[inside, k], ids[inside, k + 1])
                last = np.flatnonzero(at >= size - 1)
                last = last[at[last] < width - 2]
                rank[last, at[last]] = _NO_RANK
            else:
                rank = np.full((len(row), 1), _NO_RANK)
        return done

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece of any length, by a heap of pairs and links to neighbours."""
        ranks, n = self.vocabulary, len(piece)
        ends = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        alive = [True] * n
        heap = [(r, k, k + 2) for k in range(n - 1) if (r := ranks.get(piece[k:k + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not alive[start] or middle >= n or ends[middle] != end or not alive[middle]:
                continue
            alive[middle] = False
            ends[start] = end
            if end < n:
                before[end] = start
                if (r := ranks.get(piece[start:ends[end]])) is not None:
                    heapq.heappush(heap, (r, start, ends[end]))
            if (left := before[start]) >= 0 and (r := ranks.get(piece[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        return np.array([ranks[piece[k:ends[k]]] for k in range(n) if alive[k]], "<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        out: dict[str, bytes] = {}
        by_width: dict[int, list] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            whole = self.vocabulary.get(raw)
            if whole is not None:
                out[piece] = whole.to_bytes(4, "little")
            elif len(raw) > WIDTHS[-1]:
                out[piece] = self.merge_long(raw)
            else:
                by_width.setdefault(next(w for w in WIDTHS if w >= len(raw)), []).append((piece, raw))
        for width, rows in by_width.items():
            for k in range(0, len(rows), CELLS // width):
                part = rows[k:k + CELLS // width]
                out.update(zip((p for p, _ in part), self.merge_rows([raw for _, raw in part], width)))
        return out

    def encode_many(self, chunks: list[str]) -> list[bytes]:
        split = regex.compile(PATTERN).findall
        pieces = [[c] if c[1:].isalpha() and (c[0] == " " or c[0].isalpha()) else split(c) for c in chunks]
        found = self.encode_pieces(list(set(chain.from_iterable(pieces)))).__getitem__
        return [b"".join(map(found, p)) for p in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        first = np.cumsum(lengths) - lengths
        return self.pool[np.arange(int(lengths.sum())) + np.repeat(self.offsets[ids] - first, lengths)].tobytes()


_LOADED: dict[str, tuple[Bpe, ChunkEncoder]] = {}


def _load(path: str) -> tuple[Bpe, ChunkEncoder]:
    """One vocabulary and cache for each Python worker."""
    if path not in _LOADED:
        with open(path, "rb") as file:
            bpe = Bpe(read_ranks(file.read()))
        _LOADED[path] = bpe, ChunkEncoder(bpe.encode_many)
    return _LOADED[path]


_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_BYTES = pa.schema([*_IDS, ("decoded", pa.binary())])
#: Id bytes sent on at a time.
SENT = 1 << 23

Batches = Iterator[pa.RecordBatch]


def encoding(ranks_file: str) -> Callable[[Batches], Batches]:
    """Turns batches of (doc_id, text) into batches of (doc_id, ids)."""

    def run(batches: Batches) -> Batches:
        _, encoder = _load(ranks_file)
        for batch in batches:
            doc_ids, done, size, first = batch.column(0), [], 0, 0
            for ids in encoder.encode(t.as_py() or "" for t in batch.column(1)):
                done.append(ids)
                size += len(ids)
                if size > SENT:
                    yield pa.record_batch([doc_ids.slice(first, len(done)), pa.array(done, pa.binary())], schema=_IDS)
                    first, done, size = first + len(done), [], 0
            yield pa.record_batch([doc_ids.slice(first, len(done)), pa.array(done, pa.binary())], schema=_IDS)

    return run


def decoding(ranks_file: str) -> Callable[[Batches], Batches]:
    """Adds the bytes that the ids stand for to batches of (doc_id, ids)."""

    def run(batches: Batches) -> Batches:
        bpe, _ = _load(ranks_file)
        for batch in batches:
            decoded = [bpe.decode(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], schema=_BYTES)

    return run


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids, as little-endian unsigned 32-bit integers, of every row of ``docs``.

    Null and empty texts have no ids; null and repeated doc_ids are kept as
    they are. Strings of special tokens are ordinary text.
    """
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(encoding(ranks_file), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Rows of doc_id and ids with the bytes they stand for; null ids give no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(decoding(ranks_file), "doc_id long, ids binary, decoded binary")


def round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, and hashes of its ids and of the text they decode to."""
    ranks_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encode, decode = encoding(ranks_file), decoding(ranks_file)
    # Both steps in one pass, so that a task keeps one Python worker and one copy of the vocabulary.
    coded = docs.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids binary, decoded binary")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
