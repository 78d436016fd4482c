"""Encoding whole texts with a byte-level BPE vocabulary, one distinct chunk at a time.

A byte-level BPE pre-tokenizer never joins a space to what stands before it,
so a text may be cut before any space that follows a non-space or precedes
one. The chunks between such cuts repeat a lot; each distinct chunk is encoded
once and a text's ids are its chunks' ids joined. The ids are the same as
those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

#: A space inside or at the end of a run of white space, where cutting could change the ids.
_UNSAFE = re.compile(r" (?<=\s )(?!\S)")
_SAFE_CUT = re.compile(r" (?=\S)")
#: A chunk ending in a letter or digit and a run of common punctuation: two pre-tokens.
_TAIL = re.compile(r"(.*[^\W_])([.,;:!?%#*$&|]+)", re.S)

#: Characters handled at a time, and distinct chunks remembered by one Python worker.
SLICE_CHARS = 1 << 21
REMEMBERED = 1 << 20
#: Chunks without white space that are encoded as one text.
TOGETHER = 4096


def cut(text: str) -> list[str]:
    """The text's chunks; every chunk but the first has lost one leading space."""
    return _SAFE_CUT.split(text) if _UNSAFE.search(text) else text.split(" ")


class ChunkEncoder:
    """Turns texts into little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]]):
        self._encode_many = encode_many
        self._known: dict[str, bytes] = {}

    def _learn(self, wanted: set[str]) -> None:
        new = wanted.difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known = {w: self._known[w] for w in wanted - new}
        tails = {}
        plain = []
        for w in new:
            m = _TAIL.fullmatch(w)
            if m:
                tails[w] = m.groups()
            else:
                plain.append(w)
        stems = {stem for stem, _ in tails.values()}.difference(self._known, new)
        plain += stems
        self._known.update(zip(plain, self._encode_many([" " + w for w in plain])))
        marks = list({mark for _, mark in tails.values()})
        ends = dict(zip(marks, self._encode_many(marks)))
        pending = []
        for w, (stem, mark) in tails.items():
            if stem in self._known:
                self._known[w] = self._known[stem] + ends[mark]
            else:
                pending.append(w)
        self._known.update(zip(pending, self._encode_many([" " + w for w in pending])))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for group in _slices(texts):
            parts = [cut(t) for t in group]
            self._learn(set(chain.from_iterable(p[1:] for p in parts)))
            heads = self._encode_many([p[0] for p in parts])
            known = self._known.__getitem__
            for head, p in zip(heads, parts):
                yield head + b"".join(map(known, p[1:]))


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _split(ids: bytes, separator: int) -> list[bytes]:
    at = np.flatnonzero(np.frombuffer(ids, "<u4") == separator) * 4
    return [ids[s:e] for s, e in zip([0, *(at + 4).tolist()], [*at.tolist(), len(ids)])]


_ENCODERS: dict[str, ChunkEncoder] = {}


def json_encoder(path: str) -> ChunkEncoder:
    """The encoder of a ``tokenizers`` file, without special tokens; one for each Python worker."""
    if path not in _ENCODERS:
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from array import array

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        def encode_each(texts: list[str]) -> list[bytes]:
            return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        (line_break,) = array("I", encode_each(["\n"])[0])

        def encode_many(chunks: list[str]) -> list[bytes]:
            # A line break before a space is an id of its own, which chunks without other white space never hold.
            joined = [c for c in chunks if c[:1] == " " and c.split() == [c[1:]]]
            groups = [joined[k:k + TOGETHER] for k in range(0, len(joined), TOGETHER)]
            found: dict[str, bytes] = {}
            for group, ids in zip(groups, encode_each(["\n".join(g) for g in groups])):
                found.update(zip(group, _split(ids, line_break), strict=True))
            others = [c for c in chunks if c not in found]
            found.update(zip(others, encode_each(others)))
            return [found[c] for c in chunks]

        _ENCODERS[path] = ChunkEncoder(encode_many)
    return _ENCODERS[path]
