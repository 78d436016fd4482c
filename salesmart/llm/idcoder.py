"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that know nothing of each other and carry a checksum.
Every id is first guessed from the two ids before it, then from the one before
it; otherwise its size class is coded, then its low bits. How likely each of
these events is adapts to the block so far: counts under the current context
are mixed with the block's overall counts. Many blocks are coded side by side,
one numpy lane each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 8192
#: Blocks coded side by side.
LANES = 2048

_SLOT_BITS = 11
_EVENTS = 128
_SECOND, _FIRST, _CLASSES = 0, 1, 2
_CONTEXTS = 6
_TOTAL_BITS = 15
_U = np.uint64
_LOW32 = _U(0xFFFFFFFF)


def size_class(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id and the number of low bits that tell ids of a class apart; four classes per doubling."""
    shifted = ids.astype(np.int64) + 4
    bits = np.frexp(shifted.astype(np.float64))[1] - 3
    return (bits << 2) + (shifted >> bits) - 4, bits


def _class_bases() -> tuple[np.ndarray, np.ndarray]:
    classes = np.arange(_EVENTS - _CLASSES)
    bits = classes >> 2
    return ((classes & 3) + 4 << bits) - 4, bits


_BASES, _BITS = _class_bases()


class _Encoder:
    def __init__(self, ids: np.ndarray):
        self.ids = ids
        lanes, n = ids.shape
        self.class_of, bits = size_class(ids)
        # Each coding step puts out at most one 16-bit digit.
        steps = 2 + int(bits.max()) // _TOTAL_BITS
        self.low = np.zeros(lanes, _U)
        self.range = np.full(lanes, (1 << 48) - 1, _U)
        self.digits = np.zeros((lanes, steps * n + 4), np.uint32)
        self.at = np.arange(lanes) * self.digits.shape[1]

    def _shift(self, m: int) -> None:
        short = np.flatnonzero(self.range[:m] <= _LOW32)
        if len(short):
            low = self.low[short]
            self.digits.ravel()[self.at[short]] = low >> _U(32)
            self.at[short] += 1
            self.low[short] = (low & _LOW32) << _U(16)
            self.range[short] <<= _U(16)

    def event(self, step: int, m: int, sums: np.ndarray, row: np.ndarray, second, first) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids[:m, step]
        event = np.where(ids == second, _SECOND, np.where(ids == first, _FIRST, self.class_of[:m, step] + _CLASSES))
        at = row * (_EVENTS + 1) + event
        start = sums.ravel()[at]
        part = self.range[:m] >> _U(_TOTAL_BITS)
        self.low[:m] += part * start
        self.range[:m] = part * (sums.ravel()[at + 1] - start)
        self._shift(m)
        return event, ids

    def rest(self, who: np.ndarray, base: np.ndarray, bits: np.ndarray, m: int, ids: np.ndarray) -> None:
        value = (ids[who] - base).astype(_U)
        for done in range(0, int(bits.max(initial=0)), _TOTAL_BITS):
            take = np.clip(bits - done, 0, _TOTAL_BITS).astype(_U)
            part = self.range[who] >> take
            self.low[who] += part * (value >> _U(done) & ((_U(1) << take) - _U(1)))
            self.range[who] = part
            self._shift(m)

    def finish(self) -> list[bytes]:
        for _ in range(3):
            self.digits.ravel()[self.at] = self.low >> _U(32)
            self.at += 1
            self.low = (self.low & _LOW32) << _U(16)
        while (carry := self.digits >> 16).any():
            self.digits &= 0xFFFF
            self.digits[:, :-1] += carry[:, 1:]
        used = self.at - np.arange(len(self.at)) * self.digits.shape[1]
        return [row[:n].astype("<u2").tobytes() for row, n in zip(self.digits, used)]


class _Decoder:
    def __init__(self, codes: list[bytes], n: int):
        width = max(map(len, codes)) // 2 + 4
        self.digits = np.zeros((len(codes), width), np.uint16)
        for row, code in zip(self.digits, codes):
            row[:len(code) // 2] = np.frombuffer(code, "<u2")
        head = self.digits[:, :3].astype(_U)
        self.code = head[:, 0] << _U(32) | head[:, 1] << _U(16) | head[:, 2]
        self.range = np.full(len(codes), (1 << 48) - 1, _U)
        self.at = np.arange(len(codes)) * width + 3
        self.ids = np.zeros((len(codes), n), np.int64)

    def _shift(self, m: int) -> None:
        short = np.flatnonzero(self.range[:m] <= _LOW32)
        if len(short):
            self.code[short] = self.code[short] << _U(16) | self.digits.ravel()[self.at[short]]
            self.at[short] += 1
            self.range[short] <<= _U(16)

    def event(self, step: int, m: int, sums: np.ndarray, row: np.ndarray, second, first) -> tuple[np.ndarray, np.ndarray]:
        part = self.range[:m] >> _U(_TOTAL_BITS)
        aim = np.minimum(self.code[:m] // part, _U((1 << _TOTAL_BITS) - 1))
        at = row * (_EVENTS + 1)
        flat = sums.ravel()
        event = np.zeros(m, np.int64)
        half = _EVENTS // 2
        while half:
            event += half * (flat[at + event + half] <= aim)
            half //= 2
        start = flat[at + event]
        self.code[:m] -= part * start
        self.range[:m] = part * (flat[at + event + 1] - start)
        self._shift(m)
        return event, np.where(event == _SECOND, second, first)

    def rest(self, who: np.ndarray, base: np.ndarray, bits: np.ndarray, m: int, ids: np.ndarray) -> None:
        value = np.zeros(len(who), _U)
        for done in range(0, int(bits.max(initial=0)), _TOTAL_BITS):
            take = np.clip(bits - done, 0, _TOTAL_BITS).astype(_U)
            part = self.range[who] >> take
            found = np.minimum(self.code[who] // part, (_U(1) << take) - _U(1))
            self.code[who] -= part * found
            self.range[who] = part
            value |= found << _U(done)
            self._shift(m)
        ids[who] = base + value.astype(np.int64)


def _mixed(counts: np.ndarray) -> np.ndarray:
    """Cumulated frequencies per lane and context: own counts, mixed with a share of all contexts' counts."""
    both = counts * 8 + counts.sum(axis=1, keepdims=True) + 1
    sums = np.cumsum(both, axis=2)
    scale = ((1 << _TOTAL_BITS) - _EVENTS) / sums[:, :, -1:]
    out = np.zeros((*counts.shape[:2], _EVENTS + 1), _U)
    out[:, :, 1:] = (sums * scale).astype(np.int64) + np.arange(1, _EVENTS + 1)
    out[:, :, -1] = 1 << _TOTAL_BITS
    return out


def _run(coder: _Encoder | _Decoder, sizes: np.ndarray) -> None:
    """Codes all lanes in step; ``sizes`` must not increase from lane to lane."""
    lanes = len(sizes)
    slots = 1 << _SLOT_BITS
    table = np.zeros((2, lanes * slots), np.uint32)
    counts = np.zeros((lanes, _CONTEXTS, _EVENTS), np.int32)
    sums = _mixed(counts)
    lane = np.arange(lanes)
    one = two = np.zeros(lanes, np.int64)
    last = np.zeros(lanes, np.int64)
    renew = 16
    for step in range(int(sizes[0])):
        m = int(np.searchsorted(-sizes, -step, "left"))
        if step == renew:
            sums[:m] = _mixed(counts[:m])
            renew += min(renew, 512)
        one, two, last = one[:m], two[:m], last[:m]
        base = lane[:m] << _SLOT_BITS
        by_one = base + (one * 40503 >> 4 & slots - 1)
        by_two = base + ((one * 40503 ^ two * 60493) * 2654435761 >> 20 & slots - 1)
        first, second = table[0][by_one].astype(np.int64), table[1][by_two].astype(np.int64)
        row = lane[:m] * _CONTEXTS + last + 3 * (first == second)
        event, ids = coder.event(step, m, sums, row, second, first)
        who = np.flatnonzero(event >= _CLASSES)
        kind = event[who] - _CLASSES
        coder.rest(who, _BASES[kind], _BITS[kind], m, ids)
        counts.ravel()[row * _EVENTS + event] += 1
        table[0][by_one] = ids
        table[1][by_two] = ids
        coder.ids[:m, step] = ids
        last = np.minimum(event, _CLASSES)
        one, two = ids, one


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Cuts unsigned 32-bit ids into blocks and codes each: length, checksum, code."""
    starts = range(0, len(ids), BLOCK)
    out = []
    for k in range(0, len(starts), LANES):
        parts = [ids[s:s + BLOCK] for s in starts[k:k + LANES]]
        sizes = np.array([len(p) for p in parts])
        lanes = np.zeros((len(parts), int(sizes[0])), np.int64)
        for row, part in zip(lanes, parts):
            row[:len(part)] = part
        coder = _Encoder(lanes)
        _run(coder, sizes)
        for part, code in zip(parts, coder.finish()):
            check = zlib.crc32(np.ascontiguousarray(part, "<u4"))
            out.append(len(part).to_bytes(4, "little") + check.to_bytes(4, "little") + code)
    return out


def decode_blocks(blocks: list[bytes]) -> Iterator[np.ndarray]:
    """The ids of each block, in order; raises ValueError where a checksum does not fit."""
    sizes = np.array([int.from_bytes(b[:4], "little") for b in blocks], np.int64)
    found: dict[int, np.ndarray] = {}
    order = np.argsort(-sizes, kind="stable")
    for k in range(0, len(order), LANES):
        part = order[k:k + LANES]
        coder = _Decoder([blocks[b][8:] for b in part], int(sizes[part[0]]))
        _run(coder, sizes[part])
        for row, b in zip(coder.ids, part.tolist()):
            found[b] = row[:sizes[b]].astype("<u4")
            if zlib.crc32(found[b]) != int.from_bytes(blocks[b][4:8], "little"):
                raise ValueError("a block of token ids is damaged")
    return (found[b] for b in range(len(blocks)))
