"""Fingerprints of words and word windows for whole Arrow columns of text.

A word is a run of bytes other than space and tab to carriage return, so UTF-8 text needs
no decoding. All work is on numpy arrays over blocks of documents; memory is bounded by
the block, or by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=8)
def _byte_codes(lower: bool, seed: int) -> np.ndarray:
    """A random number for each byte; ``lower`` gives A-Z those of a-z."""
    codes = (np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)) if seed else _BYTE_CODES.copy()
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


class Words(NamedTuple):
    """Words of a run of documents: per word its fingerprint and byte range, per document its first word."""

    codes: np.ndarray  # uint64 per word
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each document's first word, then the number of words
    data: np.ndarray  # the UTF-8 bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 2**64)
_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1 << 12), "down": _powers(_INVERSE, 1 << 12)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; kept for blocks of the usual size."""
    if len(_tables["up"]) >= n:
        return _tables["up"], _tables["down"]
    size = max(n, BLOCK_BYTES + 1)
    up, down = _powers(_BASE, size), _powers(_INVERSE, size)
    if size <= 4 * BLOCK_BYTES:
        _tables.update(up=up, down=down)
    return up, down


def _hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each range of ``codes``, equal for equal contents wherever they stand."""
    up, down = _power_tables(len(codes) + 1)
    total = np.empty(len(codes) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs of rows [from, to) of about ``block_bytes`` each."""
    offsets = _offsets(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None or not len(texts):
        return np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(buffer, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def words_of(texts: pa.Array, lower: bool = False, inner: np.ndarray = _IS_WORD, seed: int = 0) -> Words:
    """Words of all texts of a block (a null text has none); ``lower`` folds A-Z before hashing.

    ``inner`` says for each byte value whether it belongs to words. Each ``seed`` gives fingerprints of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(buffer, dtype=np.uint8)[low:high] if buffer is not None else np.empty(0, dtype=np.uint8)
    offsets = offsets - low
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = inner[data]
    # A document's first byte starts a word even when the previous document ends in one.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(range_codes(data, starts, ends, lower, seed), starts, ends, np.searchsorted(starts, offsets), data)


def range_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, seed: int = 0) -> np.ndarray:
    """Fingerprints of byte ranges in ascending order; ``lower`` folds A-Z first."""
    table = _byte_codes(lower, seed)
    codes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):  # pieces of bounded size, so one long document needs no long tables
        base = int(starts[at])
        to = max(int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")), at + 1)
        piece = table[data[base : int(ends[to - 1])]]
        codes[at:to] = _hash_ranges(piece, starts[at:to] - base, ends[at:to] - base)
        at = to
    return codes


_JOIN = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_codes(codes: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, fingerprints of every so many consecutive words.

    Windows are built from windows of half their length, so long ones cost little more than
    short ones. They run across documents too; the caller leaves those out.
    """
    spans = {1: codes}
    while 2 * max(spans) <= max(sizes):
        half = max(spans)
        spans[2 * half] = spans[half][:-half] * _JOIN[half.bit_length()] + spans[half][half:] if len(codes) >= 2 * half else codes[:0]
    found = []
    for size in sizes:
        n = max(len(codes) - size + 1, 0)
        out, at = np.zeros(n, dtype=np.uint64), 0
        for part in sorted(spans, reverse=True):
            if at + part <= size and size & part:
                out += spans[part][at : at + n] * _JOIN[32 + part.bit_length()]
                at += part
        found.append(mix(out))
    return found


def documents_of(words: Words) -> np.ndarray:
    """For each word, the number of its document within the block."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
