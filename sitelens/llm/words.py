"""Hashes of all words of a batch of texts, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: Bytes hashed at a time; only a longer single word makes a block larger.
BLOCK = 1 << 20

_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_IS_WORD = np.zeros(256, np.int8)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of several texts in order: the text each belongs to, its first byte, the byte after it, its hash."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly over all bits; each salt gives another hash function."""
    h = h ^ np.uint64(salt * 0xD1B54A32D192ED03 % 2**64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[bytes]) -> Words:
    """Words of UTF-8 texts: runs of ASCII letters and digits and of all other characters beyond ASCII.

    ASCII letters count in lower case.  Byte positions are relative to each text.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    parts = [_hash_block(data[a:b], a) for a, b in _blocks(data)]
    begin, end, h = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
    text = np.searchsorted(first, begin, "right") - 1
    return Words(text, begin - first[text], end - first[text], h.astype(np.uint64, copy=False))


def batches(texts: Iterable[str | None], size: int = 4 * BLOCK) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about `size` bytes; null counts as empty."""
    held, total = [], 0
    for text in texts:
        held.append((text or "").encode())
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut after about BLOCK bytes each, always between words."""
    a = 0
    while a < len(data):
        b = min(len(data), a + BLOCK)
        while b < len(data) and _IS_WORD[data[b]]:
            b += 1
        yield a, b
        a = b


def _hash_block(data: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A word's hash is a polynomial in its bytes, taken from running sums over the block."""
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=np.int8(0), append=np.int8(0)))
    begin, end = edges[::2], edges[1::2]
    if not _powers or len(_powers[0]) <= len(data):
        n = max(BLOCK, len(data)) + 1
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, x)])) for x in (_BASE, _BASE_INVERSE)]
    power, inverse = _powers
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[_LOWER[data]] * power[: len(data)])])
    return begin + offset, end + offset, mixed((sums[end] - sums[begin]) * inverse[begin])
