"""Words and shingles of many texts at once, straight from Arrow's buffers.

Texts arrive in Arrow batches as one run of UTF-8 bytes plus offsets. The
functions here find words and hash them with numpy over that run, so no Python
string is made for a text. Words are maximal runs without the ASCII white space
``\\x20`` and ``\\x09`` to ``\\x0D``; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words as a pattern of Spark SQL and the white space between them.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Bytes of text handled at once, so that numpy's temporary arrays stay in cache.
BLOCK_BYTES = 1 << 18
#: Documents handled at once; 12 bits hold their number within a block.
BLOCK_DOCS = 1 << 12

_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; a null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return content[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents that hold about BLOCK_BYTES together, or one longer document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK_DOCS, n)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each document's words begin (one more entry than documents)."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = _SOLID[data]
    edges = np.unique(offsets[(offsets > 0) & (offsets < n)])
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[edges] = solid[edges]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    closes[edges - 1] = solid[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, n), out=total[1:])
    hashes = (total[end] - total[begin]) * _power(_INVERSE, n)[begin]
    return mix(hashes + (end - begin).astype(np.uint64)), np.searchsorted(begin, offsets)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of every run of ``size`` words; a shorter text counts as one run of all its words."""
    counts = np.diff(starts)
    n = len(hashes) - size + 1
    numbers = np.repeat(np.arange(len(counts)), counts)
    if n > 0:
        rolled = np.zeros(n, np.uint64)
        for k in range(size):
            rolled += hashes[k : k + n] * np.uint64(2 * k + 1) ^ (hashes[k : k + n] >> np.uint64(7 * k + 1))
        whole = numbers[:n] == numbers[size - 1 :]
        found, owners = mix(rolled[whole]), numbers[:n][whole]
    else:
        found, owners = np.empty(0, np.uint64), np.empty(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        one = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            one[has] = mix(one[has] * np.uint64(31) + hashes[starts[short[has]] + k] + np.uint64(k + 1))
        found, owners = np.concatenate([found, one]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        found, owners = found[order], owners[order]
    return found, owners


def distinct(found: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's different shingles, by 52 bits of their hash; BLOCK_DOCS documents at most."""
    keys = np.sort((owners.astype(np.uint64) << np.uint64(52)) | (found >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << 52) - 1), (keys >> np.uint64(52)).astype(np.int64)
