"""Vectorised word and shingle hashes over Arrow string columns.

Texts stay in their UTF-8 buffers; numpy marks word borders and hashes every
word from prefix sums of byte values times powers of an odd number, so that the
cost per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the temporary arrays (a longer document is taken alone).
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words end at white space only, or at every ASCII character but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        def table(base: int) -> np.ndarray:
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers = table(int(_BASE)), table(pow(int(_BASE), -1, 1 << 64))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of about CHUNK_BYTES each; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the rows begins and ends."""
    inside = ~ends_word[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True, salt: int = 0) -> np.ndarray:
    """Hash of each slice of ``data``, lower-cased (A-Z only) or as it is."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data] if lower else data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(salt))


def word_hashes(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = SPACE, stem: int | None = None,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, lower-cased (A-Z only) or as it is, and each row's first word in that array.

    With ``stem`` it is the hash of a word's first bytes, told apart from that of a whole word.
    """
    if len(data) == 0:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_bounds(data, offsets, ends_word)
    if stem:
        ends = np.minimum(ends, starts + stem)
    return slice_hashes(data, starts, ends, lower, stem or 0), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``words`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    for _, data, offsets in text_chunks(column):
        hashes, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs = runs * _BASE + hashes[k:k + len(runs)]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for h in hashes[a:b]:
                        whole = whole * _BASE + h
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
