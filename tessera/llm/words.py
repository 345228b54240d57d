"""Words of Arrow text columns as numpy arrays.

Operators that look at every word of a corpus work on the bytes of a whole
slice of rows at once.  A word is hashed from its bytes alone, so equal words
have equal hashes in every row and task.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_ALNUM = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
#: What a byte stands for in a word, in lower case; 0 ends the word.
SPACED = np.where(_SPACE, 0, _LOWER + 1).astype(np.uint16)
_ASCII_LETTERS = np.where(_ALNUM, _LOWER + 1, 0).astype(np.uint16)

#: Thai, Lao, Myanmar, Khmer, kana and Han, which put no space between words.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Marks characters that are words by themselves.
_ALONE = 1 << 24

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text takes at most `limit` bytes, or one longer row."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends = np.cumsum(size)
    start = 0
    while start < len(size):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's bounds in them; null is empty."""
    text = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def word_hashes(data: np.ndarray, bounds: np.ndarray, alphabet: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's bounds among them.

    A word is a maximal run of bytes or characters that `alphabet` maps to
    non-zero values, within one row.  Its hash is the polynomial of those values, scrambled.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    value = alphabet[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if len(alphabet) > len(_BYTES):
        begins[1:] |= inside[1:] & (np.maximum(value[1:], value[:-1]) >= _ALONE)
    rows = bounds[:-1][bounds[:-1] < n]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    stops = np.flatnonzero(ends)
    power, inverse = _power_tables(n)
    total = np.cumsum(value * power[:n], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[stops] - before) * inverse[starts]), np.searchsorted(starts, bounds)


@cache
def _letters() -> np.ndarray:
    """What each character stands for in a word: letters, digits and marks in lower case, 0 for all others."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if unicodedata.category(char)[0] in "LNM":
            lower = char.lower()
            table[point] = (ord(lower) if len(lower) == 1 else point) + 1
    for first, last in _UNSPACED:
        table[first : last + 1] |= np.where(table[first : last + 1] > 0, _ALONE, 0).astype(np.uint32)
    return table


def letter_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of letters and digits in a text column, and each row's bounds among them.

    Case, punctuation and the way a character is encoded (composed or not,
    full or half width) make no difference.  In scripts without spaces each
    character is a word.  The text must be valid UTF-8.
    """
    data, bounds = utf8(column)
    if not len(data) or data.max() < 128:
        return word_hashes(data, bounds, _ASCII_LETTERS)
    data, bounds = utf8(pc.utf8_normalize(pc.fill_null(column, ""), "NFKC"))
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return word_hashes(points, before[bounds], _letters())
