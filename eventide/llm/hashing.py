"""Vectorised words and rolling hashes over Arrow text columns.

Tasks work on the UTF-8 bytes of many texts at once: numpy finds the words and
hashes every word, word sequence or byte string with prefix sums, so no Python
code runs per word.  A span's hash is a polynomial in random 64-bit symbol
codes modulo 2**64, finished by a mixing step; it depends on the span's content
alone, so equal spans agree on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LENGTH = np.uint64(0xD6E8FEB86659FD93)

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so similar inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random code per byte value, and the same with A-Z read as a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``size``."""
    base, inverse = np.full(size + 1, _BASE), np.full(size + 1, _BASE_INVERSE)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


class SpanHasher:
    """Hashes any spans ``[start, end)`` of one sequence of 64-bit symbol codes."""

    def __init__(self, codes: np.ndarray):
        base, self._inverse = _powers(1 << max(10, int(codes.size).bit_length()))
        self._sums = np.zeros(codes.size + 1, dtype=np.uint64)
        np.cumsum(codes * base[: codes.size], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + lengths * _LENGTH)

    def runs(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` symbols, by start."""
        if length >= self._sums.size:
            return np.zeros(0, dtype=np.uint64)
        sums = self._sums[length:] - self._sums[:-length]
        return mix(sums * self._inverse[: sums.size] + np.uint64(length * int(_LENGTH) % (1 << 64)))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in slices of about ``SLICE_BYTES``: first row, bytes, and the rows' offsets in them.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (one more at the end).

    ``apart`` tells which bytes separate words.
    """
    if not data.size:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(offsets.size, dtype=np.int64)
    inside = ~apart[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    first[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inside[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit code per word; with ``fold_case``, A-Z count as a-z."""
    return SpanHasher((FOLDED_CODES if fold_case else BYTE_CODES)[data]).spans(starts, ends)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For items that rows hold in order, ``bounds[r]`` being row r's first item: the row of each item."""
    return np.repeat(np.arange(bounds.size - 1), np.diff(bounds))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by start."""
    if values.size < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: values.size - (width - span)], values[width - span :]) if span < width else values
