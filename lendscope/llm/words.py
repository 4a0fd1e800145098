"""Words of a text column as hash arrays.

A word is a run of ASCII letters, digits and underscores or non-ASCII bytes in
the UTF-8 text; everything else separates words.  Texts are read straight from
Arrow's buffers in slices of whole documents, so memory stays near the slice
size whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive documents; ``first[d]:first[d + 1]`` are those of document d."""
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte offsets within the document's text
    end: np.ndarray
    stems: list[np.ndarray]  # hashes of the words' beginnings, one array per length asked for


def _slice_words(data: np.ndarray, bounds: np.ndarray, stems: tuple[int, ...]) -> Words:
    n_docs = len(bounds) - 1
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]  # a word never spans two documents
    begins[heads] = inside[heads]
    tails = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    length = end - start
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, np.zeros(n_docs + 1, np.int64), none, none,
                     [np.zeros(0, np.uint64) for _ in stems])
    offset = np.cumsum(length) - length
    power = np.cumprod(np.full(length.max(), _STEP | np.uint64(1)))
    within = np.arange(length.sum()) - np.repeat(offset, length)
    value = power[within]
    value *= data[inside].astype(np.uint64) + np.uint64(1)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(n_docs), np.diff(first))
    return Words(mix(np.add.reduceat(value, offset)), doc, first,
                 start - bounds[doc], end - bounds[doc],
                 [mix(np.add.reduceat(np.where(within < n, value, np.uint64(0)), offset) + np.uint64(n))
                  for n in stems])


def word_slices(texts: pa.Array, stems: tuple[int, ...] = ()) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) over slices of a string array without nulls.

    ``stems`` asks for hashes of the words' first so many bytes as well.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = bounds[row:stop + 1]
        yield row, stop, _slice_words(data[part[0]:part[-1]], part - part[0], stems)
        row = stop


def binary_rows(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as one binary value per row."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [
        None, pa.py_buffer(offsets), pa.py_buffer(rows)]).cast(pa.binary())
