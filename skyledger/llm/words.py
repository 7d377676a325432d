"""Hash the words of many texts at once, straight from Arrow's text buffers.

A task gets its rows as Arrow batches. The functions here turn a batch into one
64-bit hash per word with a few numpy passes, so no Python object is made per
word. Texts are handled whole; a batch is cut between rows, never within one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed in one go; bounds a task's memory to about 40 times this.
BLOCK_BYTES = 3_000_000

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_WORD_BASE_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 2**64))


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters, dtype=np.uint8)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = _table(b" \t\n\v\f\r")
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = _table(bytes(c for c in range(128) if not chr(c).isalnum()))


class Words(NamedTuple):
    """The words of a block of rows in reading order."""

    hash: np.ndarray  # uint64
    row: np.ndarray  # row of the block that holds the word
    place: np.ndarray  # position of the word in its text, from 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a block holds about ``size`` bytes of text."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    block = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges, edges[1:]):
        yield batch.slice(first, last - first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (and the last one ends); NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """One hash for each maximal run of bytes outside ``separators``; NULL has no words."""
    data, offsets = text_bytes(texts)
    size = len(data)
    if size == 0:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))

    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < size]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))

    letters = data[inside].astype(np.uint64)
    firsts = np.flatnonzero(begins[inside])
    lengths = np.diff(firsts, append=len(letters))
    letters += np.uint64(1)
    letters *= powers(_BYTE_BASE, int(lengths.max()))[np.arange(len(letters)) - np.repeat(firsts, lengths)]
    hashes = mix(np.add.reduceat(letters, firsts))

    row = np.searchsorted(offsets, starts, side="right") - 1
    return Words(hashes, row, np.arange(len(row)) - np.searchsorted(row, row))


def plain_words(texts: pa.Array) -> Words:
    """Words of letters and digits, whatever their case and whatever stands between them."""
    return hash_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every ``size`` consecutive words, each from two prefix sums."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    prefix = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(_WORD_BASE, len(words)), out=prefix[1:])
    return mix((prefix[size:] - prefix[:-size]) * powers(_WORD_BASE_INVERSE, count))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    count, have = len(values) - width + 1, 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:count], values[width - have : width - have + count])
