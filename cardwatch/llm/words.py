"""Vectorised access to the words of a column of texts.

Several operators need every word of every text: its position, its length and
whether it occurred before. Doing this per word in Python is too slow for a
corpus, so the texts of an Arrow batch are handled as one byte buffer with
numpy. A word is a maximal run of bytes outside space and ``\\x09-\\x0D``; it is
identified by a 64-bit polynomial hash of its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, up to exponent ``n``."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, _INVERSE)
        ]
    return _powers


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that low bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each sequence of hashes, order included."""
    out = np.zeros_like(hashes[0])
    for h in hashes:
        out = scramble(out * np.uint64(0x2545F4914F6CDD1D) + h + np.uint64(1))
    return out


@dataclass
class TextSlice:
    """Some consecutive texts as UTF-8 bytes; ``offsets`` has one more entry than texts."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        power = _power_tables(len(self.data))[0]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span, wherever it lies."""
        inverse = _power_tables(len(self.data))[1]
        return scramble((self._prefix[ends] - self._prefix[starts]) * inverse[starts])

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes per text."""
        sums = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=sums[1:])
        return np.diff(sums[self.offsets])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside``, cut between texts."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last[:-1] &= ~inside[1:]
        last[edges[1:] - 1] = inside[edges[1:] - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        return self.runs(_IN_WORD[self.data])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Index of the text of each word."""
        return self.text_of(self.words[0])

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Where the words of each text begin in the list of all words."""
        return np.searchsorted(self.words[0], self.offsets)

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of one occurrence of each distinct word, and the
        index of its distinct word for every word."""
        _, one, code = np.unique(self.word_hashes, return_index=True, return_inverse=True)
        return self.words[0][one], self.words[1][one], code


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, TextSlice]]:
    """Cut a string column into slices of whole texts: (first row, end row,
    slice). Nulls count as empty texts; a text longer than a slice is alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, TextSlice(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def over_texts(
    df: DataFrame,
    keep: list[str],
    fields: str,
    measure: Callable[[TextSlice], list],
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The ``keep`` columns of every row of ``df`` with the columns ``fields``
    (a DDL string) that ``measure`` returns for each slice of its texts."""
    names = list(dict.fromkeys([*keep, text]))
    schema = StructType([*(df.schema[c] for c in keep), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, end, part in slices(batch.column(names.index(text)), slice_bytes):
                kept = [batch.column(names.index(c)).slice(low, end - low) for c in keep]
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(part)]
                yield pa.RecordBatch.from_arrays([*kept, *found], names=schema.names)

    return df.select(*names).mapInArrow(run, schema)


def fresh_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    while wanted.lower() in {c.lower() for c in taken}:
        wanted += "_"
    return wanted
