"""Pack tokenised documents into training sequences by powers of two.

Every document is cut into pieces whose lengths are powers of two: as many of
the greatest length as fit, then one for each binary digit of the rest. Each
piece is a sequence of its own, and sequences of equal length lie side by side.
A batch taken from one length needs no padding, and no sequence holds text of
two documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.llm.numbering import numbered
from cardwatch.llm.tables import read_documents, stored
from cardwatch.llm.words import TextSlice, fresh_name, slices

LONGEST = 1024
END_ID = 0
#: Chunks of text whose ids a worker remembers; the first ones are the frequent ones.
REMEMBERED = 1_500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_LETTER, _DIGIT, _SYMBOL, _BLANK, _OPEN = range(5)
#: Kind of each byte. Apostrophes and bytes beyond ASCII are open: they may belong to either side.
_KIND = np.full(256, _OPEN, np.uint8)
_KIND[:128] = _SYMBOL
_KIND[[*range(9, 14), *range(28, 33)]] = _BLANK
for _c in range(128):
    if chr(_c).isalnum():
        _KIND[_c] = _DIGIT if chr(_c).isdigit() else _LETTER
_KIND[ord("'")] = _OPEN


def _chunk_starts(part: TextSlice) -> np.ndarray:
    """Where the texts may be cut without changing their ids: before white
    space that follows something else, and where letters, digits and symbols
    meet. Byte-level BPE never merges across these places."""
    data = part.data
    kind = _KIND[data]
    cut = np.zeros(len(data), bool)
    before, after = kind[:-1], kind[1:]
    blank = after == _BLANK
    cut[1:] = (before < _BLANK) & (blank | ((after < _BLANK) & (after != before)))
    # After a character beyond ASCII a blank begins a chunk unless that character is white space
    # itself; such characters begin with the bytes C2, E1, E2 or E3.
    at = np.flatnonzero(blank & (data[:-1] >= 0x80)) + 1
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    letter = np.where(two >= 0xC0, two != 0xC2, ~np.isin(three, (0xE1, 0xE2, 0xE3)))
    cut[at[letter]] = True
    cut[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
    return np.flatnonzero(cut)


class ChunkTokenizer:
    """Token ids of whole columns; every distinct chunk of text is tokenised once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _tokenise(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int32, len(found))
        return count, np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``END_ID``, and where
        each text's ids begin (one more entry than texts)."""
        starts = _chunk_starts(part)
        ends = np.append(starts[1:], len(part.data))
        keys, one, code = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, keys), max(len(self.known) - 1, 0))
        new = self.known[at] != keys if len(self.known) else np.ones(len(keys), bool)
        raw = part.data.tobytes()
        fresh = one[new]
        count, ids = self._tokenise([raw[a:b].decode() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)])
        begin, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        if len(self.known):
            begin[~new], size[~new] = self.begin[at[~new]], self.count[at[~new]]
        begin[new], size[new] = len(self.ids) + np.cumsum(count) - count, count
        pool = np.concatenate([self.ids, ids])
        if len(self.known) < REMEMBERED:
            spot = np.searchsorted(self.known, keys[new])
            self.known = np.insert(self.known, spot, keys[new])
            self.begin = np.insert(self.begin, spot, begin[new])
            self.count = np.insert(self.count, spot, count)
            self.ids = pool
        # Lay the ids of all chunks out in a row, leaving one place after each text.
        size, begin = size[code], begin[code]
        text = part.text_of(starts)
        to = np.concatenate([[0], np.cumsum(size)])
        total = np.bincount(text, weights=size, minlength=part.n_texts).astype(np.int64) + 1
        first = np.concatenate([[0], np.cumsum(total)])
        out = np.full(first[-1], END_ID, np.uint32)
        within = np.arange(to[-1])
        out[within + np.repeat(text, size)] = pool[within + np.repeat(begin - to[:-1], size)]
        return out, first


def binary_pieces(n: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Cut lengths ``n`` into powers of two up to ``longest``, greatest first:
    the index of the length that each piece belongs to, and the piece's length."""
    bits = [1 << k for k in range(longest.bit_length() - 1)][::-1]
    times = np.stack([n // longest, *[(n & b) > 0 for b in bits]], axis=1).astype(np.int64)
    sizes = np.tile(np.array([longest, *bits], np.int64), len(n))
    return np.repeat(np.arange(len(n)), times.sum(axis=1)), np.repeat(sizes, times.ravel())


def token_pieces(docs: DataFrame, keep: list[str], tokenizer: str | None = None, longest: int = LONGEST, text: str = "text") -> DataFrame:
    """Pieces of every document: the ``keep`` columns, start, length, doc_tokens
    and ``ids``, its token ids as unsigned 32-bit little-endian numbers.

    Every text ends with id 0, so null and empty texts are that id alone."""
    path = tokenizer or default_tokenizer()
    names = list(dict.fromkeys([*keep, text]))
    schema = StructType([*(docs.schema[c] for c in keep), *StructType.fromDDL("start long, length long, doc_tokens long, ids binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        encoder = ChunkTokenizer(path)
        for batch in batches:
            for row, end, part in slices(batch.column(names.index(text))):
                ids, first = encoder.encode(part)
                owner, length = binary_pieces(np.diff(first), longest)
                offsets = np.concatenate([[0], np.cumsum(length)])
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
                )
                kept = [batch.column(names.index(c)).slice(row, end - row).take(pa.array(owner)) for c in keep]
                found = [offsets[:-1] - first[owner], length, np.diff(first)[owner]]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found), raw.cast(pa.binary())], names=schema.names)

    return docs.select(*names).mapInArrow(run, schema)


def bucketed(pieces: DataFrame, order: list[str]) -> DataFrame:
    """``pieces`` with their ``sequence_id``: longest first, so that every
    length has a range of ids of its own, then by ``order``. Each piece is a
    sequence, so its ``offset`` there is 0."""
    down = fresh_name(pieces.columns, "down")
    # Stored first: ordering samples its input, which would tokenise every text twice.
    rows = stored(pieces.withColumn(down, -F.col("length")), "token-pieces")
    placed = numbered(rows, [down, *order], name="sequence_id")
    return placed.withColumn("offset", F.lit(0).cast("long")).drop(down)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document each training sequence holds.

    Shows the layout with a checksum of the ids in place of the ids. Documents
    with null or equal ids are packed row by row; an empty table gives an empty
    result; long texts give as many sequences as they need."""
    pieces = token_pieces(read_documents(spark, data_dir), ["doc_id"])
    slim = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return bucketed(slim, ["doc_id", "start"])
