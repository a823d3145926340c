"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

The texts of a batch fall into chunks that no piece crosses: a word with the
spaces before it. The distinct chunks are joined and indexed by a suffix array;
binary search finds every piece's range of occurrences. Each occurrence is an
edge from its first to its last position, and the edges, in order of position,
relax the best last piece of every prefix.

In a BPE vocabulary the best path is the one the merges would build. An edge
extends a prefix only if no merge across the joint would have come first; one
piece passes that test at each position, so the ids equal SentencePiece's own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwatch.llm.tables import read_documents
from cardwatch.llm.words import TextSlice, slices

SPACE = 0x20
_NEVER = np.int64(1) << 40
#: Markers for "no path ends here" and "a chunk begins here".
_NONE, _BEGIN = -1, -2


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class PieceModel:
    """A BPE vocabulary as flat arrays; spaces stand for the space mark.

    ``left`` and ``right`` are the halves each piece was merged from, ``order``
    is its place among the merges (-1 for single characters). ``pairs`` lists
    all pairs that could merge, as left * size + right, with the merge's place."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_order: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        text = [model.id_to_piece(i).replace("▁", " ") for i in range(size)]
        normal = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(size)]
        by_text = {t: i for i, t in enumerate(text) if normal[i]}
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        order, left, right = (np.full(size, -1, np.int64) for _ in range(3))
        merges = sorted((i for i in by_text.values() if len(text[i]) > 1), key=lambda i: -model.get_score(i))
        score = None
        place = -1
        for i in merges:  # equal scores are one place
            place += model.get_score(i) != score
            score, order[i] = model.get_score(i), place
        pairs = {}
        for i in merges:
            for cut in range(1, len(text[i])):
                a, b = by_text.get(text[i][:cut]), by_text.get(text[i][cut:])
                if a is not None and b is not None:
                    pairs[a, b] = i
        usable = {i for i in by_text.values() if len(text[i]) == 1}
        for i in merges:
            parts = [by_text.get(c, -1) for c in text[i]]
            while len(parts) > 1:
                found = [(order[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in pairs]
                if not found:
                    break
                k = min(found)[1]
                halves = parts[k : k + 2]
                parts[k : k + 2] = [pairs[tuple(halves)]]
            if parts == [i]:
                usable.add(i)
                left[i], right[i] = halves
        keys = np.array([a * size + b for a, b in pairs], np.int64)
        rank = order[np.array(list(pairs.values()), np.int64)] if pairs else np.zeros(0, np.int64)
        sort = np.argsort(keys)
        raw = [text[i].encode() if i in usable else b"" for i in range(size)]
        return cls(raw, byte_ids, order, left, right, keys[sort], rank[sort])

    def __post_init__(self) -> None:
        self.size = len(self.pieces)
        self.ids = np.array([i for i, p in enumerate(self.pieces) if p], np.int64)
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        self.width = 8 * -(-int(self.lengths.max()) // 8)
        self.low = np.array([self.pieces[i] for i in self.ids], f"S{self.width}")
        self.high = np.array([self.pieces[i].ljust(self.width, b"\xff") for i in self.ids], f"S{self.width}")
        raw = [bytes([b]) for b in range(256)]
        out = list(self.pieces)
        for b, i in enumerate(self.byte_ids):
            out[i] = raw[b]
        self.out_lengths = np.array([len(p) for p in out], np.int64)
        self.out_starts = np.cumsum(self.out_lengths) - self.out_lengths
        self.out_bytes = np.frombuffer(b"".join(out), np.uint8)

        self.known: dict[tuple[int, int], bool] = {}

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``apart``, remembered for the few pairs at a time of very long words."""
        if len(a) > 48:
            return self.apart(a, b)
        pairs = list(zip(a.tolist(), b.tolist(), strict=True))
        new = [p for p in pairs if p not in self.known]
        if new:
            if len(self.known) > 500_000:
                self.known.clear()
                new = pairs
            x, y = np.array(new, np.int64).T
            self.known.update(zip(new, self.apart(x, y).tolist(), strict=True))
        return np.array([self.known[p] for p in pairs], bool)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merges leave piece ``a`` followed by piece ``b`` apart.

        Walks back through both pieces' merges, last one first. They would not
        stay apart if their neighbouring parts could merge before either part
        was used up; of equal merges the one further left comes first."""
        apart = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (a < self.size) & (b < self.size))
        a, b = a[at], b[at]
        end_a = np.full(len(at), _NEVER)
        end_b = end_a.copy()
        while len(at):
            key = a * self.size + b
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merge = np.where(self.pairs[place] == key, self.pair_order[place], _NEVER)
            crossed = (merge < end_a) & (merge <= end_b) & (merge < _NEVER)
            apart[at[crossed]] = False
            made_a, made_b = self.order[a], self.order[b]
            back = made_a > made_b
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            end_a, end_b = np.where(back, made_a, end_a)[go], np.where(back, end_b, made_b)[go]
            a, b, at = np.where(back, self.right[a], a)[go], np.where(back, b, self.left[b])[go], at[go]
        return apart


def suffix_order(data: np.ndarray, room: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` in order of the up to ``width`` bytes that start
    there, and those bytes. ``room`` is the number of bytes left in the chunk."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    keys = []
    for begin in range(0, width, 8):
        key = np.zeros(len(data), np.uint64)
        for k in range(begin, begin + 8):
            key = (key << np.uint64(8)) | np.where(room > k, padded[k : k + len(data)], 0).astype(np.uint64)
        keys.append(key)
    order = np.lexsort(keys[::-1])
    words = np.stack([k[order] for k in keys], axis=1).astype(">u8")
    return order, np.ascontiguousarray(words).view(f"S{width}").ravel()


def _encode_chunks(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all chunks in a row, and where each chunk's ids begin."""
    n, size = len(data), np.diff(offsets)
    begin = np.repeat(offsets[:-1], size)
    room = np.repeat(offsets[1:], size) - np.arange(n)
    order, suffixes = suffix_order(data, room, model.width)
    low, high = np.searchsorted(suffixes, model.low), np.searchsorted(suffixes, model.high, side="right")
    count = high - low
    start = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
    piece = np.repeat(model.ids, count)
    # Characters without a piece of their own: an edge that stands for their bytes.
    known = np.zeros(n, bool)
    known[start] = True
    lead = (data & 0xC0) != 0x80
    lone = np.flatnonzero(lead & ~known)
    next_lead = np.append(np.flatnonzero(lead), n)
    lone_length = next_lead[np.searchsorted(next_lead, lone) + 1] - lone if len(lone) else lone
    start, piece = np.concatenate([start, lone]), np.concatenate([piece, model.size + lone_length])
    length = np.where(piece < model.size, model.lengths[np.minimum(piece, model.size - 1)], piece - model.size)
    # Slot p + chunk number is the boundary before byte p; a chunk has one more boundary than bytes.
    chunk = np.repeat(np.arange(len(size)), size)
    depth = start - begin[start] + length
    by_depth = np.argsort(depth, kind="stable")
    start, piece, length, depth = start[by_depth], piece[by_depth], length[by_depth], depth[by_depth]
    slot = start + chunk[start]
    last = np.full(n + len(size), _NONE, np.int64)
    firsts = offsets[:-1] + np.arange(len(size))
    last[firsts] = _BEGIN
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(depth)) + 1, [len(depth)]]) if len(depth) else np.zeros(1, int)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        before = last[slot[a:b]]
        open_ = np.flatnonzero(before != _NONE)
        fits = open_[model.joined(before[open_], piece[a:b][open_])] + a
        last[slot[fits] + length[fits]] = piece[fits]
    # Walk back from the end of every chunk.
    on_path = np.zeros(len(last), bool)
    here = (offsets[1:] + np.arange(len(size)))[size > 0]
    stop = firsts[size > 0]
    while len(here):
        on_path[here] = True
        token = last[here]
        here = here - np.where(token < model.size, model.lengths[np.minimum(token, model.size - 1)], token - model.size)
        left = here > stop
        here, stop = here[left], stop[left]
    at = np.flatnonzero(on_path)
    token = last[at]
    times = np.maximum(token - model.size, 1)
    ids = np.repeat(token, times)
    spelled = ids >= model.size
    owner = np.repeat(np.searchsorted(firsts, at, side="right") - 1, times)
    within = np.arange(len(ids)) - np.repeat(np.cumsum(times) - times, times)
    byte_at = np.repeat(at, times) - owner - np.repeat(times, times) + within
    ids[spelled] = model.byte_ids[data[byte_at[spelled]]]
    return ids.astype(np.int32), np.searchsorted(owner, np.arange(len(size) + 1))


def encode(model: PieceModel, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Piece ids of every text, slice by slice; null and empty texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    marked = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
    for _, _, part in slices(marked):
        yield _encode_slice(model, part)


def _encode_slice(model: PieceModel, part: TextSlice) -> pa.ListArray:
    data, n = part.data, len(part.data)
    if not n:
        return pa.ListArray.from_arrays(pa.array(np.zeros(part.n_texts + 1, np.int32)), pa.array([], pa.int32()))
    line = data == 0x0A
    cut = np.zeros(n, bool)
    cut[1:] = ((data[1:] == SPACE) & (data[:-1] != SPACE)) | line[1:] | line[:-1]
    cut[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    _, one, code = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
    size = ends[one] - starts[one]
    offsets = np.concatenate([[0], np.cumsum(size)])
    ids, first = _encode_chunks(model, data[np.repeat(starts[one] - offsets[:-1], size) + np.arange(offsets[-1])], offsets)
    count = np.diff(first)[code]
    total = np.concatenate([[0], np.cumsum(count)])
    flat = ids[np.repeat(first[:-1][code] - total[:-1], count) + np.arange(total[-1])]
    of_text = total[np.searchsorted(starts, part.offsets)]
    return pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(flat))


def decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """Text of every list of ids; the first piece's leading space is dropped."""
    flat, offsets = np.asarray(ids.values), np.asarray(ids.offsets)
    length = model.out_lengths[flat]
    total = np.concatenate([[0], np.cumsum(length)])
    data = model.out_bytes[np.repeat(model.out_starts[flat] - total[:-1], length) + np.arange(total[-1])]
    ends = total[offsets]
    keep = np.ones(len(data), bool)
    firsts = ends[:-1][np.diff(ends) > 0]
    keep[firsts[data[firsts] == SPACE]] = False
    kept = np.concatenate([[0], np.cumsum(keep)])
    spans = pa.py_buffer(kept[ends].astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(ids), spans, pa.py_buffer(data[keep]))


def encode_documents(docs: DataFrame, keep: list[str], model_path: str | None = None, text: str = "text") -> DataFrame:
    """``keep`` columns of every document with ``piece_ids``, their number
    ``n_pieces``, and ``restored``: whether decoding gives the text back.

    Null texts count as empty and have no pieces. The space mark itself, where
    a text contains it, is spelled in bytes so that it survives the round trip."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path or default_model()))
    names = list(dict.fromkeys([*keep, text]))
    fields = StructType.fromDDL("piece_ids array<int>, n_pieces int, restored boolean")
    schema = StructType([*(docs.schema[c] for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row = batch.column(names.index(text)), 0
            for ids in encode(model.value, texts):
                part = texts.slice(row, len(ids)).cast(pa.large_string()).fill_null("")
                kept = [batch.column(names.index(c)).slice(row, len(ids)) for c in keep]
                restored = pc.equal(decode(model.value, ids), part)
                yield pa.RecordBatch.from_arrays([*kept, ids, pc.list_value_length(ids), restored], names=schema.names)
                row += len(ids)

    return docs.select(*names).mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_documents(read_documents(spark, data_dir), ["doc_id"])
