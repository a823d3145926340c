"""Remove long passages that occur earlier in the corpus, by prefix-free parsing.

A suffix array of the whole corpus would find every repeated string, but costs
a row per byte. Prefix-free parsing works on phrases instead: a rolling hash
marks trigger strings, and the text between triggers forms phrases. Here the
trigger of a window of ``LENGTH`` bytes is its 24-byte string with the least
hash, so equal windows have equal triggers in equal places, wherever they lie.
Neighbouring windows with one trigger form a phrase.

The distinct phrases are the dictionary. A phrase that occurred before is
repeated as a whole. Only dictionary phrases that share a trigger but differ
are cut into blocks of eight windows; blocks are sifted in the same way by the
string that all their windows share, and single windows are compared only where
that leaves a doubt. Sorting by hash instead of by letter puts equal strings
side by side just as a suffix array does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_documents, stored
from cardwatch.llm.words import TextSlice, slices

LENGTH = 100
TRIGGER = 24
BLOCK = 8
#: Low bits of a packed trigger hold its position; texts are shorter than this.
_PLACE = np.uint64((1 << 30) - 1)


def parse(part: TextSlice, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Phrases of a slice: text, first window, number of windows, distance of
    the trigger from the first window, trigger hash and phrase hash. Windows
    never cross texts."""
    n = len(part.data)
    starts = np.arange(max(n - TRIGGER + 1, 0))
    gram = part.hashes(starts, starts + TRIGGER)
    packed = (gram & ~_PLACE) | starts.astype(np.uint64)
    width, reach, least = length - TRIGGER + 1, 1, packed
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]) if len(least) > reach else least[:0], 2 * reach
    rest = width - reach
    if rest:
        least = np.minimum(least[:-rest], least[rest:]) if len(least) > rest else least[:0]
    size = np.maximum(np.diff(part.offsets) - length + 1, 0)
    text = np.repeat(np.arange(part.n_texts), size)
    window = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(part.offsets[:-1], size)
    trigger = (least[window] & _PLACE).astype(np.int64)
    new = np.ones(len(window), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    begin = window[first]
    mark = trigger[first]
    return text[first], begin - part.offsets[text[first]], count, mark - begin, gram[mark], part.hashes(begin, begin + count - 1 + length)


_HASHED = "outer long, inner long, doc long, copy long, span long"


def _placed(docs: DataFrame, text: str) -> DataFrame:
    """Documents in corpus order: by ``doc``, then ``copy``, which tells apart
    different texts with one id (a constant where ids are unique). A null id
    comes first."""
    whole = F.coalesce(F.col(text), F.lit(""))
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    copy = F.lit(0).cast("long") if unique else F.xxhash64(whole)
    return docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), copy.alias("copy"), whole.alias("text"))


def _phrases(docs: DataFrame) -> DataFrame:
    """(outer, inner, doc, copy, span) with the hashes of trigger and phrase. A
    span packs first window, distance of the trigger and number of windows, so
    that spans of a document sort by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, copy = (batch.column(k).to_numpy() for k in (0, 1))
            for low, _, part in slices(batch.column(2)):
                text, first, count, mark, trigger, phrase = parse(part)
                span = first << 15 | mark << 8 | count
                columns = [trigger.view(np.int64), phrase.view(np.int64), doc[low + text], copy[low + text], span]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["outer", "inner", "doc", "copy", "span"])

    return docs.mapInArrow(run, _HASHED)


def _unpacked() -> list:
    part = lambda shift, bits: F.shiftright("span", shift).bitwiseAND((1 << bits) - 1)
    return ["doc", "copy", part(15, 30).alias("first"), part(8, 7).alias("mark"), part(0, 8).alias("count")]


def _with_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document's compressed text with the list of its ``spans``
    (doc, copy, first, count, mark), null if it has none."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = pa.array([squeeze.compress(t.as_buffer()) for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["doc", "copy", "packed"])

    packed = docs.mapInArrow(pack, "doc long, copy long, packed binary")
    lists = spans.groupBy("doc", "copy").agg(F.collect_list(F.struct("first", "count", "mark")).alias("spans"))
    return packed.join(lists, ["doc", "copy"], "left")


def _spans(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """First window, number of windows and distance of the trigger, per text."""
    for row in column:
        yield [np.zeros(0, int) if row.values is None else row.values.field(k).to_numpy() for k in range(3)]


def _cut(first: np.ndarray, count: np.ndarray, mark: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
    """Cut spans where the distance from window to trigger is a multiple of
    ``block``, which is the same place in all texts that hold the trigger."""
    window = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    trigger = np.repeat(first + mark, count)
    piece = (trigger - window) // block
    new = np.ones(len(window), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (trigger[1:] != trigger[:-1])
    at = np.flatnonzero(new)
    return window[at], np.diff(np.append(at, len(window))), trigger[at] - window[at], trigger[at] - piece[at] * block


def _pieces(texts: DataFrame, block: int) -> DataFrame:
    """The listed spans in blocks of up to ``block`` windows: the hash of the
    string that all windows of the whole block share, and of the block's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc, copy, packed, spans in zip(batch.column(0), batch.column(1), batch.column(2), _spans(batch.column(3)), strict=True):
                data = np.frombuffer(expand.decompress(packed.as_buffer()), np.uint8)
                part = TextSlice(data, np.array([0, len(data)]))
                first, count, mark, last = _cut(*spans, block)
                outer, inner = part.hashes(last, last - block + 1 + LENGTH), part.hashes(first, first + count - 1 + LENGTH)
                span = first << 15 | mark << 8 | count
                owner = [np.full(len(first), c.as_py()) for c in (doc, copy)]
                columns = [outer.view(np.int64), inner.view(np.int64), *owner, span]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["outer", "inner", "doc", "copy", "span"])

    return texts.where("spans IS NOT NULL").mapInArrow(run, _HASHED)


def _sifted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans whose text occurs earlier, and first occurrences of texts that
    share only their outer hash with others, where single windows may recur."""
    again = rows.groupBy("outer").agg(F.count("*").alias("n")).where("n > 1").select("outer")
    shared = stored(rows.join(again, "outer"), "shared-spans")
    dictionary = shared.groupBy("outer", "inner").agg(F.min(F.struct("doc", "copy", "span")).alias("first"), F.count("*").alias("n"))
    later = shared.join(dictionary.where("n > 1"), ["outer", "inner"]).where(F.struct("doc", "copy", "span") > F.col("first"))
    unlike = dictionary.groupBy("outer").agg(F.count("*").alias("n")).where("n > 1").select("outer")
    unsure = dictionary.join(unlike, "outer").select("first.*")
    return later.select(*_unpacked()), unsure.select(*_unpacked())


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, copy, first, mark, count): runs of windows that all occur earlier.
    ``docs`` holds doc, copy and text."""
    phrases, unsure = _sifted(_phrases(docs))
    blocks, unsure = _sifted(_pieces(_with_texts(docs, unsure), BLOCK))
    windows, _ = _sifted(_pieces(_with_texts(docs, unsure), 1))
    return phrases.union(blocks).union(windows)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and ``kept``, the bytes that stay.

    A byte goes if some 100-byte string that covers it also starts earlier: in a
    document with a smaller id, or before it in its own. Null texts count as
    empty. Rows equal in id and text are one document, each with its result."""
    placed = _placed(docs, text)
    texts = _with_texts(placed, repeated_spans(placed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, (first, count, _) in zip(batch.column(2), _spans(batch.column(3)), strict=True):
                data = np.frombuffer(expand.decompress(packed.as_buffer()), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + count - 1 + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            found = [pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kept = texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest.

    An empty table gives an empty result; texts must be shorter than 1 GiB."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
