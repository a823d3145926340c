"""Near-duplicate documents by BagMinHash on bags of five-word shingles.

A text is a multiset of shingles. Each shingle has a Poisson process of points
over time and weight, split into weight ranges that double in width; a text
that holds the shingle w times sees the points below weight w. Every point
falls into one of the signature's registers, which keeps the earliest. Two
texts agree in a register with probability equal to their weighted Jaccard
similarity. Texts that agree in a band of registers are compared exactly,
until no two of them that are not yet joined are left uncompared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_documents, stored
from cardwatch.llm.words import TextSlice, over_texts, scramble, slices

SHINGLE = 5
BANDS, ROWS = 20, 5
#: Up to so many texts are compared all with all in one go.
BLOCK = 256
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def shingles(part: TextSlice, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle. A text of fewer words
    than a shingle has one that holds them all; a text without words has none."""
    word, text, n = part.word_hashes, part.word_text, np.diff(part.word_offsets)
    first = np.flatnonzero(text[width - 1 :] == text[: len(text) - width + 1]) if len(text) >= width else np.zeros(0, int)
    key = np.zeros(len(first), np.uint64)
    for k in range(width):
        key = key * _ODD[0] + word[first + k]
    short = np.flatnonzero((n > 0) & (n < width))
    short_key = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        there = n[short] > k
        short_key[there] = short_key[there] * _ODD[1] + word[part.word_offsets[short[there]] + k]
    key, text = scramble(np.concatenate([key, short_key])), np.concatenate([text[first], short])
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], key[at], np.diff(np.append(at, len(key)))


def signatures(part: TextSlice, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash registers of each text: the time of the earliest point in
    each, infinite for texts without words."""
    text, key, weight = shingles(part)
    registers = np.full((part.n_texts, size), np.inf)
    # One item per shingle and weight range [0,1), [1,2), [2,4), [4,8)... that it reaches into.
    ranges = np.ceil(np.log2(weight)).astype(int) + 1
    item = np.repeat(np.arange(len(key)), ranges)
    level = np.arange(len(item)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    text, weight, seed = text[item], weight[item], scramble(key[item] + level.astype(np.uint64) * _ODD[2])
    time, step = np.zeros(len(item)), 0
    while len(item):
        draw = scramble(seed + np.uint64(step * int(_ODD[3]) % (1 << 64)))
        place = scramble(draw + _ODD[1])
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / width
        below = low + width * ((place >> np.uint64(32)).astype(float) / (1 << 32)) < weight
        cell = text * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(registers.reshape(-1), cell[below], time[below])
        live = time < registers.max(1)[text]
        item, text, weight, seed, time, low, width = (x[live] for x in (item, text, weight, seed, time, low, width))
        step += 1
    return registers


def _band_keys(part: TextSlice) -> list:
    """One hash per band; none for texts without words."""
    registers = signatures(part)
    rows = scramble(registers.view(np.uint64)).reshape(-1, BANDS, ROWS)
    key = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = scramble(key * _ODD[0] + rows[:, :, k])
    full = np.isfinite(registers[:, 0]) if len(registers) else np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[full].view(np.int64).ravel()))]


def similarities(a: TextSlice, b: TextSlice) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts in the same places."""
    sides = [shingles(part) for part in (a, b)]
    text, key, count = (np.concatenate(x) for x in zip(*sides, strict=True))
    order = np.lexsort((key, text))
    text, key, count = text[order], key[order], count[order]
    same = np.flatnonzero((text[1:] == text[:-1]) & (key[1:] == key[:-1]))
    shared = np.bincount(text[same], np.minimum(count[same], count[same + 1]), a.n_texts)
    total = np.bincount(text, count, a.n_texts)
    return shared / np.maximum(total - shared, 1)


def all_similarities(texts: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each text with each other."""
    n, found = len(texts), []
    for low, _, part in slices(texts):
        text, key, count = shingles(part)
        item = np.repeat(np.arange(len(key)), count)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        found.append((text[item] + low, scramble(key[item] + nth.astype(np.uint64) * _ODD[2])))
    text, item = (np.concatenate(x) for x in zip(*found, strict=True))
    size = np.bincount(text, minlength=n)
    _, column, texts_with = np.unique(item, return_inverse=True, return_counts=True)
    common = texts_with > 1
    text, column = text[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column)
    text, column = text[order], column[order]
    shared, width = np.zeros((n, n)), 1 << 13
    for low in range(0, int(common.sum()), width):
        at = slice(*np.searchsorted(column, [low, low + width]))
        holds = np.zeros((n, width), np.float32)
        holds[text[at], column[at] - low] = 1
        shared += holds @ holds.T
    return shared / np.maximum(size[:, None] + size - shared, 1)


def _verified(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b, text_a, text_b) that are similar enough, without the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                part = batch.slice(row, 64)
                left, right = (next(slices(part.column(k), 1 << 40))[2] for k in (2, 3))
                good = pa.array(similarities(left, right) >= least)
                yield pa.RecordBatch.from_arrays([part.column(k).filter(good) for k in (0, 1)], names=["a", "b"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, pairs.select("a", "b").schema)


def components(links: DataFrame) -> DataFrame:
    """(content, root) for every content in ``links`` (a, b); the root is the
    smallest content of its connected component.

    Every content is merged into its smallest neighbour and the links are
    redrawn between what is left, until no link remains."""
    links = links.where("a != b").distinct()
    roots = stored(links.select("a").union(links.select("b")).distinct().selectExpr("a AS content", "a AS root"), "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        to = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("into")), "merges")
        roots = stored(
            roots.join(to, F.col("root") == F.col("node"), "left").select("content", F.coalesce("into", "root").alias("root")), "components"
        )
        links = stored(
            links.join(to.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
    return roots


def _content(text: str = "text"):
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` (bucket, content) of the buckets that hold texts of several
    classes, with the bucket's size ``n``, the size ``most`` of its largest
    class, and whether the text is ``outside`` that class."""
    rooted = members.join(roots, "content", "left").select("bucket", "content", F.coalesce("root", "content").alias("root"))
    crowds = (
        rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top"))
        .where("top.n < n").select("bucket", "n", F.col("top.n").alias("most"), F.col("top.root").alias("main"))
    )
    return stored(rooted.join(crowds, "bucket").select("bucket", "content", "n", "most", (F.col("root") != F.col("main")).alias("outside")), "apart")


def _exhausted(apart: DataFrame, candidates: DataFrame, least: float) -> DataFrame:
    """Links (a, b) from comparing all texts of each bucket that are still apart.

    A large bucket is dealt into blocks, and every two blocks meet in a group of
    their own, except for two blocks of the largest class, which is joined."""
    inner, outer = F.ceil(F.col("most") / BLOCK), F.ceil((F.col("n") - F.col("most")) / BLOCK)
    draw = F.xxhash64("content", "bucket")
    block = F.when(F.col("n") <= BLOCK, 0).when(F.col("outside"), inner + F.pmod(draw, outer)).otherwise(F.pmod(draw, inner))
    others = F.when(F.col("n") <= BLOCK, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.when(F.col("outside"), F.lit(0).cast("long")).otherwise(inner), inner + outer - 1)
    )
    met = (
        apart.select("bucket", "content", "n", block.cast("long").alias("block"), F.explode(others).alias("other"))
        .where(f"block != other OR n <= {BLOCK}")
        .select("bucket", "content", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(candidates, "content")
    )

    def run(group: pa.Table) -> pa.Table:
        content = group.column("content").combine_chunks()
        alike = all_similarities(group.column("text").combine_chunks()) >= least
        np.fill_diagonal(alike, True)
        first, before = np.arange(len(content)), None
        while before is None or (first != before).any():
            before, first = first, np.where(alike, first, len(content)).min(1)
        linked = np.flatnonzero(first != np.arange(len(content)))
        return pa.table({"a": content.take(pa.array(first[linked])), "b": content.take(pa.array(linked))})

    return met.groupBy("bucket", "low", "high").applyInArrow(run, "a binary, b binary")


def near_copy_roots(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(content, root) of all texts that have a near copy with another text.

    Equal texts share one content key and are compared once. In each bucket of
    equal bands, every text is first compared with one centre: the text that
    meets the most others in its buckets, which is the original where many
    edited copies resemble it but not each other. That joins most of a large
    class at the cost of one comparison per member. It is repeated with new
    centres while large buckets remain and it joins a good part of them. What
    is then still apart is compared all with all."""
    texts = docs.select(_content().alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    bands = over_texts(texts, ["content"], "bands array<long>", _band_keys)
    members = stored(
        bands.select("content", F.explode("bands").alias("bucket")).groupBy("bucket", "content").agg(F.lit(1).alias("one")).select("bucket", "content"),
        "bucket-members",
    )
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "shared-buckets")
    involved = members.select("content").distinct()
    candidates = stored(
        texts.join(involved, "content", "left_semi").groupBy("content").agg(F.first("text").alias("text")), "candidate-texts"
    )
    text = lambda side: candidates.select(F.col("content").alias(side), F.col("text").alias(f"text_{side}"))
    joined = lambda: roots.where("root != content").select(F.col("root").alias("a"), F.col("content").alias("b"))
    roots, outside = None, None
    while True:
        met = members.groupBy("content").agg(F.sum("n").alias("met"))
        centres = members.join(met, "content").groupBy("bucket").agg(F.max(F.struct("met", "content"))["content"].alias("centre"))
        others = stored(members.join(centres, "bucket").where("content != centre").select("bucket", "content", "centre"), "centres")
        pairs = others.select(F.least("content", "centre").alias("a"), F.greatest("content", "centre").alias("b")).distinct()
        if roots is not None:
            known = lambda side: roots.select(F.col("content").alias(side), F.col("root").alias(f"root_{side}"))
            pairs = pairs.join(known("a"), "a", "left").join(known("b"), "b", "left").where("coalesce(root_a, a) != coalesce(root_b, b)")
        found = stored(_verified(pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b"), least), "near-copies")
        roots = components(found if roots is None else joined().union(found))
        members = _still_apart(others.select("bucket", "content"), roots)
        largest, left = members.agg(F.max("n"), F.count_if("outside")).first()
        if not left:
            return roots
        if largest <= BLOCK or (outside is not None and left > 0.8 * outside):
            break
        outside = left
    rest = stored(_exhausted(members, candidates, least), "near-copies")
    return roots if rest.isEmpty() else components(joined().union(rest))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document: the smallest doc_id among its exact and near
    copies, and how many documents the class has.

    Null texts count as empty. Texts without words are copies only of equal
    texts. Rows with the same doc_id are classed by their own texts."""
    docs = read_documents(spark, data_dir)
    roots = near_copy_roots(docs)
    rows = stored(docs.select("doc_id", _content().alias("content")), "contents")
    contents = rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    rooted = stored(contents.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content")), "roots")
    classes = rooted.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    return rows.join(rooted.join(classes, "root").select("content", "class_id", "class_size"), "content").select("doc_id", "class_id", "class_size")


def drop_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each class of exact and near copies: of the texts that
    are the root of their class, the copy with the smallest doc_id."""
    others = near_copy_roots(docs, least).where("content != root").select("content")
    row = F.min_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    first = docs.groupBy(_content().alias("content_")).agg(row.alias("row_"))
    return first.join(others, F.col("content_") == F.col("content"), "left_anti").select("row_.*")
