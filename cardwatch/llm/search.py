"""Rank documents for queries by their words, exactly and without visiting all.

Spark stores which of the queries' terms every document holds. Blocks of that
index are then searched on their own, and the best results of all blocks are
ranked together. Within a block every term has a list of documents, and a query
treats its lists in two ways:

* the short lists, of rare terms, are summed up term at a time into one
  materialised list of documents with their partial scores;
* this list, whose highest sum bounds it, then joins the long lists of common
  terms in a document-at-a-time pass, a window of documents per step. A window
  is skipped where the bounds of all lists together cannot reach the query's
  current tenth-best score, and a common term's list is opened only at the
  documents that can still reach it.

All bounds are exact maxima of scores, so nothing is lost by skipping.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_corpus_table, read_documents, stored

BENCHMARK = "item_id long, text string"
#: Queries are searched in blocks of this many, so that what every task holds of them is bounded.
QUERIES_PER_BLOCK = 5_000
#: A block of the index holds about this many pairs of document and term.
POSTINGS_PER_BLOCK = 3_000_000
#: Documents per step of the document-at-a-time pass.
WINDOW = 512
#: Lists shorter than this share of a block's documents are summed up beforehand.
SHORT_SHARE = 1 / 16

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOLD = bytes.maketrans(_SEPARATORS + _UPPER, b" " * len(_SEPARATORS) + _UPPER.lower())


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, ``n`` (its terms with repeats) and the
    numbers and counts of those terms that ``vocabulary`` holds."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            keep, length, held, times, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                words = terms(text.as_py())
                if not words:
                    continue
                found = Counter(map(number.get, words))
                found.pop(None, None)
                keep.append(row)
                length.append(len(words))
                held.extend(found)
                times.extend(found.values())
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((held, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(length, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


@dataclass
class Query:
    """A query's number, and its terms with weight times occurrences."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


class Block:
    """Lists of some documents per term, with the gain of each document: its
    part of the score before the term's weight."""

    def __init__(self, n: np.ndarray, ends: np.ndarray, held: np.ndarray, times: np.ndarray, documents: int, length: int, vocabulary: int) -> None:
        self.size = len(n)
        m = 25 + (75 * n * documents) // length
        doc = np.repeat(np.arange(self.size), np.diff(ends))
        gain = (1_000_000_000 * times) // (1000 * times + 8 * m[doc])
        order = np.argsort(held, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.first = np.searchsorted(held[order], np.arange(vocabulary + 1))
        # The highest gain of each term in each window of documents.
        self.windows = -(-self.size // WINDOW)
        key = held[order].astype(np.int64) * self.windows + self.doc // WINDOW
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        self.window = key[begins] % self.windows if len(key) else begins
        self.window_gain = np.maximum.reduceat(self.gain, begins) if len(key) else begins
        self.window_first = np.searchsorted(begins, self.first)

    def _summed(self, short: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term at a time: documents of the short lists and their partial scores."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in short]
        if not spans:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sums = np.zeros(self.size, np.int64)
        for span, weight in zip(spans, weights, strict=True):
            sums[self.doc[span]] += weight * self.gain[span]
        docs = np.flatnonzero(sums)
        return docs, sums[docs]

    def search(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the block, in ascending order, that hold its ``k`` best
        scores above 0 (equal last scores included), and the scores."""
        size = self.first[query.terms + 1] - self.first[query.terms]
        used = (size > 0) & (query.weights > 0)
        term, weight, size = query.terms[used], query.weights[used], size[used]
        short = size < max(WINDOW, self.size * SHORT_SHARE)
        docs, sums = self._summed(term[short], weight[short])
        long, weight = term[~short], weight[~short]
        bound = np.zeros((len(long), self.windows), np.int64)
        for row, (t, w) in enumerate(zip(long, weight, strict=True)):
            span = slice(self.window_first[t], self.window_first[t + 1])
            bound[row, self.window[span]] = w * self.window_gain[span]
        # What lists from each one on can still add in a window.
        rest = np.concatenate([np.cumsum(bound[::-1], axis=0)[::-1], np.zeros((1, self.windows), np.int64)])
        cuts = np.searchsorted(docs, np.arange(self.windows + 1) * WINDOW)
        summed = np.zeros(self.windows, np.int64)
        filled = np.flatnonzero(np.diff(cuts))
        if len(filled):
            summed[filled] = np.maximum.reduceat(sums, cuts[filled])
        least = 1
        best_docs, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        highest = rest[0] + summed
        for window in np.argsort(-highest, kind="stable"):
            if highest[window] < least:
                break  # no later window reaches the current results either
            begin = window * WINDOW
            score = np.zeros(min(WINDOW, self.size - begin), np.int64)
            part = slice(cuts[window], cuts[window + 1])
            score[docs[part] - begin] = sums[part]
            open_ = np.flatnonzero(score + rest[0, window] >= least)
            for row, (t, w) in enumerate(zip(long, weight, strict=True)):
                if not bound[row, window]:
                    continue
                listed = self.doc[self.first[t] : self.first[t + 1]]
                a, b = np.searchsorted(listed, (begin, begin + WINDOW)) + self.first[t]
                gain = np.zeros(len(score), np.int64)
                gain[self.doc[a:b] - begin] = self.gain[a:b]
                score[open_] += w * gain[open_]
                open_ = open_[score[open_] + rest[row + 1, window] >= least]
                if not len(open_):
                    break
            best_docs, best = np.concatenate([best_docs, open_ + begin]), np.concatenate([best, score[open_]])
            if len(best) > k:
                least = max(least, int(np.partition(best, len(best) - k)[len(best) - k]))
                kept = best >= least
                best_docs, best = best_docs[kept], best[kept]
        order = np.argsort(best_docs)
        return best_docs[order], best[order]


def _blocks(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            size += len(held[-1].column(2).flatten())
            if size >= postings:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_index(index: DataFrame, queries: list[Query], totals: tuple[int, int], vocabulary: int, k: int, postings: int) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, postings):
            table = table.combine_chunks()
            held, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
            ends = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())]).astype(np.int64)
            block = Block(table.column("n").to_numpy(), ends, held.flatten().to_numpy(), times.flatten().to_numpy(), *totals, vocabulary)
            ids = table.column("doc_id").combine_chunks()
            for query in sent.value:
                docs, score = block.search(query, k)
                # Of equal last scores the smallest ids count; index files are not in order of id.
                found = pa.table({"doc_id": ids.take(pa.array(docs)), "score": score})
                found = found.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, k)
                number = pa.array(np.full(found.num_rows, query.number, np.int64))
                yield from found.add_column(0, "query", number).to_batches()

    return index.mapInArrow(run, "query long, doc_id long, score long")


def _search_block(docs: DataFrame, texts: dict[int, str | None], k: int, postings: int) -> DataFrame:
    counted = {q: Counter(terms(t)) for q, t in texts.items()}
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted.values())))}
    index = stored(build_index(docs, vocabulary), "search-index")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    queries = []
    for q, times in counted.items():
        numbers = np.array([vocabulary[t] for t in times], np.int64)
        queries.append(Query(q, numbers, weight[numbers] * np.fromiter(times.values(), np.int64, len(times))))
    return _search_index(index, queries, (documents, length), len(vocabulary), k, postings)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, postings: int = POSTINGS_PER_BLOCK, block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each of ``queries`` (item_id,
    text): item_id, rank, doc_id, score; equal scores by ascending doc_id, null first.

    The score of a document sums, over the query's terms with repeats, a weight
    that falls with the number of documents holding the term times a gain that
    grows with its occurrences and falls with the document's length; integers
    make it the same on every machine. Repeated rows of ``queries`` count once,
    different texts under one item_id are ranked separately, and documents
    without a term of the query are never listed."""
    spark = docs.sparkSession
    asked = stored(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), "search-queries")
    results, texts = [], {}
    for row in asked.toLocalIterator():
        texts[row["query"]] = row["text"]
        if len(texts) == block:
            results.append(_search_block(docs, texts, k, postings))
            texts = {}
    if texts:
        results.append(_search_block(docs, texts, k, postings))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that come closest to each benchmark item, to trace where its
    text may have leaked into the corpus.

    Null and empty texts have no terms: such documents are never found, such
    items find nothing, and an empty table gives an empty result."""
    items = read_corpus_table(spark, data_dir, "benchmark", BENCHMARK)
    return search_documents(read_documents(spark, data_dir), items)
