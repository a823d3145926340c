"""Exact top-k search by inner product in M-trees.

Vectors are packed into pages around a centre, and pages into nodes of up to
eight, level by level. Each node stores its covering radius and its distance to
the parent's centre, each page also its members' distances to its own centre.
For a query q and a centre c, no vector within distance r of c scores above
q.c + |q| r, so a search opens nodes from the best bound down and stops at the
k-th score found. The distance to the parent gives a looser bound before q.c is
computed for a node, the member distances one before a member's score is.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import EMBEDDINGS, read_corpus_table, stored

PAGE_ROWS = 128
#: A node has up to two to this power children.
HALVINGS = 3
QUERY_BLOCK = 4096
_NODES = (
    "dims int, node long, parent long, to_parent double, centre binary, radius double, ids array<long>, vectors binary, distances array<double>"
)


def _halves(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Halve the rows between two far-apart members."""
    own = x[rows]
    a = own[np.argmax(((own - own.mean(0)) ** 2).sum(1))]
    b = own[np.argmax(((own - a) ** 2).sum(1))]
    order = np.argsort(own @ (b - a), kind="stable")
    return [rows[part] for part in np.array_split(order, 2)]


def _tree(ids: np.ndarray, x: np.ndarray) -> Iterator[tuple]:
    """Nodes of a tree over the rows of ``x``, each before its children. Only
    pages, the nodes without children, hold vectors."""
    name = uuid.uuid4().int >> 66
    stack, count = [(np.arange(len(x)), None, None)], 0
    while stack:
        rows, parent, above = stack.pop()
        node, own, count = name + count, x[rows], count + 1
        centre = own.mean(0)
        distance = np.sqrt(((own - centre) ** 2).sum(1))
        to_parent = None if above is None else float(np.sqrt(((above - centre) ** 2).sum()))
        known = (x.shape[1], node, parent, to_parent, centre.tobytes(), float(distance.max()))
        if len(rows) <= PAGE_ROWS:
            yield *known, ids[rows].tolist(), own.tobytes(), distance.tolist()
            continue
        yield *known, None, None, None
        parts = [rows]
        for _ in range(HALVINGS):
            parts = [half for part in parts for half in (_halves(x, part) if len(part) > PAGE_ROWS else [part])]
        stack += [(part, node, centre) for part in parts]


def build_trees(vectors: DataFrame) -> DataFrame:
    """M-tree nodes of ``vectors`` (vec_id long, vector array<long>), one tree
    for each batch a task reads; vectors of different lengths never meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            flat, offsets = column.values.to_numpy(zero_copy_only=False).astype(float), column.offsets.to_numpy()
            size = np.diff(offsets)
            nodes = []
            for dims in np.unique(size):
                rows = np.flatnonzero(size == dims)
                nodes += _tree(ids[rows], flat[offsets[rows][:, None] + np.arange(dims)])
            types = [
                pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.float64(),
                pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()),
            ]
            columns = zip(*nodes, strict=True) if nodes else [[] for _ in types]
            names = [field.split()[0] for field in _NODES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    return vectors.select("vec_id", "vector").mapInArrow(run, _NODES)


class _Nodes:
    """Nodes of one vector length that a task has read together. A node whose
    parent lies in another batch is searched as a root of its own."""

    def __init__(self, batch: pa.RecordBatch, dims: int):
        column = {name: batch[name].to_pylist() for name in ("node", "parent", "ids", "vectors", "distances")}
        place = {node: at for at, node in enumerate(column["node"])}
        self.centres = np.stack([np.frombuffer(c, float) for c in batch["centre"].to_pylist()])
        self.radius, self.to_parent = batch["radius"].to_numpy(), batch["to_parent"].to_numpy(zero_copy_only=False)
        self.reach = float((np.sqrt((self.centres**2).sum(1)) + self.radius).max())
        below: dict[int | None, list[int]] = {}
        for at, parent in enumerate(column["parent"]):
            below.setdefault(place.get(parent), []).append(at)
        self.roots = np.array(below.pop(None))
        self.children = {at: np.array(nodes) for at, nodes in below.items()}
        self.pages = {
            at: (np.array(ids), np.frombuffer(vectors, float).reshape(-1, dims), np.array(distances))
            for at, (ids, vectors, distances) in enumerate(zip(column["ids"], column["vectors"], column["distances"], strict=True))
            if ids is not None
        }


class _Best:
    """The k best (score, -vec_id) of one query."""

    def __init__(self, query_id: int, vector: np.ndarray, k: int):
        self.query_id, self.vector, self.k = query_id, vector, k
        self.norm, self.found = math.sqrt(float(vector @ vector)), []

    def least(self) -> float:
        return self.found[0][0] if len(self.found) == self.k else -math.inf

    def search(self, tree: _Nodes) -> None:
        """Best-first over nodes; bounds get a little slack for rounding."""
        slack = 1e-9 * (1 + self.norm * tree.reach)
        queue: list[tuple[float, int, float]] = []

        def meet(nodes: np.ndarray) -> None:
            near = tree.centres[nodes] @ self.vector
            bound = near + self.norm * tree.radius[nodes] + slack
            for one in zip((-bound).tolist(), nodes.tolist(), near.tolist(), strict=True):
                heapq.heappush(queue, one)

        meet(tree.roots)
        while queue and -queue[0][0] >= self.least():
            _, node, near = heapq.heappop(queue)
            if node in tree.pages:
                self._take(*tree.pages[node], near + slack)
            elif node in tree.children:
                below = tree.children[node]
                meet(below[near + self.norm * (tree.to_parent[below] + tree.radius[below]) + slack >= self.least()])

    def _take(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, near: float) -> None:
        worth = near + self.norm * distances >= self.least()
        for score, vec_id in zip((vectors[worth] @ self.vector).tolist(), ids[worth].tolist(), strict=True):
            if vec_id != self.query_id:
                if len(self.found) < self.k:
                    heapq.heappush(self.found, (score, -vec_id))
                elif (score, -vec_id) > self.found[0]:
                    heapq.heapreplace(self.found, (score, -vec_id))


def _search_block(nodes: DataFrame, queries: list, k: int) -> DataFrame:
    """Each task's k best vectors for every query of a bounded block."""
    block = nodes.sparkSession.sparkContext.broadcast([(r.vec_id, np.array(r.vector, float)) for r in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(i, v, k) for i, v in block.value]
        for batch in batches:
            dims = batch.column(0).to_numpy()
            for n in np.unique(dims):
                tree = _Nodes(batch.filter(pa.array(dims == n)), n)
                for one in best:
                    if len(one.vector) == n:
                        one.search(tree)
        rows = [(one.query_id, -i, int(s)) for one in best for s, i in one.found]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return nodes.mapInArrow(run, "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, without
    the query itself; ties go to the smaller vec_id. Both tables hold vec_id and
    ``vector`` (array<long>). Different vectors with one vec_id are candidates of
    their own; as queries they share one ranking. Queries are served in blocks of
    bounded size."""
    nodes = stored(build_trees(vectors), "metric-nodes")
    queries = stored(queries.select("vec_id", "vector").dropDuplicates(["vec_id", "vector"]), "queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        best = _search_block(nodes, part, k)
        best = stored(best, "block-results") if blocks > 1 else best
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding by integer inner product.

    Components are scaled by 1024 and rounded down. Vectors that are null or
    hold null or non-finite components, or have no id, take no part."""
    rows = read_corpus_table(spark, data_dir, "embeddings", EMBEDDINGS).where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(sound & (F.size("embedding") > 0)).select("vec_id", whole.alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))
