"""Tamper-evident manifest of a dataset: a Merkle tree whose proofs a query climbs.

Every row is a leaf. Within a source, sixteen neighbouring nodes at a time
become their common digest, level by level, until one is left; the subroots of
all sources then grow into the root in the same way. Each built level is stored
as rows that link to their parent. To check rows against the manifest, a
recursive query starts at the leaves and climbs these links: at every parent it
notes the siblings on the way and folds the digest of the row as it is found
today, which reaches the published root only if nothing has changed.

Leaves with a common parent climb together as one row, since they share all
siblings above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.numbering import numbered
from cardwatch.llm.tables import read_documents, run_folder, stored

RUN = 16
#: Hexadecimal digits of a digest.
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES = (
    "tree long, number long, width long, digest string, children string, "
    "parent struct<tree: long, level: int, number: long>, place int, level int"
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its
    value; a null is a dash, so that no two different rows are written alike."""
    entry = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[entry(c) for c in fields]), 256)


def _linked(nodes: DataFrame, level: int, sources: int) -> DataFrame:
    """``nodes`` of one level with the ``parent`` they link to, null at the
    root, and their ``place`` among its children."""
    inner = F.col("width") > 1
    node = lambda tree, at, number: F.struct(tree.cast("long").alias("tree"), at.cast("int").alias("level"), number.cast("long").alias("number"))
    up = F.when(inner, node(F.col("tree"), F.lit(level + 1), F.expr(f"number DIV {RUN}")))
    if sources > 1:  # subroots are the leaves of tree 0
        up = up.when(F.col("tree") > 0, node(F.lit(0), F.lit(1), F.expr(f"(tree - 1) DIV {RUN}")))
    place = F.when(inner, F.col("number") % RUN).otherwise((F.col("tree") - 1) % RUN)
    return nodes.withColumns({"parent": up, "place": place.cast("int"), "level": F.lit(level)})


def _grow(nodes: DataFrame, width: int, sources: int, folder: str) -> None:
    """Build and store all levels above ``nodes`` (tree, number, width, digest)."""
    level = 0
    while width > 1:
        level, width = level + 1, -(-width // RUN)
        ordered = F.array_sort(F.collect_list(F.struct("number", "digest")))
        parents = (
            nodes.where("width > 1")
            .groupBy("tree", F.expr(f"number DIV {RUN}").alias("run"), F.expr(f"(width + {RUN - 1}) DIV {RUN}").alias("above"))
            .agg(F.array_join(F.transform(ordered, lambda x: x["digest"]), "").alias("children"))
            .select("tree", F.col("run").alias("number"), F.col("above").alias("width"), F.sha2("children", 256).alias("digest"), "children")
        )
        path = f"{folder}/{level}"
        _linked(parents, level, sources).write.parquet(path)
        nodes = nodes.sparkSession.read.parquet(path)


def build_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the manifest of ``leaves`` to a new ``folder``.

    ``leaves`` has source, doc_id, digest (from ``row_digest``) and any other
    columns, which are kept. The folder then holds ``leaves`` and all inner
    nodes as ``nodes``, linked by tree, level and number; trees count from 1 in
    order of the source, and tree 0 joins them."""
    spark = leaves.sparkSession
    leaves = stored(leaves, "manifest-leaves")
    trees = stored(
        numbered(leaves.groupBy("source").agg(F.count("*").alias("width")), ["source"]).select(
            F.col("source").alias("of"), (F.col("number") + 1).alias("tree"), "width"
        ),
        "manifest-trees",
    )
    sources, widest = trees.agg(F.count("*"), F.max("width")).first()
    placed = numbered(leaves, ["doc_id", "digest"], ["source"]).join(trees, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    _linked(placed, 0, sources).write.parquet(f"{folder}/leaves")
    spark.createDataFrame([], _NODES).write.parquet(f"{folder}/nodes/none")  # so that the table exists without inner nodes
    if not sources:
        return
    bottom = spark.read.parquet(f"{folder}/leaves")
    _grow(bottom, widest, sources, f"{folder}/nodes/sources")
    subroots = bottom.where("width = 1").select("tree", "digest")
    if widest > 1:
        built = spark.read.parquet(f"{folder}/nodes/sources/*")
        subroots = subroots.unionByName(built.where("width = 1").select("tree", "digest"))
    top = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("number"), F.lit(sources).cast("long").alias("width"), "digest")
    _grow(top, sources, sources, f"{folder}/nodes/top")


#: One row per run of up to sixteen leaves: where it climbs next, the siblings
#: met so far above its own leaves, and for each leaf the folded digest. A lone
#: leaf is a subroot, so its place among the sources counts, not that in its run.
CLIMB = f"""
WITH RECURSIVE climb(parent, place, subroot, root, siblings, folded, run) AS (
  SELECT parent, place, subroot, root, '', transform(run, x -> x.found), run FROM {{runs}}
  UNION ALL
  SELECT n.parent, n.place,
    CASE WHEN n.tree > 0 AND n.width = 1 THEN n.digest ELSE c.subroot END,
    n.digest,
    CASE WHEN c.place IS NULL THEN c.siblings
         ELSE concat(c.siblings, left(n.children, {HEX} * c.place), substr(n.children, {HEX} * c.place + {HEX + 1})) END,
    transform(c.folded, (x, i) -> sha2(concat(
      left(n.children, {HEX} * coalesce(c.place, i)), x, substr(n.children, {HEX} * coalesce(c.place, i) + {HEX + 1})), 256)),
    c.run
  FROM climb c JOIN {{nodes}} n ON c.parent = struct(n.tree, n.level, n.number)
)
SELECT subroot, root, siblings, folded, run FROM climb WHERE parent IS NULL
"""


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Spark stops recursive queries after a number of rows; large tables have more."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def climb(spark: SparkSession, folder: str, found: str) -> DataFrame:
    """Check every leaf of the manifest in ``folder``. Its column ``found``
    holds the digest of the row as it is found today.

    Per leaf: doc_id, leaf, subroot, root, ``siblings`` (the digests of its
    proof, level by level, left to right, as one text) and ``folded_root``,
    which equals root if the row is unchanged."""
    leaves = spark.read.parquet(f"{folder}/leaves")
    run = F.array_sort(F.collect_list(F.struct("number", "doc_id", F.col("digest").alias("leaf"), F.col(found).alias("found"))))
    lone = F.col("width") == 1
    runs = leaves.groupBy("tree", F.expr(f"number DIV {RUN}").alias("no")).agg(
        F.first("parent").alias("parent"),
        F.first(F.when(lone, F.col("place"))).alias("place"),
        F.first(F.when(lone, F.col("digest"))).alias("subroot"),
        run.alias("run"),
    ).withColumn("root", F.col("subroot"))
    nodes = spark.read.schema(_NODES).option("recursiveFileLookup", "true").parquet(f"{folder}/nodes")
    path = run_folder(spark, "manifest-climb")
    with _unlimited_recursion(spark):
        spark.sql(CLIMB, runs=runs, nodes=nodes).write.parquet(path)
    own = F.array_join(F.transform(F.filter("run", lambda x: x["number"] != F.col("at.number")), lambda x: x["leaf"]), "")
    return (
        spark.read.parquet(path)
        .select("*", F.posexplode("run").alias("i", "at"))
        .select(
            "at.doc_id", "at.leaf", "subroot", "root",
            F.concat(own, "siblings").alias("siblings"), F.get("folded", F.col("i")).alias("folded_root"),
        )
    )


def tampered_leaves(docs: DataFrame) -> DataFrame:
    """Leaves of ``docs`` where every fifth row, by a checksum of its id, is
    found with the letters A-Z of its text in lower case."""
    fields = [F.col(c) for c in FIELDS]
    digest = row_digest(*fields)
    altered = row_digest(*fields[:-1], F.translate("text", _UPPER, _UPPER.lower()))
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return docs.select("doc_id", "source", digest.alias("digest"), F.when(hit, altered).otherwise(digest).alias("found"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents and an audit that a fifth of them fails.

    Shows that a proof exposes a change of letter case alone. A null text,
    source or id is a value of its own; rows with equal ids are leaves side by
    side, ordered by digest; an empty table gives an empty result."""
    folder = run_folder(spark, "manifest")
    build_manifest(tampered_leaves(read_documents(spark, data_dir)), folder)
    return climb(spark, folder, "found").select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
