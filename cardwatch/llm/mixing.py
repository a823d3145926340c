"""Mix sources to target weights by systematic sampling.

Every source gets a share of the total size. A document's expected number of
copies is its source's target over its source's size; the expected copies are
summed up along the source's documents, one random offset is added, and a
document is emitted once for every integer that the running sum crosses. With
the documents in order of size, the words taken stay close to the target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_documents, stored
from cardwatch.llm.words import fresh_name

WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Target size of each source. Sources in code-point order, null last,
    take the weights in turn and share the total; no target exceeds ``most``
    times its source's size, and what is cut is shared again by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = float(sum(sizes.values())), {}
    while True:
        free = [s for s in names if s not in fixed]
        rest, base = total - math.fsum(fixed.values()), sum(weight[s] for s in free)
        target = {s: rest * weight[s] / base for s in free}
        above = [s for s in free if target[s] > most * sizes[s]]
        if not above:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in above}


def _counted(docs: DataFrame) -> tuple[dict[str | None, int], int]:
    """Size of every source and the number of documents."""
    rows = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r["source"]: r["size"] for r in rows}, sum(r["n"] for r in rows)


def expected_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, source, size) with source_size, target and ``copies``.

    Documents of a source are ordered by size class and a hash of their id.
    Ranks come from counts per block of that order, so no task ever sees a
    whole source: both the blocks of a source and the rows of a block grow
    with the square root of the table."""
    spark = docs.sparkSession
    sizes, rows = _counted(docs)
    targets = share_out(sizes) if sizes else {}
    shares = spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"
    )
    slices = max(1, int(math.sqrt(rows) / 100))
    draw = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)))
    placed = docs.withColumns({
        "size_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
        "slice": F.pmod(draw, F.lit(slices)).cast("int"),
        "draw": draw,
    })
    block = ["source", "size_class", "slice"]
    along = Window.partitionBy("source").orderBy("size_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(block).agg(F.count("*").alias("n")).select(
        *block, F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before")
    )
    within = Window.partitionBy(block).orderBy("size", "draw", "doc_id")
    ranked = placed.withColumn("rank", F.row_number().over(within) - 1).alias("d")
    same = lambda right, names: F.expr(" AND ".join(f"d.{c} <=> {right}.{c}" for c in names))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    position = F.col("rank") + F.col("before")
    copies = F.floor((position + 1) * rate + offset) - F.floor(position * rate + offset)
    return (
        ranked.join(blocks.alias("b"), same("b", block))
        .join(F.broadcast(shares).alias("s"), same("s", ["source"]))
        .select("d.doc_id", "d.source", "d.size", "source_size", "target", F.least(copies, F.lit(3)).cast("long").alias("copies"))
    )


def word_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes from every document.

    Null texts have size 0, a null source is a source of its own that comes
    last, documents with equal ids are drawn one by one, and an empty table
    gives an empty result."""
    sizes = stored(word_sizes(read_documents(spark, data_dir)), "mixture-sizes")
    return expected_copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mixture takes it.

    Rows that are equal in every column share one draw, with their common size;
    rows that only share their doc_id are drawn one by one."""
    columns = docs.columns
    row, size, times = (fresh_name(columns, c) for c in ("row", "size", "copies"))
    numbered = docs.withColumn(row, F.xxhash64(*[F.col(c) for c in columns]))
    sizes = stored(
        numbered.select(F.col(row).alias("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
        .select("doc_id", "source", (F.col("size") * F.col("rows")).alias("size")),
        "mixture-sizes",
    )
    drawn = expected_copies(sizes).where("copies > 0").select(F.col("doc_id").alias(row), F.col("copies").alias(times))
    return numbered.join(drawn, row).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*columns)
