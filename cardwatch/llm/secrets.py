"""Find leaked credentials with an incremental ledger of scanned contents.

Every version of every text is addressed by the SHA-256 of its content. The
ledger remembers which rules have seen which content, so a run scans only pairs
of content and rule that are new: copies are scanned once, unchanged texts
never again, and a new rule only brings its own work. Findings are then joined
back to all rows that hold the content. Everything runs on SQL functions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_documents, run_folder
from cardwatch.llm.words import fresh_name

_BETWEEN = r"""(?:[\x20\x09-\x0D"'>|*+,;]|\\++[nrt])*+"""
#: A private key from its BEGIN marker over headers and long runs of key letters,
#: however they are broken up, quoted or escaped, also a shorter run on a line
#: of its own, to the END marker if it follows. Prose after a BEGIN marker is not part of a key.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{_BETWEEN}(?:Proc-Type|DEK-Info):\x20*+[^\x20\x09-\x0D\\]++)*+"
    rf"(?:(?:{_BETWEEN}[A-Za-z0-9+/=\\]{{24,}}+)++(?:\r?\n[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\n|\Z)))?+)*+"
    rf"(?:{_BETWEEN}(?:[A-Za-z0-9+/=]++{_BETWEEN})?+-----END [A-Z ]*PRIVATE KEY-----)?+"
)

#: Kind: (version, pattern, group to measure, its least length). The first
#: three are the base rules. Raise a rule's version when its pattern changes.
RULES = {
    "assign": (1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (1, r"[0-9a-f]+", 0, 16),
    "pem": (3, _PRIVATE_KEY, 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
#: What a text must contain for a rule to find anything; spares most texts the full pattern.
_HINTS = {
    "assign": r"(?i:ssword|sswd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
    "pem": r"-----BEGIN ",
}
_LEDGER = {
    "seen": "content string, rules array<string>",
    "found": "content string, rule string, kind string, first long, end long",
}


def _rule_id(kind: str) -> str:
    return f"{kind}:{RULES[kind][0]}"


def content_id(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _ledger_table(spark: SparkSession, ledger: str, name: str) -> DataFrame:
    """One of the ledger's tables; empty before the first run."""
    try:
        return spark.read.schema(_LEDGER[name]).parquet(f"{ledger}/{name}/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER[name])


def _hits(kind: str) -> Column:
    """Per match: characters since the last one, its length, and whether it counts.

    Splitting by the pattern gives the texts between the matches, so their
    lengths and those of the matches add up to positions."""
    _, pattern, group, least = RULES[kind]
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    between = F.transform(F.split("text", pattern, -1), F.length)
    rows = F.arrays_zip(
        between.alias("gap"), F.transform(whole, F.length).alias("size"), F.transform(measured, lambda x: F.length(x) >= least).alias("counts")
    )
    wanted = F.array_contains("rules", _rule_id(kind)) & F.col("text").rlike(_HINTS[kind])
    return F.when(wanted, rows)


def scan(blobs: DataFrame) -> DataFrame:
    """Findings (content, rule, kind, first, end) in ``blobs`` (content, text, rules);
    positions in code points, end exclusive. Matches of a kind never overlap."""
    kinds = F.array(*[F.struct(F.lit(_rule_id(k)).alias("rule"), F.lit(k).alias("kind"), _hits(k).alias("hits")) for k in RULES])
    hits = (
        blobs.select("content", F.explode(kinds).alias("k"))
        .select("content", "k.rule", "k.kind", F.posexplode("k.hits").alias("no", "hit"))
        .select("content", "rule", "kind", "no", "hit.gap", "hit.size", "hit.counts")
        .where("size IS NOT NULL")
    )
    along = Window.partitionBy("content", "kind").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum((F.col("gap") + F.col("size")).cast("long")).over(along)
    return hits.withColumn("end", end).where("counts").select("content", "rule", "kind", (F.col("end") - F.col("size")).alias("first"), "end")


def scan_unseen(texts: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Bring the ledger in the folder ``ledger`` up to date with ``texts`` and
    return the findings of the current rules in all contents it knows. A rule
    with a new version scans everything again, and its old findings stay out.

    Findings are written before the note that their contents were scanned; a
    run that stops in between is repeated, not lost."""
    spark = texts.sparkSession
    known = _ledger_table(spark, ledger, "seen").groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("known"))
    rules = F.array(*[F.lit(_rule_id(k)) for k in RULES])
    blobs = (
        texts.select(content_id(text).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .groupBy("content").agg(F.first("text").alias("text"))
        .join(known, "content", "left")
        .withColumn("rules", F.array_except(rules, F.coalesce("known", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    run = uuid.uuid4().hex
    scan(blobs).write.parquet(f"{ledger}/found/{run}")
    blobs.select("content", "rules").write.parquet(f"{ledger}/seen/{run}")
    current = F.col("rule").isin(*[_rule_id(k) for k in RULES])
    return _ledger_table(spark, ledger, "found").where(current).distinct()


def _per_content(findings: DataFrame) -> DataFrame:
    """One row per content: its spans in order of position, then of rule."""
    place = F.array_position(F.array(*[F.lit(k) for k in RULES]), F.col("kind"))
    spans = F.array_sort(F.collect_list(F.struct("first", place.alias("place"), "end", "kind")))
    return findings.groupBy("content").agg(spans.alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of the base
    spans, and all spans as ``kind:start:end``.

    Give the same ``ledger`` folder on every run, and only new texts and rules are
    scanned; without one, the run starts from an empty ledger.
    Null texts count as empty; repeated rows each get their own result row."""
    docs = read_documents(spark, data_dir)
    found = _per_content(scan_unseen(docs, ledger or run_folder(spark, "secret-ledger")))
    label = lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])
    spans = F.coalesce("spans", F.filter(F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("end"), F.lit("").alias("kind"))), lambda s: F.lit(False)))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("s", lambda s: s["kind"].isin(*BASE_KINDS))
    return (
        docs.select("doc_id", content_id("text").alias("content"))
        .join(found, "content", "left")
        .select("doc_id", spans.alias("s"))
        .select(
            "doc_id", *(count(k) for k in BASE_KINDS),
            F.sha2(F.array_join(F.transform(base, label), ","), 256).alias("base_sha256"),
            F.array_join(F.transform("s", label), ",").alias("spans"),
        )
    )


def redact_secrets(docs: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mark``, and
    ``n_chars`` (if there) set to the new length. Other texts, null ones too, stay as they are."""
    key, spans = (fresh_name(docs.columns, c) for c in ("content", "spans"))
    found = _per_content(scan_unseen(docs, ledger)).select(F.col("content").alias(key), F.col("spans").alias(spans))
    joined = docs.withColumn(key, content_id("text")).join(found, key, "left")
    nothing = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        """Copy up to the span and mark it; a span that begins inside the last one only extends it."""
        apart = span["first"] >= state["at"]
        text = F.substring("text", (state["at"] + 1).cast("int"), F.greatest(span["first"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.when(apart, F.concat(state["out"], text, F.lit(mark))).otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    finish = lambda state: F.concat(state["out"], F.substring("text", (state["at"] + 1).cast("int"), F.length("text")))
    clean = joined.withColumn("text", F.when(F.col(spans).isNotNull(), F.aggregate(spans, nothing, step, finish)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(spans).isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)
