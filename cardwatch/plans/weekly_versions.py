"""Every weekly state of the transactions table, readable for good.

A risk score depends on the card holder's baseline, so each load changes scores
of earlier payments too. Storing a full copy a week would multiply the table by
its age. A version is stored as two small additions instead: the week's
payments, and new baselines of the card holders who paid in it. Reading version
``n`` joins the payments up to ``n`` with the newest baselines up to ``n``, which
gives the rows that a full preparation would have given that week.

A version counts once its line in ``loads`` is written. A load that stops before
leaves the last version current, and the next attempt replaces what it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.cleaning import clean_payments
from cardwatch.operators.enrich import attach_per_customer, calendar_features, risk_score_column, score
from cardwatch.plans import inputs
from cardwatch.plans.sql_parts import CLEAN_CTE
from cardwatch.schemas import PAYMENTS, TRANSACTION_COLUMNS
from cardwatch.sources.workspace import output_path

_VERSION = T.StructField("version", T.IntegerType())
_BASELINE = "customer_id bigint, avg_amount double, std_amount double, transaction_count bigint, _rows bigint, version int"


def loaded_weeks(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """Version of every week that is loaded; one line per load."""
    try:
        rows = spark.read.schema("week_start date, version int").parquet(f"{path}/loads").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["week_start"]: r["version"] for r in rows}


def _payments(spark: SparkSession, path: str, upto: int) -> DataFrame:
    rows = spark.read.schema(T.StructType([*PAYMENTS.fields, _VERSION])).parquet(f"{path}/payments")
    return rows.where(F.col("version") <= upto)


def _baselines(spark: SparkSession, path: str, upto: int) -> DataFrame:
    return spark.read.schema(_BASELINE).parquet(f"{path}/baselines").where(F.col("version") <= upto)


def load_week(payments: DataFrame, week: dt.date, path: str) -> int:
    """Add the raw ``payments`` of the week that starts on Monday ``week`` as a new
    version and return its number, from 1. Weeks come in order of time; one that
    is loaded already adds nothing."""
    spark, weeks = payments.sparkSession, loaded_weeks(payments.sparkSession, path)
    if week in weeks:
        return weeks[week]
    if weeks and week < max(weeks):
        raise ValueError(f"the week of {week} is older than the last one loaded, {max(weeks)}")
    number = len(weeks) + 1
    times = F.col("transaction_date") >= F.lit(week), F.col("transaction_date") < F.lit(week + dt.timedelta(days=7))
    clean_payments(payments.where(times[0] & times[1])).write.mode("overwrite").parquet(f"{path}/payments/version={number}")
    # Grouped before the selection of customers: one row per customer moves, however many payments they made.
    baselines = (
        _payments(spark, path, number).groupBy("customer_id")
        .agg(
            F.avg("amount").alias("avg_amount"), F.stddev_samp("amount").alias("std_amount"),
            F.count("amount").alias("transaction_count"), F.count("*").alias("_rows"), F.max("version").alias("last"),
        )
        .where(F.col("last") == number).drop("last")
    )
    baselines.write.mode("overwrite").parquet(f"{path}/baselines/version={number}")
    spark.createDataFrame([(week,)], "week_start date").coalesce(1).write.mode("overwrite").parquet(f"{path}/loads/version={number}")
    return number


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The transactions table as of ``version``, by default the last one."""
    known = loaded_weeks(spark, path).values()
    if version is None:
        version = max(known, default=0)
    if version not in known:
        raise ValueError(f"{path} has no version {version}")
    names = ["avg_amount", "std_amount", "transaction_count", "_rows"]
    newest = _baselines(spark, path, version).groupBy("customer_id").agg(F.max_by(F.struct(*names), "version").alias("b"))
    rows = calendar_features(_payments(spark, path, version).drop("version"))
    return score(attach_per_customer(rows, newest.select("customer_id", "b.*"))).select(*TRANSACTION_COLUMNS)


def compare_versions(spark: SparkSession, path: str) -> DataFrame:
    """One row per version: its size, what it added and how many earlier payments
    it scored differently.

    A card holder's baselines travel as one list, at most one entry per load, so
    all versions are compared in a single join. Scores are whole numbers, so the
    changes add up exactly to each version's total."""
    weeks = loaded_weeks(spark, path)
    upto = max(weeks.values(), default=0)
    loads = spark.createDataFrame([(n, w) for w, n in weeks.items()], "version int, week_start date")
    if not weeks:
        return loads.selectExpr(
            "version", "week_start", "0L AS row_count", "0L AS fraud_count", "0L AS added_rows", "0L AS rescored_rows", "0D AS avg_risk_score"
        )
    in_turn = Window.partitionBy("customer_id").orderBy("version")
    steps = _baselines(spark, path, upto).select(
        "customer_id", "_rows", F.col("version").alias("at"), "avg_amount", "std_amount",
        F.lag("avg_amount").over(in_turn).alias("old_avg"), F.lag("std_amount").over(in_turn).alias("old_std"),
    )
    history = steps.groupBy("customer_id").agg(
        F.max("_rows").alias("_rows"), F.collect_list(F.struct("at", "avg_amount", "std_amount", "old_avg", "old_std")).alias("steps")
    )
    rows = calendar_features(_payments(spark, path, upto)).select(
        "customer_id", "version", "amount", "location", "hour", "is_weekend", "is_fraud"
    )
    each = attach_per_customer(rows, history).select("*", F.inline(F.filter("steps", lambda s: s["at"] >= F.col("version"))))
    new = F.col("at") == F.col("version")
    scored = each.select(
        "at", new.alias("new"), "is_fraud", risk_score_column().alias("score"),
        F.when(new, 0).otherwise(risk_score_column(avg="old_avg", std="old_std")).alias("before"),
    )
    change = scored.groupBy(F.col("at").alias("version")).agg(
        F.count_if("new").alias("added_rows"),
        F.count_if(F.col("new") & (F.col("is_fraud") == 1)).alias("fraud"),
        F.count_if(~F.col("new") & (F.col("score") != F.col("before"))).alias("rescored_rows"),
        F.sum(F.col("score") - F.col("before")).alias("points"),
    )
    so_far = Window.orderBy("version")  # one row per load
    total = lambda name: F.sum(name).over(so_far)
    return change.join(loads, "version").select(
        "version", "week_start", total("added_rows").alias("row_count"), total("fraud").alias("fraud_count"),
        "added_rows", "rescored_rows", (total("points") / total("added_rows")).alias("avg_risk_score"),
    )


def transactions_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments week by week, and report how each version of the
    transactions table differs from the one before. Weeks that an earlier run
    loaded are not loaded again."""
    path, payments = output_path(spark, data_dir, "weekly_transactions"), inputs.payments(spark, data_dir)
    monday = F.date_trunc("week", "transaction_date").cast("date").alias("week")
    weeks = payments.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL").select(monday).distinct().collect()
    for week in sorted(r["week"] for r in weeks):
        load_week(payments, week, path)
    return compare_versions(spark, path)


TRANSACTIONS_VERSIONS_SQL = f"""WITH {CLEAN_CTE},
placed AS (SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS week FROM t),
weeks AS (SELECT week_start, CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS version
  FROM (SELECT DISTINCT week AS week_start FROM placed)),
seen AS (
  SELECT version, week_start, placed.*, avg(amount) OVER c AS avg_amount, stddev_samp(amount) OVER c AS std_amount
  FROM weeks JOIN placed ON week <= week_start
  WINDOW c AS (PARTITION BY version, customer_id)
),
scored AS (
  SELECT version, week_start, week, transaction_id, is_fraud,
    CASE WHEN amount > avg_amount + 2 * std_amount THEN 30 ELSE 0 END + CASE WHEN location = 'International' THEN 20 ELSE 0 END
      + CASE WHEN hour < 6 THEN 15 ELSE 0 END + CASE WHEN amount > 500 THEN 25 ELSE 0 END
      + CASE WHEN is_weekend = 1 THEN 10 ELSE 0 END AS score
  FROM seen
),
compared AS (SELECT *, lag(score) OVER (PARTITION BY transaction_id ORDER BY version) AS before FROM scored)
SELECT version, week_start, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
  count(*) FILTER (week = week_start) AS added_rows, count(*) FILTER (before <> score) AS rescored_rows, avg(score) AS avg_risk_score
FROM compared GROUP BY version, week_start"""
