"""Run the twelve fraud reports, each on its own, keeping every result.

The payment feed is prepared once (cleaned, de-duplicated, enriched and
scored) and stored; every report then reads that stored table instead of
de-duplicating the raw feed again, so the twelve reports cost one shuffle of
the feed plus their own aggregations.

Each report is written as a table under the checkpoint folder and read back;
the write is the action that computes it, so errors raised while computing a
result are caught along with errors raised while planning it. One failed
report never stops or changes the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.operators import reports as R
from cardwatch.operators.enrich import prepare
from cardwatch.operators.sequence import with_previous
from cardwatch.plans import inputs
from cardwatch.sources import sinks
from cardwatch.sources.workspace import output_path


@dataclass
class ReportInputs:
    """The prepared transactions and the two other tables, each opened by the
    first report that reads it. A missing table fails only its own reports."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def transactions(self) -> DataFrame:
        table = output_path(self.spark, self.data_dir, "reports", "transactions")
        sinks.write_table(prepare(inputs.payments(self.spark, self.data_dir)), table)
        return sinks.read_table(self.spark, table, schemas.TRANSACTIONS)

    @cached_property
    def cardholders(self) -> DataFrame:
        return inputs.cardholders(self.spark, self.data_dir)

    @cached_property
    def fraud_alerts(self) -> DataFrame:
        return inputs.fraud_alerts(self.spark, self.data_dir)


Report = Callable[[ReportInputs], DataFrame]

REPORTS: dict[str, Report] = {
    "fraud_overview": lambda i: R.fraud_overview(i.transactions),
    "fraud_by_merchant_category": lambda i: R.fraud_by_merchant_category(i.transactions),
    "fraud_by_location": lambda i: R.fraud_by_location(i.transactions),
    "time_based_fraud_analysis": lambda i: R.time_based_fraud_analysis(i.transactions),
    "high_risk_customers": lambda i: R.high_risk_customers(i.transactions, i.cardholders),
    "daily_fraud_trend": lambda i: R.daily_fraud_trend(i.transactions),
    "high_value_suspicious_transactions": lambda i: R.high_value_suspicious_transactions(
        i.transactions, i.cardholders
    ),
    "rapid_transaction_detection": lambda i: R.rapid_transaction_detection(with_previous(i.transactions), 30.0),
    "fraud_alert_status_summary": lambda i: R.fraud_alert_status_summary(i.fraud_alerts),
    "weekend_vs_weekday_fraud": lambda i: R.weekend_vs_weekday_fraud(i.transactions),
    "device_type_fraud_analysis": lambda i: R.device_type_fraud_analysis(i.transactions),
    "customer_risk_profile": lambda i: R.customer_risk_profile(i.transactions, i.cardholders),
}

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _message(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".strip()


def run_reports(
    spark: SparkSession, data_dir: str, reports: dict[str, Report] | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run ``reports`` (all twelve by default). Returns the status table and
    the stored result of every report that succeeded, by name."""
    reports = REPORTS if reports is None else reports
    results: dict[str, DataFrame] = {}
    rows = []
    tables = ReportInputs(spark, data_dir)
    for name, report in reports.items():
        try:
            path = output_path(spark, data_dir, "reports", name)
            sinks.write_table(report(tables), path)
            stored = sinks.read_table(spark, path)
            rows.append((name, "ok", stored.count(), None))
            results[name] = stored
        except Exception as exc:
            rows.append((name, "failed", None, _message(exc)))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA), results


def run_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the twelve named reports: ok with its row count, or failed
    with the error."""
    summary, _ = run_reports(spark, data_dir)
    return summary
