"""Query the tables of a data folder with Spark SQL text.

The raw tables are registered as temporary views under their own names, and
the prepared, scored table as ``transactions``, so analysts can write ad-hoc
SQL against the same cleaned data the reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.enrich import prepare
from cardwatch.sources.tables import read_cardholders, read_fraud_alerts, read_payments


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register ``payments``, ``cardholders``, ``fraud_alerts`` and the
    prepared ``transactions`` as temporary views; returns their names."""
    payments = read_payments(spark, data_dir)
    views = {
        "payments": payments,
        "cardholders": read_cardholders(spark, data_dir),
        "fraud_alerts": read_fraud_alerts(spark, data_dir),
        "transactions": prepare(payments),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """Run SQL text over the registered views of ``data_dir``."""
    register_views(spark, data_dir)
    return spark.sql(text)
