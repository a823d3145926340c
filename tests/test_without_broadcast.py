"""On a large cluster the per-customer tables are too big to broadcast, so
joins run as sort-merge joins, with AQE splitting a hot customer's partition.
The same answers must come out when broadcasting is switched off and skew
splitting is forced on small partitions."""

from __future__ import annotations

import pytest

from cardwatch.plans import inputs, preparation, reports
from tests.conftest import assert_matches_sql

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def no_broadcast(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job,sql",
    [
        (preparation.customer_baseline, preparation.CUSTOMER_BASELINE_SQL),
        (reports.customer_risk_profile, reports.CUSTOMER_RISK_PROFILE_SQL),
        (reports.rapid_transaction_detection, reports.RAPID_TRANSACTION_DETECTION_SQL),
    ],
    ids=["customer_baseline", "customer_risk_profile", "rapid_transaction_detection"],
)
def test_same_answer_without_broadcast(no_broadcast, sf001, job, sql):
    df = job(no_broadcast, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert_matches_sql(df, sf001, sql)


def test_preparing_payments_brings_rows_together_by_customer_once(no_broadcast, sf0001):
    lines = inputs.transactions(no_broadcast, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    by_customer = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(customer_id" in line]
    assert [i for i in by_customer if "REPARTITION_BY_COL" in lines[i]]
    # Whatever else is dealt out by customer has been summed up before.
    assert all("HashAggregate" in lines[i + 1] for i in by_customer if "REPARTITION_BY_COL" not in lines[i])
