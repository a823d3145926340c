"""Merchant, alert-review and history jobs compared with their SQL, and with
heavy card holders forced through the paths that split them."""

from __future__ import annotations

import pytest
from cardwatch.plans import merchants as Me
from cardwatch.plans import monitoring as Mo
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    (Me.merchant_risk_profile, Me.MERCHANT_RISK_PROFILE_SQL),
    (Me.first_merchant_visits, Me.FIRST_MERCHANT_VISITS_SQL),
    (Me.common_point_of_purchase, Me.COMMON_POINT_OF_PURCHASE_SQL),
    (Mo.alert_coverage_by_week, Mo.ALERT_COVERAGE_BY_WEEK_SQL),
    (Mo.alert_time_to_close, Mo.ALERT_TIME_TO_CLOSE_SQL),
    (Mo.reviewer_weekly_workload, Mo.REVIEWER_WEEKLY_WORKLOAD_SQL),
    (Mo.risk_rule_effectiveness, Mo.RISK_RULE_EFFECTIVENESS_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def assert_same_history(df, folder):
    """Sums and deviations may differ by rounding, counts may not."""
    columns, rows = duck_rows(folder, Mo.POINT_IN_TIME_FEATURES_SQL)
    assert df.columns == columns
    expected = {row[0]: row for row in rows}
    actual = {row[0]: tuple(row) for row in df.collect()}
    assert actual.keys() == expected.keys()
    for key, row in expected.items():
        assert actual[key] == pytest.approx(row, abs=1e-4)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_point_in_time_features(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_history(Mo.point_in_time_features(spark, folder), folder)
