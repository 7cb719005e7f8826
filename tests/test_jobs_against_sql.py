"""Each job against its DuckDB statement on the smallest scale folder."""

import pytest

from tenure.plans import churn, cohorts, evaluation, tables
from tenure.plans import sql as statements
from tenure.streaming import activity

from tests.compare import assert_same, duck

CASES = [
    (tables.load_sources, "load_sources"),
    (tables.merge_session_deliveries, "current_sessions"),
    (tables.entity_profile, "entity_profile"),
    (tables.users_per_entity, "users_per_entity"),
    (tables.last_activity, "last_activity"),
    (tables.average_ticket, "average_ticket"),
    (tables.feature_table, "feature_table"),
    (tables.active_revenue, "active_revenue"),
    (tables.total_active_revenue, "total_active_revenue"),
    (tables.bill_lineage, "bill_lineage"),
    (tables.reference_integrity, "reference_integrity"),
    (tables.lifetime_rank, "lifetime_rank"),
    (tables.null_profile, "null_profile"),
    (tables.survival_target, "survival_target"),
    (churn.monthly_churn, "monthly_churn"),
    (churn.activity_before_cancellation, "activity_before_cancellation"),
    (cohorts.cohort_size, "cohort_size"),
    (cohorts.risk_table, "risk_table"),
    (cohorts.kaplan_meier, "kaplan_meier"),
    (cohorts.cumulative_hazard, "cumulative_hazard"),
    (cohorts.cohort_survival_at, "cohort_survival_at"),
    (cohorts.curves_long, "curves_long"),
    (cohorts.median_survival_by_cohort, "median_survival_by_cohort"),
    (cohorts.survival_by_signup_year, "survival_by_signup_year"),
    (evaluation.censoring_weights, "censoring_weights"),
    (evaluation.pooled_kaplan_meier, "pooled_kaplan_meier"),
    (evaluation.followup_overlap, "followup_overlap"),
    (evaluation.horizon_grid, "horizon_grid"),
    (evaluation.km_baseline_brier, "km_baseline_brier"),
    (evaluation.km_baseline_mean_brier, "km_baseline_mean_brier"),
    (evaluation.iqr_summary, "iqr_summary"),
    (evaluation.iqr_outliers, "iqr_outliers"),
    (evaluation.outlier_summary, "outlier_summary"),
    (evaluation.cohort_member_report, "cohort_member_report"),
    (evaluation.feature_concordance, "feature_concordance"),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_trailing_weeks_match_statement(spark, small_dir, con):
    revenue = tables.trailing_revenue(spark, small_dir)
    sessions = tables.trailing_sessions(spark, small_dir)
    assert_same(revenue.join(sessions, "restaurant_id"), con, statements.load("trailing_activity"))


def test_stream_equals_batch_and_restarts(spark, small_dir, con, tmp_path):
    from tenure.operators import features as feat

    work = str(tmp_path / "stream")
    source = f"{small_dir}/table_sessions.parquet"
    first = activity.maintain(spark, source, feat.last_activity, work)
    assert_same(first, con, statements.load("last_activity"))
    # A restart from the same checkpoint finds nothing new and leaves the same result.
    again = activity.maintain(spark, source, feat.last_activity, work)
    assert_same(again, con, statements.load("last_activity"))


def test_logrank_chi_square_and_verdict(spark, small_dir):
    tests = {r["comparison"]: r for r in cohorts.logrank_test(spark, small_dir).collect()}
    verdicts = {r["comparison"]: r for r in cohorts.cohort_significance(spark, small_dir).collect()}
    assert set(tests) == {"club", "ifood", "club_multistore", "delivery_ifood"}
    for name, r in tests.items():
        if r["chi_square"] is not None:
            assert verdicts[name]["significant"] == (r["chi_square"] > 3.841459)
            assert 0.0 <= r["p_value"] <= 1.0
