import pytest

from tablegate.plans import quality, regression, release, sources
from tests.conftest import assert_matches_sql

CASES = [
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.conditional_nulls, quality.CONDITIONAL_NULLS_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (quality.numeric_profile, quality.NUMERIC_PROFILE_SQL),
    (quality.temporal_profile, quality.TEMPORAL_PROFILE_SQL),
    (quality.value_distribution, quality.VALUE_DISTRIBUTION_SQL),
    (quality.null_patterns, quality.NULL_PATTERNS_SQL),
    (quality.key_candidates, quality.KEY_CANDIDATES_SQL),
    (quality.profile_table, quality.PROFILE_TABLE_SQL),
    (quality.metric_null_count, quality.METRIC_NULL_COUNT_SQL),
    (quality.metric_duplicate_count, quality.METRIC_DUPLICATE_COUNT_SQL),
    (quality.metric_freshness, quality.METRIC_FRESHNESS_SQL),
    (quality.evaluate_alerts, quality.EVALUATE_ALERTS_SQL),
    (quality.alert_outbox, quality.ALERT_OUTBOX_SQL),
    (quality.recent_alert_history, quality.RECENT_ALERT_HISTORY_SQL),
    (quality.daily_quality_digest, quality.DAILY_QUALITY_DIGEST_SQL),
    (quality.metric_breach_history, quality.METRIC_BREACH_HISTORY_SQL),
    (quality.estate_release_gate, quality.ESTATE_RELEASE_GATE_SQL),
    (quality.feed_freshness, quality.FEED_FRESHNESS_SQL),
    (quality.load_volume_check, quality.LOAD_VOLUME_CHECK_SQL),
    (quality.alert_history_retention, quality.ALERT_HISTORY_RETENTION_SQL),
    (quality.alert_run_audit, quality.ALERT_RUN_AUDIT_SQL),
    (quality.nightly_run_report, quality.NIGHTLY_RUN_REPORT_SQL),
    (release.composite_key_check, release.COMPOSITE_KEY_CHECK_SQL),
    (release.relationship_check, release.RELATIONSHIP_CHECK_SQL),
    (regression.booking_value_diff, regression.BOOKING_VALUE_DIFF_SQL),
    (sources.publish_documented_tables, sources.PUBLISH_DOCUMENTED_TABLES_SQL),
    (release.baseline_count_check, release.BASELINE_COUNT_CHECK_SQL),
    (release.required_columns_check, release.REQUIRED_COLUMNS_CHECK_SQL),
    (release.primary_key_check, release.PRIMARY_KEY_CHECK_SQL),
    (release.freshness_check, release.FRESHNESS_CHECK_SQL),
    (release.non_negative_check, release.NON_NEGATIVE_CHECK_SQL),
    (regression.row_count_check, regression.ROW_COUNT_CHECK_SQL),
    (regression.aggregate_parity, regression.AGGREGATE_PARITY_SQL),
    (regression.null_rate_drift, regression.NULL_RATE_DRIFT_SQL),
    (regression.distribution_drift, regression.DISTRIBUTION_DRIFT_SQL),
    (regression.unexpected_values, regression.UNEXPECTED_VALUES_SQL),
    (regression.key_reconciliation, regression.KEY_RECONCILIATION_SQL),
    (regression.estate_schema_drift, regression.ESTATE_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)
