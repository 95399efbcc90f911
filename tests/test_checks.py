"""Edge cases and brute-force comparisons for the check, metric and regression operators."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablegate.functions import checks as checks_module
from tablegate.operators import profile, regression, release
from tablegate.plans import quality
from tablegate.plans import regression as regression_plans
from tablegate.plans import release as release_plans


def test_checks_measured_while_writing(spark, tmp_path):
    loaded = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([(1, -2.5, loaded), (1, 3.0, loaded), (None, None, None)], "k int, v double, load_date timestamp_ntz")
    checks = release.release_checks(df, "2026-06-01 10:00:00", required=[("v", "always", None), ("gone", "always", None)])
    plain = [c for c in checks if not c.distinct]
    assert len(plain) == len(checks) - 1
    watched, results = checks_module.watch_checks(df.repartition(3), "t", plain)
    watched.write.parquet(str(tmp_path / "t"))
    assert sorted(results().collect()) == sorted(checks_module.run_checks(df, "t", plain).collect())


def test_row_count_rule_examples(spark):
    def status(b, c):
        base = spark.range(b).toDF("x")
        cand = spark.range(c).toDF("x")
        return regression.row_count_check(base, cand, 0.01).first().status

    assert status(1000, 990) == "FAIL"
    assert status(1000, 991) == "PASS"
    assert status(0, 0) == "PASS"


def test_empty_table_profiles_without_error(spark):
    empty = spark.createDataFrame([], "k string, v int")
    rows = profile.null_profile(empty).collect()
    assert [r.null_pct for r in rows] == [None, None]
    assert release.release_check(empty, "t", "2026-01-01 00:00:00", numeric=["v"]).count() == 4


def test_only_warn_is_go(spark):
    results = spark.createDataFrame(
        [("t", "null_count", "c", 1.0, 0.0, 0.0, "WARN", None)],
        "table_name string, check_name string, column_name string, observed double, expected double, "
        "tolerance double, status string, detail string",
    )
    assert release.release_verdict(results).first().verdict == "GO"


def test_schema_diff_counts_three_differences(spark):
    base = spark.createDataFrame([], "a string, b int, c string, d string")
    cand = spark.createDataFrame([], "A string, b bigint, d string, e string")
    changes = {(r.column_name, r.change) for r in regression.schema_diff(spark, base, cand).collect()}
    assert changes == {("b", "TYPE_CHANGED"), ("c", "MISSING_IN_CAND"), ("e", "EXTRA_IN_CAND")}
    assert regression.schema_diff(spark, base, base).count() == 0


def test_regression_suite_self_comparison_passes(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    statuses = {r.status for r in regression.regression_suite(spark, flights, flights, "flights").collect()}
    assert statuses == {"PASS"}
    statuses = {r.status for r in regression.compare_environments(flights, flights, "flights").collect()}
    assert statuses == {"PASS"}


def test_regression_suite_against_test_copy(spark, sf001):
    rows = regression_plans.regression_suite(spark, sf001).collect()
    checks = {(r.check_name, r.column_name): r for r in rows}
    assert checks[("schema:MISSING_IN_CAND", "aircraft_type")].status == "FAIL"
    assert checks[("schema:MISSING_IN_CAND", "delay_reason")].status == "FAIL"
    assert checks[("row_count", None)].status == "FAIL"
    assert all(r.status == "FAIL" for r in rows if r.check_name == "unexpected_value")


def test_compare_environments_rows(spark, sf001):
    rows = regression_plans.compare_environments(spark, sf001).collect()
    names = {r.check_name for r in rows}
    assert {"row_count", "column_count", "aggregate:total_delay_minutes", "aggregate:avg_delay_minutes",
            "aggregate:cancellation_rate_pct", "aggregate:avg_passengers", "status_share"} <= names
    col = [r for r in rows if r.check_name == "column_count"][0]
    assert (col.expected, col.observed, col.status) == (14.0, 12.0, "FAIL")


def test_release_check_fails_flights(spark, sf001):
    rows = release_plans.release_check(spark, sf001).collect()
    failed = {(r.check_name, r.column_name) for r in rows if r.status == "FAIL"}
    assert ("primary_key", "flight_id") in failed
    assert ("required", "delay_reason") in failed
    assert len([r for r in rows if r.check_name == "non_negative"]) == 3


def test_release_verdict_tables(spark, sf001):
    rows = {r.table_name: r for r in release_plans.release_verdict(spark, sf001).collect()}
    assert set(rows) == {"flights", "reservations", "members"}
    assert rows["flights"].verdict == "NO_GO"


def test_approx_key_candidates_within_error(spark, sf001):
    approx = {r.column_name: r for r in quality.approx_key_candidates(spark, sf001).collect()}
    exact = {r.column_name: r for r in quality.key_candidates(spark, sf001).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        assert abs(a.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count


def _brute_metrics(folder):
    tables = {
        "ops.flights": "flights", "sales.reservations": "reservations",
        "loyalty.members": "members", "uat.flights": "flights_uat",
    }
    frames = {k: pd.read_parquet(os.path.join(folder, v + ".parquet")) for k, v in tables.items()}
    bindings = pd.read_parquet(os.path.join(folder, "metric_bindings.parquet"))
    as_of = pd.Timestamp("2026-06-12 00:00:00")
    out = {}
    for b in bindings.itertuples():
        if b.table_name not in frames:
            continue
        df = frames[b.table_name]
        cols = {c.lower(): c for c in df.columns}
        col = cols.get(b.column_name.strip().lower())
        if col is None:
            out[b.binding_id] = None
            continue
        if b.where_sql:
            op = "<>" if "<>" in b.where_sql else "="
            lhs, rhs = [s.strip() for s in b.where_sql.split(op)]
            rhs = rhs.strip("'")
            mask = (df[lhs] != rhs) & df[lhs].notna() if op == "<>" else (df[lhs] == rhs)
            scoped = df[mask]
        else:
            scoped = df
        if b.metric_name == "NULL_COUNT":
            out[b.binding_id] = float(scoped[col].isna().sum())
        elif b.metric_name == "DUPLICATE_COUNT":
            s = scoped[col].dropna()
            out[b.binding_id] = float(len(s) - s.nunique())
        else:
            newest = df[col].max()
            out[b.binding_id] = None if pd.isna(newest) else float((as_of - newest) // pd.Timedelta(seconds=1))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evaluate_metrics_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.binding_id: r.value for r in quality.evaluate_metrics(spark, path).collect()}
    assert got == _brute_metrics(path)


def test_conditional_null_status_is_not_cancelled(spark):
    df = spark.createDataFrame([(None, None), ("CANCELLED", None), ("ON_TIME", 0)], "status string, delay_minutes int")
    rules = [("delay_minutes", "status <> CANCELLED", ~F.col("status").eqNullSafe("CANCELLED"))]
    row = profile.conditional_nulls(df, rules).first()
    assert (row.rows_in_scope, row.defect_nulls, row.allowed_nulls) == (2, 1, 1)


def test_keys_of_several_columns(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", None, "x"), ("b", None, "x")], "k string, n int, v string")
    assert [tuple(r) for r in profile.duplicate_keys(df, ["k", "n"]).collect()] == [("a", 1, 2, 2)]
    assert tuple(release.primary_key_check(df, ["k", "n"]).first()) == ("k, n", 1, 2, "FAIL")
    found = regression.key_reconciliation(df, df.where("v = 'x'"), ["k", "n"]).collect()
    assert [tuple(r) for r in found] == [("a", 1, 2, 1, "COUNT_DIFFERS")]


def test_only_differing_ranges_are_compared(spark):
    base = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), (F.col("id") % 7).alias("v"))
    kept = regression.differing_ranges(base, base.repartition(5), "k", values=["v"])
    assert [side.count() for side in kept] == [0, 0]
    # One key is missing, one repeated, one new, and the NULL key is there twice.
    cand = base.where("k IS NULL OR k <> 70").union(base.where("k = 9 OR k IS NULL")).union(spark.createDataFrame([(-5, 1)], "k long, v long"))
    kept = regression.differing_ranges(base, cand, "k")
    assert 4 <= kept[0].count() < 500
    found = sorted(map(str, regression.key_reconciliation(*kept, "k").collect()))
    assert len(found) == 4 and found == sorted(map(str, regression.key_reconciliation(base, cand, "k").collect()))
    changed = base.withColumn("v", F.when(F.col("k") == 11, F.lit(None)).otherwise(F.col("v")))
    kept = regression.differing_ranges(base, changed, "k", values=["v"])
    assert [r.k for r in regression.value_diff(*kept, ["k"]).collect()] == [11]


def test_delay_rate_without_cancelled_flights(spark):
    from tablegate.operators.analytics import status_by_hub

    rows = [("AAA", dt.datetime(2026, 5, 1), s) for s in ["DELAYED", "ON_TIME", "CANCELLED", "CANCELLED"]]
    flights = spark.createDataFrame(rows, "departure_airport string, scheduled_departure timestamp_ntz, status string")
    assert status_by_hub(flights, "2026-05-02").first().delay_rate_pct == 25
    assert status_by_hub(flights, "2026-05-02", exclude_cancelled=True).first().delay_rate_pct == 50
