"""Registered release-validation jobs over an airline feed folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.checks import numeric_columns
from tablegate.operators import keys, release
from tablegate.plans.quality import FLIGHT_NUMERIC, MONITOR_AS_OF, delayed_needs_reason
from tablegate.sources.sinks import append_and_read_back
from tablegate.sources.tables import read_table


def flight_required_rules():
    """Flight id, status and scheduled departure always; a reason when delayed."""
    return [
        ("flight_id", "always", None),
        ("status", "always", None),
        ("scheduled_departure", "always", None),
        delayed_needs_reason(),
    ]


def baseline_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flights row count without a baseline, and against the test copy's count as baseline."""
    flights = read_table(spark, folder, "flights")
    baseline = read_table(spark, folder, "flights_uat").agg(F.count(F.lit(1)).alias("baseline"))
    none = release.baseline_count_check(flights, None).select(F.lit("no_baseline").alias("case"), "*")
    given = release.baseline_count_check(flights, baseline, tol=0.01).select(F.lit("with_baseline").alias("case"), "*")
    return none.unionByName(given)


BASELINE_COUNT_CHECK_SQL = """
WITH f AS (SELECT count(*)::BIGINT AS n FROM flights), u AS (SELECT count(*)::BIGINT AS n FROM flights_uat)
SELECT 'no_baseline' AS "case", f.n AS row_count, NULL::BIGINT AS baseline, 'PASS' AS status FROM f
UNION ALL
SELECT 'with_baseline', f.n, u.n,
       CASE WHEN u.n = 0 THEN CASE WHEN f.n = 0 THEN 'PASS' ELSE 'FAIL' END
            WHEN abs(u.n - f.n)::DOUBLE / u.n < 0.01 THEN 'PASS' ELSE 'FAIL' END
FROM f, u
"""


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the required flight columns, FAIL on any."""
    return release.required_columns_check(read_table(spark, folder, "flights"), flight_required_rules())


REQUIRED_COLUMNS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{label}' AS condition, count(CASE WHEN {cond} {c} IS NULL THEN 1 END)::BIGINT AS null_count, "
    f"CASE WHEN count(CASE WHEN {cond} {c} IS NULL THEN 1 END) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM flights"
    for c, label, cond in [
        ("flight_id", "always", ""),
        ("status", "always", ""),
        ("scheduled_departure", "always", ""),
        ("delay_reason", "status = DELAYED", "status = 'DELAYED' AND"),
    ]
)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates and NULLs of the flights key (its first column)."""
    return release.primary_key_check(read_table(spark, folder, "flights"))


PRIMARY_KEY_CHECK_SQL = """
SELECT 'flight_id' AS key_column, (count(flight_id) - count(DISTINCT flight_id))::BIGINT AS surplus_rows,
       count(CASE WHEN flight_id IS NULL THEN 1 END)::BIGINT AS null_keys,
       CASE WHEN count(flight_id) - count(DISTINCT flight_id) > 0 OR count(CASE WHEN flight_id IS NULL THEN 1 END) > 0
            THEN 'FAIL' ELSE 'PASS' END AS status
FROM flights
"""


def freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations freshness checked exactly at the 24-hour limit and one second past it."""
    res = read_table(spark, folder, "reservations")
    newest = res.agg(F.max("load_date").cast("timestamp_ntz").alias("newest_load"))
    rows = []
    for case, seconds in (("a", 86400), ("b", 86401)):
        as_of = F.col("newest_load") + F.make_dt_interval(secs=F.lit(seconds))
        age, status = release.freshness_status(F.col("newest_load"), as_of, 86400)
        rows.append(newest.select(F.lit(case).alias("case"), "newest_load", age.alias("age_seconds"), status.alias("status")))
    return rows[0].unionByName(rows[1])


FRESHNESS_CHECK_SQL = """
WITH n AS (SELECT max(load_date)::TIMESTAMP AS newest_load FROM reservations)
SELECT 'a' AS "case", newest_load, 86400::BIGINT AS age_seconds,
       CASE WHEN newest_load IS NULL THEN 'FAIL' ELSE 'PASS' END AS status FROM n
UNION ALL
SELECT 'b', newest_load, 86401::BIGINT, 'FAIL' FROM n
"""


def non_negative_check(spark: SparkSession, folder: str) -> DataFrame:
    """Negative values per numeric column of members."""
    return release.non_negative_check(read_table(spark, folder, "members"))


NON_NEGATIVE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(CASE WHEN {c} < 0 THEN 1 END)::BIGINT AS negative_count, "
    f"CASE WHEN count(CASE WHEN {c} < 0 THEN 1 END) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM members"
    for c in ["customer_id", "points_balance", "lifetime_miles"]
)


def release_check(spark: SparkSession, folder: str) -> DataFrame:
    """The flights release checklist at 2026-06-12, appended to a check results table."""
    flights = read_table(spark, folder, "flights")
    results = release.release_check(
        flights, "flights", MONITOR_AS_OF, required=flight_required_rules(), numeric=FLIGHT_NUMERIC
    )
    return append_and_read_back(spark, results, "check_results")


RELEASE_REQUIRED = {
    "flights": flight_required_rules,
    "reservations": lambda: [("booking_id", "always", None), ("flight_id", "always", None)],
    "members": lambda: [("customer_id", "always", None), ("tier", "always", None)],
}


def release_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """GO / NO_GO for flights, reservations and members from their release checks."""
    results = []
    for name, rules in RELEASE_REQUIRED.items():
        df = read_table(spark, folder, name)
        results.append(release.release_check(df, name, MONITOR_AS_OF, required=rules(), numeric=numeric_columns(df)))
    return release.release_verdict(reduce(DataFrame.unionByName, results))


# Tables that only several columns together identify.
COMPOSITE_KEYS = {
    "flights": ["flight_id", "scheduled_departure"],
    "reservations": ["flight_id", "customer_id", "cabin_class"],
    "alert_runs": ["alert_name", "scheduled_time"],
    "metric_log": ["batch_id", "binding_id"],
    "column_inventory": ["environment", "table_schema", "table_name", "ordinal"],
}


def composite_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key check of the tables with composite keys, telling re-sent copies from real conflicts."""
    checks = [keys.composite_key_check(read_table(spark, folder, name), key, name) for name, key in COMPOSITE_KEYS.items()]
    return reduce(DataFrame.unionByName, checks)


COMPOSITE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_keys,
       coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (whole AND n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (whole AND kinds > 1)::BIGINT AS conflicting_keys,
       CASE WHEN count(*) FILTER (NOT whole OR n > 1) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT {' AND '.join(f'{c} IS NOT NULL' for c in key)} AS whole, count(*) AS n, count(DISTINCT t) AS kinds
      FROM {table} t GROUP BY {', '.join(key)})"""
    for table, key in COMPOSITE_KEYS.items()
)


def relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, flights and alert rules that refer to a flight, member, route or metric that does not exist."""
    flights, reservations = read_table(spark, folder, "flights"), read_table(spark, folder, "reservations")
    relationships = [
        (reservations, "reservations", {"flight_id": "flight_id"}, flights, "flights"),
        (reservations.where("is_member"), "reservations", {"customer_id": "customer_id"}, read_table(spark, folder, "members"), "members"),
        (flights, "flights", {"departure_airport": "origin", "arrival_airport": "destination"}, read_table(spark, folder, "routes"), "routes"),
        (read_table(spark, folder, "alert_rules"), "alert_rules", {"binding_id": "binding_id"},
         read_table(spark, folder, "metric_bindings"), "metric_bindings"),
    ]
    return reduce(
        DataFrame.unionByName,
        [keys.relationship_check(child, parent, columns, a, b) for child, a, columns, parent, b in relationships],
    )


RELATIONSHIP_CHECK_SQL = """
WITH refs AS (
  SELECT 'reservations' AS child_table, 'flights' AS parent_table, flight_id AS ref,
         flight_id IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL) AS known
  FROM reservations WHERE flight_id IS NOT NULL
  UNION ALL
  SELECT 'reservations', 'members', customer_id::VARCHAR,
         customer_id IN (SELECT customer_id FROM members WHERE customer_id IS NOT NULL)
  FROM reservations WHERE is_member AND customer_id IS NOT NULL
  UNION ALL
  SELECT 'flights', 'routes', departure_airport || '>' || arrival_airport,
         EXISTS (SELECT 1 FROM routes WHERE origin = departure_airport AND destination = arrival_airport)
  FROM flights WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
  UNION ALL
  SELECT 'alert_rules', 'metric_bindings', binding_id::VARCHAR,
         binding_id IN (SELECT binding_id FROM metric_bindings WHERE binding_id IS NOT NULL)
  FROM alert_rules WHERE binding_id IS NOT NULL)
SELECT child_table, parent_table, count(*)::BIGINT AS child_rows, count(*) FILTER (NOT known)::BIGINT AS orphan_rows,
       count(DISTINCT ref) FILTER (NOT known)::BIGINT AS orphan_keys,
       CASE WHEN count(*) FILTER (NOT known) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM refs GROUP BY 1, 2
"""
