"""Registered environment-regression jobs: production flights against the test copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import regression
from tablegate.sources.sinks import append_and_read_back
from tablegate.sources.tables import read_table


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "flights"), read_table(spark, folder, "flights_uat")


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Columns dropped, added or retyped in the test copy of flights."""
    base, cand = _sides(spark, folder)
    return regression.schema_diff(spark, base, cand)


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of flights and its test copy under a 1% relative tolerance."""
    return regression.row_count_check(*_sides(spark, folder), tol=0.01)


ROW_COUNT_CHECK_SQL = """
WITH b AS (SELECT count(*)::BIGINT AS n FROM flights), c AS (SELECT count(*)::BIGINT AS n FROM flights_uat)
SELECT b.n AS base_rows, c.n AS cand_rows, (b.n - c.n)::BIGINT AS gap,
       CASE WHEN b.n <> 0 THEN 100.0::DOUBLE * abs(b.n - c.n) / b.n END AS gap_pct,
       CASE WHEN b.n = 0 THEN CASE WHEN c.n = 0 THEN 'PASS' ELSE 'FAIL' END
            WHEN abs(b.n - c.n)::DOUBLE / b.n < 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM b, c
"""


def aggregate_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean delay, cancellation rate and mean passengers on both sides."""
    return regression.aggregate_parity(*_sides(spark, folder))


def _parity_sql() -> str:
    measures = [
        ("total_delay_minutes", "sum(delay_minutes)::DOUBLE", 0.05, False),
        ("avg_delay_minutes", "avg(delay_minutes)::DOUBLE", 0.05, False),
        ("cancellation_rate_pct", "100.0::DOUBLE * count(CASE WHEN status = 'CANCELLED' THEN 1 END) / count(*)", 2.0, True),
        ("avg_passengers", "avg(passengers_boarded)::DOUBLE", 0.05, False),
    ]
    parts = []
    for name, expr, tol, absolute in measures:
        rule = (
            f"abs(c.v - b.v) < {tol}" if absolute
            else f"CASE WHEN b.v = 0 THEN c.v = 0 ELSE abs(c.v - b.v) / abs(b.v) < {tol} END"
        )
        parts.append(
            f"SELECT '{name}' AS measure, b.v AS base_value, c.v AS cand_value, c.v - b.v AS difference, "
            f"{tol}::DOUBLE AS tolerance, "
            f"CASE WHEN b.v IS NULL OR c.v IS NULL THEN 'FAIL' WHEN {rule} THEN 'PASS' ELSE 'FAIL' END AS status "
            f"FROM (SELECT {expr} AS v FROM flights) b, (SELECT {expr} AS v FROM flights_uat) c"
        )
    return "\nUNION ALL\n".join(parts)


AGGREGATE_PARITY_SQL = _parity_sql()


def null_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """NULL rate of each shared column within two percentage points."""
    return regression.null_rate_drift(*_sides(spark, folder), tol=2.0)


UAT_COLUMNS = [
    "flight_id", "departure_airport", "arrival_airport", "scheduled_departure", "actual_departure",
    "scheduled_arrival", "actual_arrival", "status", "delay_minutes", "passengers_boarded", "capacity", "load_date",
]

NULL_RATE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, b.p AS base_null_pct, c.p AS cand_null_pct, c.p - b.p AS diff_pp, "
    f"CASE WHEN b.p IS NULL AND c.p IS NULL THEN 'PASS' WHEN abs(c.p - b.p) < 2 THEN 'PASS' ELSE 'FAIL' END AS status "
    f"FROM (SELECT CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(CASE WHEN {c} IS NULL THEN 1 END) / count(*) END AS p FROM flights) b, "
    f"(SELECT CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(CASE WHEN {c} IS NULL THEN 1 END) / count(*) END AS p FROM flights_uat) c"
    for c in UAT_COLUMNS
)


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each status on both sides within three percentage points."""
    return regression.distribution_drift(*_sides(spark, folder), "status", tol=3.0)


DISTRIBUTION_DRIFT_SQL = """
WITH b AS (SELECT status AS value, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS p FROM flights GROUP BY status),
     c AS (SELECT status AS value, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS p FROM flights_uat GROUP BY status)
SELECT coalesce(b.value, c.value) AS value, coalesce(b.p, 0.0) AS base_pct, coalesce(c.p, 0.0) AS cand_pct,
       coalesce(c.p, 0.0) - coalesce(b.p, 0.0) AS diff_pp,
       CASE WHEN abs(coalesce(c.p, 0.0) - coalesce(b.p, 0.0)) < 3 THEN 'PASS' ELSE 'FAIL' END AS status
FROM b FULL OUTER JOIN c ON b.value IS NOT DISTINCT FROM c.value
"""


def unexpected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Departure airports in the test copy that production never has."""
    return regression.unexpected_values(*_sides(spark, folder), "departure_airport")


UNEXPECTED_VALUES_SQL = """
SELECT departure_airport AS value, count(*)::BIGINT AS cand_rows FROM flights_uat c
WHERE NOT EXISTS (SELECT 1 FROM flights b WHERE b.departure_airport IS NOT DISTINCT FROM c.departure_airport)
GROUP BY departure_airport
"""


def key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Flight ids missing from the test copy, extra in it, or with a different row count."""
    return regression.key_reconciliation(*_sides(spark, folder), "flight_id")


KEY_RECONCILIATION_SQL = """
WITH b AS (SELECT flight_id, count(*) AS n FROM flights GROUP BY flight_id),
     c AS (SELECT flight_id, count(*) AS n FROM flights_uat GROUP BY flight_id)
SELECT coalesce(b.flight_id, c.flight_id) AS flight_id, coalesce(b.n, 0)::BIGINT AS base_rows,
       coalesce(c.n, 0)::BIGINT AS cand_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'MISSING_IN_CAND' WHEN coalesce(b.n, 0) = 0 THEN 'EXTRA_IN_CAND'
            ELSE 'COUNT_DIFFERS' END AS state
FROM b FULL OUTER JOIN c ON b.flight_id IS NOT DISTINCT FROM c.flight_id
WHERE coalesce(b.n, 0) <> coalesce(c.n, 0)
"""


def compare_environments(spark: SparkSession, folder: str) -> DataFrame:
    """Side-by-side production and test checks of rows, columns, aggregates and status shares."""
    base, cand = _sides(spark, folder)
    return regression.compare_environments(base, cand, "flights", category="status")


def regression_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-release regression assertions of the test copy, appended to a check results table."""
    base, cand = _sides(spark, folder)
    results = regression.regression_suite(spark, base, cand, "flights", category="status")
    return append_and_read_back(spark, results, "check_results")


def estate_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Schema differences between every production table and its test copy in the column catalog."""
    return regression.estate_schema_drift(read_table(spark, folder, "column_inventory"))


ESTATE_SCHEMA_DRIFT_SQL = """
WITH inv AS (SELECT DISTINCT * FROM column_inventory),
both_envs AS (SELECT table_schema, table_name FROM inv WHERE environment = 'PROD'
              INTERSECT SELECT table_schema, table_name FROM inv WHERE environment = 'UAT'),
b AS (SELECT table_schema, table_name, lower(column_name) AS column_name, min(data_type) AS t FROM inv
      WHERE environment = 'PROD' AND (table_schema, table_name) IN (SELECT * FROM both_envs) GROUP BY 1, 2, 3),
c AS (SELECT table_schema, table_name, lower(column_name) AS column_name, min(data_type) AS t FROM inv
      WHERE environment = 'UAT' AND (table_schema, table_name) IN (SELECT * FROM both_envs) GROUP BY 1, 2, 3),
j AS (SELECT coalesce(b.table_schema, c.table_schema) AS table_schema, coalesce(b.table_name, c.table_name) AS table_name,
             coalesce(b.column_name, c.column_name) AS column_name, b.t AS base_type, c.t AS cand_type
      FROM b FULL OUTER JOIN c ON b.table_schema = c.table_schema AND b.table_name = c.table_name
                               AND b.column_name = c.column_name)
SELECT *, CASE WHEN cand_type IS NULL THEN 'MISSING_IN_CAND' WHEN base_type IS NULL THEN 'EXTRA_IN_CAND'
               ELSE 'TYPE_CHANGED' END AS change
FROM j
WHERE cand_type IS NULL OR base_type IS NULL
   OR upper(regexp_replace(base_type, '\\s+', '', 'g')) <> upper(regexp_replace(cand_type, '\\s+', '', 'g'))
"""


def _booking_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "reservations"), read_table(spark, folder, "reservations_uat")


def regression_suite_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-release regression assertions of the bookings' test copy, appended to a check results table."""
    base, cand = _booking_sides(spark, folder)
    results = regression.regression_suite(spark, base, cand, "reservations", category="cabin_class")
    return append_and_read_back(spark, results, "check_results")


def booking_value_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings missing from the test copy, extra in it or changed, with the columns that differ."""
    return regression.value_diff(*_booking_sides(spark, folder), key=["booking_id", "flight_id"], ignore=["load_date"])


BOOKING_VALUE_DIFF_SQL = """
WITH b AS (SELECT DISTINCT booking_id, flight_id, ancillary_revenue, booking_date, cabin_class, check_in_status, customer_id,
                           is_member, ticket_price FROM reservations),
c AS (SELECT DISTINCT booking_id, flight_id, ancillary_revenue, booking_date, cabin_class, check_in_status, customer_id,
                      is_member, ticket_price FROM reservations_uat),
n AS (SELECT booking_id, flight_id, sum(in_b) AS nb, sum(in_c) AS nc
      FROM (SELECT booking_id, flight_id, 1 AS in_b, 0 AS in_c FROM b UNION ALL SELECT booking_id, flight_id, 0, 1 FROM c)
      GROUP BY 1, 2),
one AS (SELECT n.*, list_filter([
          CASE WHEN b.ancillary_revenue IS DISTINCT FROM c.ancillary_revenue THEN 'ancillary_revenue' END,
          CASE WHEN b.booking_date IS DISTINCT FROM c.booking_date THEN 'booking_date' END,
          CASE WHEN b.cabin_class IS DISTINCT FROM c.cabin_class THEN 'cabin_class' END,
          CASE WHEN b.check_in_status IS DISTINCT FROM c.check_in_status THEN 'check_in_status' END,
          CASE WHEN b.customer_id IS DISTINCT FROM c.customer_id THEN 'customer_id' END,
          CASE WHEN b.is_member IS DISTINCT FROM c.is_member THEN 'is_member' END,
          CASE WHEN b.ticket_price IS DISTINCT FROM c.ticket_price THEN 'ticket_price' END], lambda x: x IS NOT NULL) AS changed
        FROM n JOIN b USING (booking_id, flight_id) JOIN c USING (booking_id, flight_id) WHERE nb = 1 AND nc = 1)
SELECT booking_id, flight_id, CASE WHEN nc = 0 THEN 'MISSING_IN_CAND' WHEN nb = 0 THEN 'EXTRA_IN_CAND' ELSE 'AMBIGUOUS' END AS state,
       NULL::VARCHAR[] AS changed_columns FROM n WHERE nb <> 1 OR nc <> 1
UNION ALL
SELECT booking_id, flight_id, 'CHANGED', changed FROM one WHERE len(changed) > 0
"""
