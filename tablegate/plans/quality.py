"""Registered profiling, metric and alert jobs over an airline feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import alerts, metrics, profile
from tablegate.session import scratch_path
from tablegate.sources.sinks import append_and_read_back
from tablegate.sources.store import TableStore
from tablegate.sources.tables import AIRLINE_TABLES, read_table

FLIGHT_COLUMNS = [
    "flight_id", "departure_airport", "arrival_airport", "scheduled_departure", "actual_departure",
    "scheduled_arrival", "actual_arrival", "aircraft_type", "status", "delay_minutes", "delay_reason",
    "passengers_boarded", "capacity", "load_date",
]
FLIGHT_NUMERIC = ["delay_minutes", "passengers_boarded", "capacity"]
FLIGHT_TEMPORAL = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival", "load_date"]
MONITOR_AS_OF = "2026-06-12 00:00:00"


def delayed_needs_reason():
    """The conditional rule: a delayed flight must carry a reason."""
    return ("delay_reason", "status = DELAYED", F.col("status").eqNullSafe("DELAYED"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL count and NULL percentage for every column of flights."""
    return profile.null_profile(read_table(spark, folder, "flights"))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"count(CASE WHEN {c} IS NULL THEN 1 END)::BIGINT AS null_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(CASE WHEN {c} IS NULL THEN 1 END) / count(*) END AS null_pct "
    f"FROM flights"
    for c in FLIGHT_COLUMNS
)


def conditional_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Defect NULLs (no reason when delayed) against allowed NULLs (no minutes when cancelled)."""
    rules = [
        delayed_needs_reason(),
        ("delay_minutes", "status <> CANCELLED", ~F.col("status").eqNullSafe("CANCELLED")),
    ]
    return profile.conditional_nulls(read_table(spark, folder, "flights"), rules)


CONDITIONAL_NULLS_SQL = """
SELECT 'delay_reason' AS column_name, 'status = DELAYED' AS condition,
       count(CASE WHEN status = 'DELAYED' THEN 1 END)::BIGINT AS rows_in_scope,
       count(CASE WHEN status = 'DELAYED' AND delay_reason IS NULL THEN 1 END)::BIGINT AS defect_nulls,
       count(CASE WHEN status IS DISTINCT FROM 'DELAYED' AND delay_reason IS NULL THEN 1 END)::BIGINT AS allowed_nulls
FROM flights
UNION ALL
SELECT 'delay_minutes', 'status <> CANCELLED',
       count(CASE WHEN status IS DISTINCT FROM 'CANCELLED' THEN 1 END)::BIGINT,
       count(CASE WHEN status IS DISTINCT FROM 'CANCELLED' AND delay_minutes IS NULL THEN 1 END)::BIGINT,
       count(CASE WHEN status = 'CANCELLED' AND delay_minutes IS NULL THEN 1 END)::BIGINT
FROM flights
"""


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated booking id, its rows and its distinct whole rows."""
    return profile.duplicate_keys(read_table(spark, folder, "reservations"), "booking_id")


DUPLICATE_KEYS_SQL = """
SELECT booking_id, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM reservations GROUP BY ALL)
WHERE booking_id IS NOT NULL
GROUP BY booking_id HAVING sum(c) >= 2
"""


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives, zeros, minimum and maximum per numeric column of members."""
    return profile.numeric_profile(read_table(spark, folder, "members"))


NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, count(CASE WHEN {c} IS NULL THEN 1 END)::BIGINT AS null_count, "
    f"count(CASE WHEN {c} < 0 THEN 1 END)::BIGINT AS negative_count, count(CASE WHEN {c} = 0 THEN 1 END)::BIGINT AS zero_count, "
    f"min({c})::DOUBLE AS min_num, max({c})::DOUBLE AS max_num FROM members"
    for c in ["customer_id", "points_balance", "lifetime_miles"]
)


def temporal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest, latest and span in days of each temporal column of reservations."""
    return profile.temporal_profile(read_table(spark, folder, "reservations"))


TEMPORAL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(CASE WHEN {c} IS NULL THEN 1 END)::BIGINT AS null_count, "
    f"min({c})::TIMESTAMP AS min_ts, max({c})::TIMESTAMP AS max_ts, "
    f"(max({c})::DATE - min({c})::DATE)::INTEGER AS span_days FROM reservations"
    for c in ["booking_date", "load_date"]
)


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each delay reason of flights, NULL included."""
    return profile.value_distribution(read_table(spark, folder, "flights"), "delay_reason")


VALUE_DISTRIBUTION_SQL = """
SELECT delay_reason AS value, count(*)::BIGINT AS row_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM flights GROUP BY delay_reason
"""


def null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL rate of preferred seat per member tier beside the overall rate."""
    return profile.null_patterns(read_table(spark, folder, "members"), "preferred_seat", "tier")


NULL_PATTERNS_SQL = """
SELECT tier, count(*)::BIGINT AS rows, count(CASE WHEN preferred_seat IS NULL THEN 1 END)::BIGINT AS null_count,
       100.0::DOUBLE * count(CASE WHEN preferred_seat IS NULL THEN 1 END) / count(*) AS null_pct,
       100.0::DOUBLE * sum(count(CASE WHEN preferred_seat IS NULL THEN 1 END)) OVER () / sum(count(*)) OVER ()
         AS overall_null_pct
FROM members GROUP BY tier
"""

KEY_CANDIDATES = ["booking_id", "flight_id", "customer_id"]


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact uniqueness of booking_id, flight_id and customer_id in reservations."""
    return profile.key_candidates(read_table(spark, folder, "reservations"), KEY_CANDIDATES)


KEY_CANDIDATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, count(CASE WHEN {c} IS NULL THEN 1 END)::BIGINT AS null_count, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count, "
    f"CASE WHEN count({c}) > 0 THEN count(DISTINCT {c})::DOUBLE / count({c})::DOUBLE END AS uniqueness, "
    f"(count(CASE WHEN {c} IS NULL THEN 1 END) = 0 AND count(DISTINCT {c}) = count(*)) AS is_unique FROM reservations"
    for c in KEY_CANDIDATES
)


def approx_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of the reservation key candidates (HyperLogLog++)."""
    return profile.approx_key_candidates(read_table(spark, folder, "reservations"), KEY_CANDIDATES)


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Audit flights and append the check results to a results table; returns that table."""
    flights = read_table(spark, folder, "flights")
    results = profile.profile_table(flights, "flights", required=[delayed_needs_reason()])
    return append_and_read_back(spark, results, "check_results")


def _profile_sql() -> str:
    parts = [
        f"SELECT 'null_count' AS check_name, '{c}' AS column_name, count(CASE WHEN {c} IS NULL THEN 1 END)::DOUBLE AS observed, "
        f"0.0::DOUBLE AS expected, 0.0::DOUBLE AS tolerance, "
        f"CASE WHEN count(CASE WHEN {c} IS NULL THEN 1 END) > 0 THEN 'WARN' ELSE 'PASS' END AS status, 'NULL rows' AS detail FROM flights"
        for c in FLIGHT_COLUMNS
    ]
    parts += [
        f"SELECT 'negative_count', '{c}', count(CASE WHEN {c} < 0 THEN 1 END)::DOUBLE, 0.0, 0.0, "
        f"CASE WHEN count(CASE WHEN {c} < 0 THEN 1 END) > 0 THEN 'FAIL' ELSE 'PASS' END, 'values below 0' FROM flights"
        for c in FLIGHT_NUMERIC
    ]
    parts += [
        f"SELECT 'span_days', '{c}', (max({c})::DATE - min({c})::DATE)::DOUBLE, 0.0, 0.0, 'PASS', "
        f"'days from earliest to latest value' FROM flights"
        for c in FLIGHT_TEMPORAL
    ]
    parts.append(
        "SELECT 'duplicate_count', 'flight_id', (count(flight_id) - count(DISTINCT flight_id))::DOUBLE, 0.0, 0.0, "
        "CASE WHEN count(flight_id) - count(DISTINCT flight_id) > 0 THEN 'WARN' ELSE 'PASS' END, "
        "'non-NULL key rows minus distinct keys' FROM flights"
    )
    parts.append(
        "SELECT 'null_key', 'flight_id', count(CASE WHEN flight_id IS NULL THEN 1 END)::DOUBLE, 0.0, 0.0, "
        "CASE WHEN count(CASE WHEN flight_id IS NULL THEN 1 END) > 0 THEN 'FAIL' ELSE 'PASS' END, 'rows with NULL key' FROM flights"
    )
    parts.append(
        "SELECT 'required:delay_reason', 'delay_reason', "
        "count(CASE WHEN status = 'DELAYED' AND delay_reason IS NULL THEN 1 END)::DOUBLE, 0.0, 0.0, "
        "CASE WHEN count(CASE WHEN status = 'DELAYED' AND delay_reason IS NULL THEN 1 END) > 0 THEN 'FAIL' ELSE 'PASS' END, "
        "'NULLs where status = DELAYED' FROM flights"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT 'flights' AS table_name, * FROM (\n{body}\n)"


PROFILE_TABLE_SQL = _profile_sql()


def metric_null_count(spark: SparkSession, folder: str) -> DataFrame:
    """NULL delay reasons on delayed flights, beside the unfiltered NULL count."""
    flights = read_table(spark, folder, "flights")
    return flights.agg(
        metrics.null_count(F.col("delay_reason"), F.col("status") == "DELAYED").alias("null_count"),
        metrics.null_count(F.col("delay_reason")).alias("unfiltered_null_count"),
    )


METRIC_NULL_COUNT_SQL = """
SELECT count(CASE WHEN status = 'DELAYED' AND delay_reason IS NULL THEN 1 END)::BIGINT AS null_count,
       count(CASE WHEN delay_reason IS NULL THEN 1 END)::BIGINT AS unfiltered_null_count
FROM flights
"""


def metric_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows, repeated keys, rows involved and NULL keys of flights.flight_id."""
    return metrics.duplicate_stats(read_table(spark, folder, "flights"), "flight_id")


METRIC_DUPLICATE_COUNT_SQL = """
WITH k AS (SELECT flight_id, count(*) AS n FROM flights GROUP BY flight_id)
SELECT coalesce(sum(CASE WHEN flight_id IS NOT NULL THEN n - 1 END), 0)::BIGINT AS surplus_rows,
       count(CASE WHEN flight_id IS NOT NULL AND n >= 2 THEN 1 END)::BIGINT AS repeated_keys,
       coalesce(sum(CASE WHEN flight_id IS NOT NULL AND n >= 2 THEN n END), 0)::BIGINT AS rows_involved,
       coalesce(sum(CASE WHEN flight_id IS NULL THEN n END), 0)::BIGINT AS null_keys
FROM k
"""


def metric_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the newest flights load at 2026-06-12, stale beyond 25 hours."""
    return metrics.metric_freshness(read_table(spark, folder, "flights"), "load_date", MONITOR_AS_OF, 90000)


METRIC_FRESHNESS_SQL = """
SELECT max(load_date)::TIMESTAMP AS newest_load,
       datesub('second', max(load_date), TIMESTAMP '2026-06-12 00:00:00')::BIGINT AS age_seconds,
       coalesce(datesub('second', max(load_date), TIMESTAMP '2026-06-12 00:00:00') > 90000, true) AS stale
FROM flights
"""


def monitored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The airline tables by the qualified names that metric bindings use."""
    return {name: read_table(spark, folder, name) for name in AIRLINE_TABLES if name != "ops.routes"}


def evaluate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every binding as batch 1 at 2026-06-12 and append to a metric results table."""
    bindings = read_table(spark, folder, "metric_bindings")
    results = metrics.evaluate_metrics(monitored_tables(spark, folder), bindings, MONITOR_AS_OF, batch_id=1)
    path = scratch_path(spark, "metric_results")
    metrics.append_results(results, path)
    return metrics.read_results(spark, path)


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate enabled alert rules at 2026-05-15 and append one history row per rule."""
    evaluated = alerts.evaluate_alerts(
        read_table(spark, folder, "alert_rules"), read_table(spark, folder, "metric_log"), "2026-05-15 00:00:00"
    )
    history = scratch_path(spark, "alert_history")
    evaluated = evaluated.persist()
    alerts.alert_history_rows(evaluated, "2026-05-15 00:00:00").write.mode("append").parquet(history)
    return evaluated


EVALUATE_ALERTS_SQL = """
WITH log AS (SELECT DISTINCT * FROM metric_log
             WHERE measured_at <= TIMESTAMP '2026-05-15 00:00:00' AND value IS NOT NULL),
latest AS (SELECT binding_id, measured_at, value FROM (
             SELECT *, row_number() OVER (PARTITION BY binding_id ORDER BY measured_at DESC, value DESC) AS rn FROM log)
           WHERE rn = 1)
SELECT r.alert_name, r.binding_id, r.threshold, l.measured_at, l.value,
       coalesce(l.value > r.threshold, false) AS fired
FROM alert_rules r LEFT JOIN latest l ON r.binding_id = l.binding_id
WHERE r.enabled
"""


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """One notification per alert firing, appended to an outbox table; returns the outbox."""
    outbox = alerts.alert_outbox(read_table(spark, folder, "alert_runs"), read_table(spark, folder, "alert_rules"))
    return append_and_read_back(spark, outbox, "alert_outbox")


ALERT_OUTBOX_SQL = """
SELECT f.alert_name, f.scheduled_time, r.recipient, r.subject, r.body
FROM (SELECT DISTINCT alert_name, scheduled_time FROM alert_runs WHERE state = 'TRIGGERED') f
JOIN alert_rules r ON f.alert_name = r.alert_name
"""


def recent_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Alert runs in the hour up to the latest run, newest first."""
    return alerts.recent_alert_history(read_table(spark, folder, "alert_runs"), hours=1)


RECENT_ALERT_HISTORY_SQL = """
SELECT alert_name, scheduled_time, value, state FROM alert_runs
WHERE scheduled_time BETWEEN (SELECT max(scheduled_time) FROM alert_runs) - INTERVAL 1 HOUR
                         AND (SELECT max(scheduled_time) FROM alert_runs)
ORDER BY scheduled_time DESC, alert_name
"""


def daily_quality_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and table: measurements, failures, breaches and whether any breached."""
    return alerts.daily_quality_digest(read_table(spark, folder, "metric_log"), read_table(spark, folder, "alert_rules"))


DAILY_QUALITY_DIGEST_SQL = """
WITH log AS (SELECT DISTINCT * FROM metric_log),
thr AS (SELECT binding_id, min(threshold) AS threshold FROM alert_rules
        WHERE enabled AND threshold IS NOT NULL GROUP BY binding_id)
SELECT measured_at::DATE AS day, table_name, count(*)::BIGINT AS measurements,
       count(CASE WHEN value IS NULL THEN 1 END)::BIGINT AS failed_measurements,
       count(CASE WHEN value > threshold THEN 1 END)::BIGINT AS breaches,
       count(CASE WHEN value > threshold THEN 1 END) > 0 AS any_breach
FROM log LEFT JOIN thr USING (binding_id)
GROUP BY 1, 2
"""


def metric_breach_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per binding, the runs of consecutive results above its alert threshold."""
    return alerts.breach_runs(read_table(spark, folder, "metric_log"), read_table(spark, folder, "alert_rules"))


METRIC_BREACH_HISTORY_SQL = """
WITH thr AS (SELECT binding_id, min(threshold) AS threshold FROM alert_rules
             WHERE enabled AND threshold IS NOT NULL GROUP BY binding_id),
log AS (SELECT DISTINCT binding_id, measured_at, batch_id, value FROM metric_log WHERE value IS NOT NULL),
marked AS (SELECT l.*, l.value > t.threshold AS breach,
                  row_number() OVER (PARTITION BY l.binding_id ORDER BY measured_at, batch_id) -
                  row_number() OVER (PARTITION BY l.binding_id, l.value > t.threshold ORDER BY measured_at, batch_id) AS grp
           FROM log l JOIN thr t USING (binding_id))
SELECT binding_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*)::BIGINT AS results,
       max(value) AS peak_value
FROM marked WHERE breach GROUP BY binding_id, grp
"""


def estate_release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly GO / NO_GO per monitored table from the latest metric results at 2026-05-31."""
    return alerts.estate_release_gate(
        read_table(spark, folder, "metric_bindings"),
        read_table(spark, folder, "metric_log"),
        read_table(spark, folder, "alert_rules"),
        "2026-05-31 00:00:00",
    )


ESTATE_RELEASE_GATE_SQL = """
WITH log AS (SELECT DISTINCT * FROM metric_log WHERE measured_at <= TIMESTAMP '2026-05-31 00:00:00'),
latest AS (SELECT binding_id, value FROM (
             SELECT *, row_number() OVER (PARTITION BY binding_id ORDER BY measured_at DESC, batch_id DESC) AS rn FROM log)
           WHERE rn = 1),
thr AS (SELECT binding_id, min(threshold) AS threshold FROM alert_rules
        WHERE enabled AND threshold IS NOT NULL GROUP BY binding_id),
scored AS (SELECT b.table_name, l.binding_id IS NOT NULL AS has_result,
                  l.binding_id IS NOT NULL AND (l.value IS NULL OR coalesce(l.value > t.threshold, false)) AS failed
           FROM metric_bindings b LEFT JOIN latest l ON b.binding_id = l.binding_id
           LEFT JOIN thr t ON b.binding_id = t.binding_id)
SELECT table_name, count(*)::BIGINT AS bindings, count(CASE WHEN NOT has_result THEN 1 END)::BIGINT AS missing,
       count(CASE WHEN failed THEN 1 END)::BIGINT AS failed,
       CASE WHEN count(CASE WHEN NOT has_result THEN 1 END) + count(CASE WHEN failed THEN 1 END) > 0
            THEN 'NO_GO' ELSE 'GO' END AS verdict
FROM scored GROUP BY table_name
"""


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Batch freshness of every monitored airline table at 2026-06-12, stale beyond 25 hours.

    A silent feed sends nothing for a stream to react to, so this report runs
    on a schedule: per table the newest load, its age, whole hours of silence
    and whether it is stale.
    """
    from functools import reduce

    from tablegate.streaming.windows import freshness_now

    parts = [
        freshness_now(df, MONITOR_AS_OF, "load_date", 90000).select(F.lit(name).alias("table_name"), "*")
        for name, df in monitored_tables(spark, folder).items()
    ]
    return reduce(DataFrame.unionByName, parts)


FEED_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, max(load_date)::TIMESTAMP AS newest, "
    f"datesub('second', max(load_date), TIMESTAMP '2026-06-12 00:00:00')::BIGINT AS age_seconds, "
    f"floor(datesub('second', max(load_date), TIMESTAMP '2026-06-12 00:00:00') / 3600)::BIGINT AS silent_hours, "
    f"coalesce(datesub('second', max(load_date), TIMESTAMP '2026-06-12 00:00:00') > 90000, true) AS stale FROM {file}"
    for name, file in [("ops.flights", "flights"), ("sales.reservations", "reservations"),
                       ("loyalty.members", "members"), ("uat.flights", "flights_uat")]
)


def load_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of flights and bookings loaded on each day against the week before."""
    flights, reservations = (profile.load_volumes(read_table(spark, folder, name), name) for name in ("flights", "reservations"))
    return flights.unionByName(reservations)


LOAD_VOLUME_CHECK_SQL = """
WITH loads AS (SELECT 'flights' AS table_name, load_date::DATE AS d FROM flights
               UNION ALL SELECT 'reservations', load_date::DATE FROM reservations),
spans AS (SELECT table_name, min(d) AS a, max(d) AS b FROM loads GROUP BY table_name),
days AS (SELECT table_name, a, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS load_day FROM spans),
counted AS (SELECT table_name, a, load_day,
                   (SELECT count(*) FROM loads l WHERE l.table_name = days.table_name AND l.d = days.load_day) AS n FROM days),
based AS (SELECT c.table_name, c.load_day, c.n::BIGINT AS loaded_rows,
                 CASE WHEN c.load_day - c.a >= 7 THEN (SELECT sum(p.n) FROM counted p WHERE p.table_name = c.table_name
                   AND p.load_day BETWEEN c.load_day - 7 AND c.load_day - 1)::DOUBLE / 7 END AS baseline_rows FROM counted c)
SELECT *, CASE WHEN loaded_rows < baseline_rows / 2 THEN 'LOW' WHEN loaded_rows > 2 * baseline_rows THEN 'HIGH'
               ELSE 'PASS' END AS status FROM based
"""


def alert_history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Alert runs kept by day for 30 days up to the latest run; older days leave the stored history."""
    runs = read_table(spark, folder, "alert_runs")
    latest = runs.agg(F.max("scheduled_time")).first()[0]
    history = alerts.AlertHistory(TableStore.isolated(spark))
    history.append(runs)
    history.expire(days=30, as_of=latest)
    return history.read()


ALERT_HISTORY_RETENTION_SQL = """
SELECT scheduled_time::DATE AS run_day, alert_name, scheduled_time, value, state FROM alert_runs
WHERE scheduled_time::DATE >= (SELECT max(scheduled_time)::DATE - 30 FROM alert_runs)
"""


def alert_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which an enabled alert did not run or failed, because a silent alert looks like a healthy table."""
    return alerts.alert_run_audit(read_table(spark, folder, "alert_rules"), read_table(spark, folder, "alert_runs"))


ALERT_RUN_AUDIT_SQL = """
WITH hours AS (SELECT unnest(generate_series(date_trunc('hour', min(scheduled_time)), date_trunc('hour', max(scheduled_time)), INTERVAL 1 HOUR)) AS h FROM alert_runs),
ran AS (SELECT alert_name, date_trunc('hour', scheduled_time) AS h, max(scheduled_time) FILTER (state <> 'FAILED') AS last_run, 1 AS seen FROM alert_runs GROUP BY ALL),
due AS (SELECT alert_name, h, last_run, seen,
               count(last_run) OVER (PARTITION BY alert_name ORDER BY h) AS run
        FROM (SELECT alert_name, h FROM alert_rules, hours WHERE enabled) LEFT JOIN ran USING (alert_name, h)),
silent AS (SELECT alert_name, max(n) AS n FROM (SELECT alert_name, run, count(*) AS n FROM due WHERE last_run IS NULL GROUP BY ALL) GROUP BY ALL)
SELECT alert_name, count(*) AS hours_due, count(last_run) AS hours_checked, count(seen) - count(last_run) AS hours_failed,
       count(*) - count(seen) AS hours_missed, coalesce(any_value(silent.n), 0) AS longest_silence_hours, max(last_run) AS last_checked
FROM due LEFT JOIN silent USING (alert_name) GROUP BY alert_name
"""


def nightly_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict for each nightly quality run, with new failures and recoveries."""
    return alerts.nightly_run_report(read_table(spark, folder, "metric_runs"))


NIGHTLY_RUN_REPORT_SQL = """
WITH judged AS (SELECT *, value > CASE WHEN metric_name = 'FRESHNESS' THEN 90000 ELSE 0 END AS fails FROM (SELECT DISTINCT * FROM metric_runs)),
compared AS (SELECT *, last_value(fails IGNORE NULLS) OVER (PARTITION BY binding_id ORDER BY measured_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM judged)
SELECT batch_id, min(measured_at) AS started_at, count(DISTINCT table_name) AS tables, count(*) AS checks, count(*) FILTER (fails IS NULL) AS unmeasured,
       count(*) FILTER (fails) AS failed, count(*) FILTER (fails AND NOT coalesce(earlier, false)) AS new_failures,
       count(*) FILTER (NOT fails AND earlier) AS recovered, CASE WHEN count(*) FILTER (fails) > 0 THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM compared GROUP BY batch_id
"""
