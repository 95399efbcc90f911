"""Alert rules over metric results: evaluation, notifications, history and digests.

Metric logs are deduplicated first (repeated rows count once).  Rules are small
configuration tables; joins against them are left to the planner, which
broadcasts them from measured sizes under adaptive execution.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import ts_lit
from tablegate.sources.store import TableStore


def _as_datetime(value) -> _dt.datetime:
    return value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))


def latest_results(results: DataFrame, as_of=None, skip_null: bool = False, tie: str = "value") -> DataFrame:
    """The latest result per binding at or before ``as_of``.

    Ties on ``measured_at`` go to the larger ``tie`` column.  ``max`` over a
    struct is a plain aggregation, combined map-side per binding.
    """
    rows = results.select("binding_id", "measured_at", "batch_id", "value").distinct()
    if as_of is not None:
        rows = rows.where(F.col("measured_at") <= ts_lit(as_of))
    if skip_null:
        rows = rows.where(F.col("value").isNotNull())
    order = ["measured_at", "value", "batch_id"] if tie == "value" else ["measured_at", "batch_id", "value"]
    latest = F.max(F.struct(*order)).alias("_latest")
    return rows.groupBy("binding_id").agg(latest).select(
        "binding_id",
        F.col("_latest.measured_at").alias("measured_at"),
        F.col("_latest.value").alias("value"),
        F.col("_latest.batch_id").alias("batch_id"),
    )


def rule_thresholds(rules: DataFrame) -> DataFrame:
    """Per binding, the smallest threshold among enabled rules with a threshold.

    A value breaches some rule exactly when it exceeds this smallest threshold.
    """
    return (
        rules.where(F.col("enabled") & F.col("threshold").isNotNull())
        .groupBy("binding_id")
        .agg(F.min("threshold").alias("threshold"))
    )


def evaluate_alerts(rules: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """Each enabled rule against the latest non-NULL result of its binding; does it fire?"""
    latest = latest_results(results, as_of, skip_null=True, tie="value")
    enabled = rules.where(F.col("enabled")).select("alert_name", "binding_id", "threshold")
    joined = enabled.join(latest.select("binding_id", "measured_at", "value"), "binding_id", "left")
    return joined.select(
        "alert_name",
        "binding_id",
        "threshold",
        "measured_at",
        "value",
        F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)).alias("fired"),
    )


def alert_history_rows(evaluated: DataFrame, as_of) -> DataFrame:
    """History rows of one evaluation: TRIGGERED, CONDITION_FALSE, or FAILED when no value."""
    state = (
        F.when(F.col("value").isNull(), F.lit("FAILED"))
        .when(F.col("fired"), F.lit("TRIGGERED"))
        .otherwise(F.lit("CONDITION_FALSE"))
    )
    return evaluated.select("alert_name", ts_lit(as_of).alias("scheduled_time"), "value", state.alias("state"))


def alert_outbox(runs: DataFrame, rules: DataFrame) -> DataFrame:
    """One notification (recipient, subject, body) per distinct firing of a known alert."""
    firings = runs.where(F.col("state") == "TRIGGERED").select("alert_name", "scheduled_time").distinct()
    return firings.join(rules.select("alert_name", "recipient", "subject", "body"), "alert_name", "inner")


def recent_alert_history(runs: DataFrame, hours: int = 1, as_of=None) -> DataFrame:
    """Runs scheduled in the last ``hours`` up to ``as_of`` (default: the latest run), newest first.

    The time of the latest run is read first, so that the period reaches the scan as a filter and older files and row
    groups of a long history are skipped.
    """
    if as_of is None:
        as_of = runs.agg(F.max("scheduled_time")).first()[0]
    if as_of is None:
        window = runs.where(F.lit(False))
    else:
        end = _as_datetime(as_of)
        window = runs.where(F.col("scheduled_time").between(ts_lit(end - _dt.timedelta(hours=hours)), ts_lit(end)))
    return window.select("alert_name", "scheduled_time", "value", "state").orderBy(
        F.col("scheduled_time").desc(), F.col("alert_name").asc()
    )


def daily_quality_digest(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per day and table: measurements, failed measurements, breaches, and whether any breached."""
    distinct = results.distinct()
    thresholds = rule_thresholds(rules)
    breach = F.coalesce(F.col("value") > F.col("threshold"), F.lit(False))
    return (
        distinct.join(thresholds, "binding_id", "left")
        .groupBy(F.to_date("measured_at").alias("day"), "table_name")
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.count_if(F.col("value").isNull()).alias("failed_measurements"),
            F.count_if(breach).alias("breaches"),
        )
        .withColumn("any_breach", F.col("breaches") > 0)
    )


def breach_runs(results: DataFrame, rules: DataFrame, bucket: str = "day") -> DataFrame:
    """Maximal runs of consecutive results above the alert threshold, per binding.

    A run is identified by the number of non-breaching results before it.  That
    count is a prefix sum computed in two levels -- per-bucket totals, then
    positions inside each (binding, bucket) -- so no task ever sorts the whole
    history of one binding, however many results it has.
    """
    rows = (
        results.where(F.col("value").isNotNull())
        .select("binding_id", "measured_at", "batch_id", "value")
        .distinct()
        .join(rule_thresholds(rules), "binding_id", "inner")
        .withColumn("_breach", F.col("value") > F.col("threshold"))
        .withColumn("_bucket", F.to_date("measured_at") if bucket == "day" else F.date_trunc(bucket, F.col("measured_at")))
        .withColumn("_calm", F.when(F.col("_breach"), 0).otherwise(1))
    )
    per_bucket = rows.groupBy("binding_id", "_bucket").agg(F.sum("_calm").alias("_bucket_calm"))
    before_bucket = per_bucket.withColumn(
        "_calm_before_bucket",
        F.coalesce(
            F.sum("_bucket_calm").over(
                Window.partitionBy("binding_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_bucket_calm")
    in_bucket = Window.partitionBy("binding_id", "_bucket").orderBy("measured_at", "batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    positioned = rows.withColumn("_calm_in_bucket", F.coalesce(F.sum("_calm").over(in_bucket), F.lit(0))).join(
        before_bucket, ["binding_id", "_bucket"], "inner"
    )
    runs = positioned.where(F.col("_breach")).withColumn(
        "_run", F.col("_calm_before_bucket") + F.col("_calm_in_bucket")
    )
    return runs.groupBy("binding_id", "_run").agg(
        F.min(F.struct("measured_at", "batch_id")).getField("measured_at").alias("started_at"),
        F.max(F.struct("measured_at", "batch_id")).getField("measured_at").alias("ended_at"),
        F.count(F.lit(1)).alias("results"),
        F.max("value").alias("peak_value"),
    ).drop("_run")


def estate_release_gate(bindings: DataFrame, results: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Per monitored table: bindings, missing results, failed bindings and a GO / NO_GO verdict."""
    latest = latest_results(results, as_of, skip_null=False, tie="batch_id").select("binding_id", "value", F.lit(True).alias("_has"))
    thresholds = rule_thresholds(rules)
    scored = bindings.select("binding_id", "table_name").join(latest, "binding_id", "left").join(thresholds, "binding_id", "left")
    failed = F.col("_has") & (F.col("value").isNull() | F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))
    return (
        scored.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("bindings"),
            F.count_if(F.col("_has").isNull()).alias("missing"),
            F.count_if(failed).alias("failed"),
        )
        .withColumn("verdict", F.when(F.col("failed") + F.col("missing") > 0, F.lit("NO_GO")).otherwise(F.lit("GO")))
    )


class AlertHistory:
    """Alert runs stored by day, from which whole days expire."""

    def __init__(self, store: TableStore, name: str = "ops.alert_history"):
        self.store = store
        self.name = name

    def append(self, runs: DataFrame) -> None:
        """Adds runs as they are, repeated rows included."""
        self.store.append_by_day(self.name, runs.select(F.to_date("scheduled_time").alias("run_day"), "*"), "run_day")

    def expire(self, days: int = 30, as_of=None) -> None:
        """Drops the days more than ``days`` before the date of ``as_of`` (default: now, in UTC)."""
        moment = _as_datetime(as_of) if as_of is not None else _dt.datetime.now(_dt.timezone.utc)
        self.store.drop_days(self.name, "run_day", before=moment.date() - _dt.timedelta(days=days))

    def read(self) -> DataFrame:
        """The runs kept."""
        kept = self.store.read(self.name)
        return kept.select("run_day", *[c for c in kept.columns if c != "run_day"])


def alert_run_audit(rules: DataFrame, runs: DataFrame) -> DataFrame:
    """For every enabled rule, the hours in which it ran, only failed, or did not run at all.

    Each rule is due once an hour between the first and the last run of any alert.  The longest silence is taken from the
    distances between checked hours, so hours without runs need no rows of their own.
    """
    hour = F.timestamp_diff("HOUR", ts_lit("1970-01-01 00:00:00"), F.col("scheduled_time"))
    span = runs.agg(F.min(hour).alias("_first"), F.max(hour).alias("_last"))
    ran = F.col("state") != "FAILED"
    hourly = runs.groupBy("alert_name", hour.alias("_hour")).agg(F.max(F.when(ran, F.col("scheduled_time"))).alias("_checked"))
    checked = F.col("_checked").isNotNull()
    counts = hourly.groupBy("alert_name").agg(
        F.count_if(checked).alias("hours_checked"), F.count_if(~checked).alias("hours_failed"), F.max("_checked").alias("last_checked"), F.max(F.when(checked, F.col("_hour"))).alias("_newest"),
    )
    before = F.lag("_hour").over(Window.partitionBy("alert_name").orderBy("_hour"))
    gaps = hourly.where(checked).crossJoin(span).select("alert_name", (F.col("_hour") - F.coalesce(before, F.col("_first") - 1) - 1).alias("_gap"))
    due = F.coalesce(F.col("_last") - F.col("_first") + 1, F.lit(0))
    found = rules.where("enabled").select("alert_name").crossJoin(span).join(counts, "alert_name", "left")
    found = found.join(gaps.groupBy("alert_name").agg(F.max("_gap").alias("_gap")), "alert_name", "left").fillna(0, ["hours_checked", "hours_failed"])
    return found.select(
        "alert_name", due.alias("hours_due"), "hours_checked", "hours_failed", (due - F.col("hours_checked") - F.col("hours_failed")).alias("hours_missed"),
        F.coalesce(F.greatest("_gap", F.col("_last") - F.col("_newest")), due).alias("longest_silence_hours"), "last_checked",
    )


def nightly_run_report(results: DataFrame, max_age_seconds: int = 90000) -> DataFrame:
    """One verdict for each quality run over all tables, telling new failures from known ones and from recoveries.

    A result is compared with the nearest earlier measured one of its binding, whichever run that belongs to.
    """
    limit = F.when(F.col("metric_name") == "FRESHNESS", F.lit(max_age_seconds)).otherwise(F.lit(0))
    judged = results.distinct().withColumn("_fails", F.col("value") > limit)
    earlier = Window.partitionBy("binding_id").orderBy("measured_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = judged.withColumn("_before", F.last("_fails", ignorenulls=True).over(earlier))
    fails, before = F.col("_fails"), F.col("_before")
    return compared.groupBy("batch_id").agg(
        F.min("measured_at").alias("started_at"), F.count_distinct("table_name").alias("tables"), F.count(F.lit(1)).alias("checks"),
        F.count_if(fails.isNull()).alias("unmeasured"), F.count_if(fails).alias("failed"), F.count_if(fails & ~F.coalesce(before, F.lit(False))).alias("new_failures"),
        F.count_if(~fails & before).alias("recovered"), F.when(F.count_if(fails) > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("verdict"),
    )
