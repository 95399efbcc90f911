"""Stream monitors on small hand-built files: restarts, re-delivered files and keys spanning batches."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F
from tablegate.streaming import feed, monitor, scheduled

SCHEMA = "booking_id string, load_date timestamp_ntz"


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_duplicate_monitor_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="tg-stream-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    t = dt.datetime(2026, 5, 1, 10, 0)
    schema = spark.createDataFrame([], SCHEMA).schema
    _deliver(spark, [("a", t), ("b", t), (None, t)], source)
    monitor.duplicate_monitor(spark, source, schema, "booking_id", state, ckpt)
    first = monitor.duplicate_summary(spark, state).first()
    assert (first.rows, first.surplus_rows, first.repeated_keys) == (3, 0, 0)
    _deliver(spark, [("a", t), (None, t)], source)
    monitor.duplicate_monitor(spark, source, schema, "booking_id", state, ckpt)
    monitor.duplicate_monitor(spark, source, schema, "booking_id", state, ckpt)
    final = monitor.duplicate_summary(spark, state).first()
    assert (final.rows, final.surplus_rows, final.repeated_keys) == (5, 1, 1)


def test_duplicate_monitor_repeats_a_batch_that_was_cut_off(spark):
    root = tempfile.mkdtemp(prefix="tg-again-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    t = dt.datetime(2026, 5, 1, 10, 0)
    schema = spark.createDataFrame([], SCHEMA).schema
    for keys in ["ab", "aac"]:
        _deliver(spark, [(k, t) for k in keys], source)
        monitor.duplicate_monitor(spark, source, schema, "booking_id", state, ckpt)
    # Without its commit entry, the last batch counts as not finished.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    monitor.duplicate_monitor(spark, source, schema, "booking_id", state, ckpt)
    assert tuple(monitor.duplicate_summary(spark, state).first()) == (5, 2, 1)


def test_duplicate_monitor_keeps_many_keys_in_one_state(spark):
    root = tempfile.mkdtemp(prefix="tg-many-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for first in (0, 15_000):
        ids = spark.range(first, first + 20_000).selectExpr("concat('k', id) AS booking_id", "TIMESTAMP_NTZ '2026-05-01 10:00:00' AS load_date")
        ids.coalesce(1).write.mode("append").parquet(source)
        monitor.duplicate_monitor(spark, source, schema, "booking_id", state, ckpt)
    assert tuple(monitor.duplicate_summary(spark, state).first()) == (40_000, 5_000, 5_000)
    assert spark.read.format("statestore").load(ckpt).count() <= monitor.KEY_GROUPS


def test_monitor_on_change_equals_whole_table(spark):
    root = tempfile.mkdtemp(prefix="tg-monitor-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    schema = spark.createDataFrame([], "flight_id string, status string, delay_reason string, load_date timestamp_ntz").schema
    t = dt.datetime(2026, 6, 1, 0, 0)
    batches = [
        [("F1", "DELAYED", None, t), ("F2", "ON_TIME", None, t)],
        [("F1", "DELAYED", "CREW", t + dt.timedelta(hours=2)), ("F3", "DELAYED", None, t)],
    ]
    bindings = [
        type("B", (), {"binding_id": "N", "metric_name": "NULL_COUNT", "column_name": "Delay_Reason", "where_sql": "status = 'DELAYED'"})(),
        type("B", (), {"binding_id": "D", "metric_name": "DUPLICATE_COUNT", "column_name": "flight_id", "where_sql": None})(),
        type("B", (), {"binding_id": "F", "metric_name": "FRESHNESS", "column_name": "load_date", "where_sql": None})(),
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        monitor.monitor_on_change(spark, source, schema, bindings, "ops.flights", "2026-06-02 00:00:00", state, ckpt)
    got = {r.binding_id: r.value for r in monitor.latest_results(spark, state).collect()}
    assert got == {"N": 2.0, "D": 1.0, "F": 22 * 3600.0}
    batches_written = spark.read.parquet(f"{state}/metric_results").select("batch_id").distinct().count()
    monitor.monitor_on_change(spark, source, schema, bindings, "ops.flights", "2026-06-02 00:00:00", state, ckpt)
    assert spark.read.parquet(f"{state}/metric_results").select("batch_id").distinct().count() == batches_written


def test_monitor_folds_old_batches(spark, monkeypatch):
    """With a snapshot every other batch, totals still equal the whole table, and a snapshot is read in part only."""
    monkeypatch.setattr(monitor, "FOLD_AFTER", 2)
    root = tempfile.mkdtemp(prefix="tg-fold-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    schema = spark.createDataFrame([], "flight_id string, load_date timestamp_ntz").schema
    key = Row(binding_id="D", table_name="ops.flights", metric_name="DUPLICATE_COUNT", column_name="flight_id", where_sql=None)
    late = Row(binding_id="E", table_name="ops.flights", metric_name="DUPLICATE_COUNT", column_name="flight_id", where_sql="flight_id > 'F2'")
    for day in range(6):
        rows = [(f"F{k}", dt.datetime(2026, 6, 1 + day)) for k in (day, day + 1, day + 1, 0)] + [(None, None)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        bindings = [key, late] if day > 2 else [key]
        monitor.monitor_on_change(spark, source, schema, bindings, "ops.flights", "2026-06-09 00:00:00", state, ckpt)
        got = {r.binding_id: r.value for r in monitor.latest_results(spark, state).collect()}
        ids = [r[0] for r in spark.read.parquet(source).where("flight_id IS NOT NULL").select("flight_id").collect()]
        want = {b.binding_id: len(x) - len(set(x)) for b, x in ((key, ids), (late, [i for i in ids if i > "F2"])) if b in bindings}
        assert got == want
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(source)
    monitor.monitor_on_change(spark, source, schema, bindings, "ops.flights", "2026-06-09 00:00:00", state, ckpt)
    assert {r.binding_id: r.value for r in monitor.latest_results(spark, state).collect()} == want
    assert [d for d in sorted(os.listdir(state)) if d.startswith("keys-")] == ["keys-1", "keys-3", "keys-5"]


def test_feed_keeps_newest_sound_version(spark):
    root = tempfile.mkdtemp(prefix="tg-feed-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    schema = spark.createDataFrame([], "flight_id string, status string, delay_reason string, scheduled_departure timestamp_ntz, load_date timestamp_ntz").schema
    t = [dt.datetime(2026, 6, 1, h) for h in range(4)]
    deliveries = [
        [("A", "DELAYED", " crew ", t[0], t[2]), ("B", "DELAYED", " ", t[0], t[1])],
        [("A", "ON_TIME", None, t[0], t[1]), ("A", "DELAYED", None, t[0], t[3]), ("C", "ON_TIME", "", t[0], t[1])],
        [("C", "CANCELLED", None, t[1], t[1])],
        [("C", "CANCELLED", None, t[1], t[1])],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        feed.ingest_flights(spark, source, schema, state, ckpt)
        feed.ingest_flights(spark, source, schema, state, ckpt)
    assert sorted(map(tuple, feed.current_rows(spark, state).collect())) == [("A", "DELAYED", "CREW", t[0], t[2]), ("C", "CANCELLED", None, t[1], t[1])]
    assert spark.read.parquet(f"{state}/quarantine").count() == 2


def test_scheduled_alerts_correct_late_results_and_notify_once(spark):
    root = tempfile.mkdtemp(prefix="tg-alerts-")
    source, state, ckpt = (os.path.join(root, n) for n in ("src", "state", "ckpt"))
    schema = spark.createDataFrame([], "binding_id string, measured_at timestamp_ntz, value double").schema
    # Rules made up for the test; the recipients do not exist.
    rules = spark.createDataFrame(
        [("high", "B", 5.0, True, "a@example.org", "s", "b"), ("off", "B", 0.0, False, "-", "-", "-"), ("open", "B", None, True, "-", "-", "-"), ("lost", "X", 1.0, True, "-", "-", "-")],
        "alert_name string, binding_id string, threshold double, enabled boolean, recipient string, subject string, body string",
    )

    def at(hour, minute=0):
        return dt.datetime(2026, 6, 1, hour, minute)

    def run(rows):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        scheduled.scheduled_alerts(spark, source, schema, rules, state, ckpt)
        found = scheduled.alert_history(spark, state).collect()
        return {n: [(r.scheduled_time.hour, r.value, r.state == "TRIGGERED") for r in sorted(found) if r.alert_name == n] for n in {r.alert_name for r in found}}

    checks = run([("B", at(1), 9.0), ("B", at(3, 30), 1.0), ("C", at(4, 1), None)])
    assert checks.keys() == {"high", "open", "lost"} and [h for h, _, _ in checks["lost"]] == [1, 2, 3, 4, 5]
    assert checks["high"] == [(1, 9.0, True), (2, 9.0, True), (3, 9.0, True), (4, 1.0, False), (5, 1.0, False)]
    assert run([]) == checks
    checks = run([("B", at(1, 30), 2.0), ("B", at(1, 30), 2.0), ("B", at(3, 30), 7.0), ("B", at(5), None)])
    assert checks["high"] == [(1, 9.0, True), (2, 2.0, False), (3, 2.0, False), (4, 7.0, True), (5, 7.0, True)]
    assert not any(fired for _, _, fired in checks["open"] + checks["lost"])
    assert sorted(r.scheduled_time.hour for r in scheduled.outbox(spark, state).collect()) == [1, 2, 3, 4, 5]
