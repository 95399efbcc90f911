"""Alert rules judged every full hour on a stream of metric results, with a history and an outbox.

Each batch keeps the newest value of each metric and hour that it brings.  The hours are then judged again, and only
checks that are new or turn out differently are added to the history, so that late results correct it.  All writes go to
the batch's own partitions: a batch replayed after a stop replaces what it wrote and notifies nobody twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.streaming.common import file_stream, overwrite_batch, run_available, table_exists

CHECK = ["alert_name", "scheduled_time"]
HISTORY_DDL = "alert_name string, scheduled_time timestamp_ntz, value double, state string, batch_id bigint"
READINGS_DDL = "binding_id string, hour bigint, latest struct<measured_at: timestamp_ntz, value: double>, batch_id bigint"
OUTBOX_DDL = "alert_name string, scheduled_time timestamp_ntz, recipient string, subject string, body string, batch_id bigint"

# Hours are counted from 1970, so that the session's time zone does not matter.
_HOUR_OF_CHECK = "timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01', measured_at - INTERVAL 1 MICROSECOND) + 1"
_TIME_OF_HOUR = "timestampadd(HOUR, hour, TIMESTAMP_NTZ'1970-01-01')"


def _before(spark: SparkSession, path: str, schema: str, batch_id: int | None) -> DataFrame:
    """What was written at ``path`` before a batch, or altogether."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    written = spark.read.schema(schema).parquet(path)
    return written if batch_id is None else written.where(F.col("batch_id") < batch_id)


def judge_hours(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns ``alert_name, scheduled_time, value, state`` for every enabled rule and hour between the first and last reading.

    ``readings`` hold the ``latest`` value for each ``binding_id`` and ``hour`` of check.  A value counts until a newer one
    comes, however old it is.
    """
    span = readings.agg(F.min("hour").alias("_first"), F.max("hour").alias("_last")).where("_first IS NOT NULL")
    enabled = rules.where("enabled").select("alert_name", "binding_id", "threshold")
    checks = enabled.crossJoin(span).select("alert_name", "binding_id", "threshold", F.explode(F.sequence("_first", "_last")).alias("hour"))
    newest = readings.groupBy("binding_id", "hour").agg(F.max("latest").alias("latest"))
    so_far = Window.partitionBy("alert_name", "binding_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    judged = checks.join(newest, ["binding_id", "hour"], "left").withColumn("value", F.last("latest", ignorenulls=True).over(so_far)["value"])
    state = F.when(F.col("value") > F.col("threshold"), F.lit("TRIGGERED")).otherwise(F.lit("CONDITION_FALSE"))
    return judged.select("alert_name", F.expr(_TIME_OF_HOUR).alias("scheduled_time"), "value", state.alias("state"))


def scheduled_alerts(spark: SparkSession, source: str, schema: StructType, rules: DataFrame, state: str, checkpoint: str) -> None:
    """Judges every hourly check that newly arrived metric results add or change.

    ``source`` holds metric results (``binding_id, measured_at, value``); results without a value say nothing but extend
    the hours checked.  Corrections go to ``{state}/history`` and one notification for each triggered check to
    ``{state}/outbox``, also if the check is corrected afterwards.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        measured = F.when(F.col("value").isNotNull(), F.struct("measured_at", F.col("value").cast("double").alias("value")))
        readings = batch.where("measured_at IS NOT NULL").groupBy("binding_id", F.expr(_HOUR_OF_CHECK).cast("bigint").alias("hour")).agg(F.max(measured).alias("latest"))
        overwrite_batch(readings, f"{state}/readings", batch_id)
        judged = judge_hours(_before(session, f"{state}/readings", READINGS_DDL, batch_id + 1), rules)
        known = current_checks(_before(session, f"{state}/history", HISTORY_DDL, batch_id))
        same = known.select(*CHECK, F.struct("value", "state").alias("_known"))
        changed = judged.join(same, CHECK, "left").where(~F.struct("value", "state").eqNullSafe(F.col("_known"))).drop("_known")
        overwrite_batch(changed, f"{state}/history", batch_id)
        fired = session.read.schema(HISTORY_DDL).parquet(f"{state}/history").where((F.col("batch_id") == batch_id) & (F.col("state") == "TRIGGERED"))
        unsent = fired.select(*CHECK).join(_before(session, f"{state}/outbox", OUTBOX_DDL, batch_id).select(*CHECK), CHECK, "left_anti")
        overwrite_batch(unsent.join(rules.select("alert_name", "recipient", "subject", "body"), "alert_name"), f"{state}/outbox", batch_id)

    run_available(file_stream(spark, source, schema).writeStream.foreachBatch(process), checkpoint)


def current_checks(history: DataFrame) -> DataFrame:
    """The last word on every check of a history with corrections."""
    last = history.groupBy(*CHECK).agg(F.max_by(F.struct("value", "state"), "batch_id").alias("_last"))
    return last.select(*CHECK, "_last.value", "_last.state")


def alert_history(spark: SparkSession, state: str) -> DataFrame:
    """Every check that ``scheduled_alerts`` has judged, corrections applied."""
    return current_checks(_before(spark, f"{state}/history", HISTORY_DDL, None))


def outbox(spark: SparkSession, state: str) -> DataFrame:
    """The notifications that ``scheduled_alerts`` has queued."""
    return _before(spark, f"{state}/outbox", OUTBOX_DDL, None).drop("batch_id")
