"""Keeps a current table from an arriving feed: the newest sound version of each row wins, defective rows are set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.functions.checks import q
from tablegate.streaming.common import file_stream, latest_batch, overwrite_batch, run_available, table_exists


def newest_rows(rows: DataFrame, key: str, newest: list[str]) -> DataFrame:
    """One row for each key, the greatest by ``newest``; combined before the shuffle, so that a hot key is no burden."""
    others = [c for c in rows.columns if c not in (key, *newest)]
    best = F.max(F.struct(*[q(c) for c in [*newest, *others]])).alias("_row")
    return rows.groupBy(q(key)).agg(best).select(*[q(c) if c == key else F.col("_row")[c].alias(c) for c in rows.columns])


def ingest(spark: SparkSession, source: str, schema: StructType, state: str, checkpoint: str, key: str, newest: list[str],
           defective: Column, clean: dict[str, Column]) -> None:
    """Processes newly arrived files, then writes the current table once.

    Rows for which ``defective`` is true go to ``{state}/quarantine`` as they came.  Of the others, changed by ``clean``,
    each batch stores the newest of each key under ``{state}/versions``, and these are merged with the last current table.
    Taking the newest gives the same result in any order and any number of times, so late, repeated and replayed files do
    no harm.
    """
    bad = F.coalesce(defective, F.lit(False))

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch.where(bad), f"{state}/quarantine", batch_id)
        overwrite_batch(newest_rows(batch.where(~bad).withColumns(clean), key, newest), f"{state}/versions", batch_id)

    run_available(file_stream(spark, source, schema).writeStream.foreachBatch(process), checkpoint)
    _merge(spark, state, key, newest)


def _merge(spark: SparkSession, state: str, key: str, newest: list[str]) -> None:
    """Folds the versions that came since the last current table into a new one, named by the last batch it holds."""
    if not table_exists(spark, f"{state}/versions"):
        return
    versions = spark.read.parquet(f"{state}/versions")
    last = versions.agg(F.max("batch_id")).first()[0]
    rows = versions
    if table_exists(spark, f"{state}/current"):
        merged = spark.read.parquet(f"{state}/current").agg(F.max("batch_id")).first()[0]
        if merged == last:
            return
        rows = versions.where(F.col("batch_id") > merged).unionByName(
            spark.read.parquet(f"{state}/current").where(F.col("batch_id") == merged)
        )
    overwrite_batch(newest_rows(rows.drop("batch_id"), key, newest), f"{state}/current", last)


def current_rows(spark: SparkSession, state: str) -> DataFrame:
    """The current table written by the last run of ``ingest``."""
    return latest_batch(spark, f"{state}/current")


def ingest_flights(spark: SparkSession, source: str, schema: StructType, state: str, checkpoint: str) -> None:
    """Keeps the current flights; a delayed flight without a reason is defective, and reasons are stored in upper case."""
    reason = F.trim("delay_reason")
    defective = (F.col("status") == "DELAYED") & (reason.isNull() | (reason == ""))
    clean = {"delay_reason": F.when(reason != "", F.upper(reason))}
    ingest(spark, source, schema, state, checkpoint, "flight_id", ["load_date", "scheduled_departure"], defective, clean)
