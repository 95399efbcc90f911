"""Append-only result tables written under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.session import scratch_path


def append_rows_to(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created on first write)."""
    df.write.mode("append").parquet(path)


def append_and_read_back(spark: SparkSession, df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to a results table and return the table as read back.

    Without ``path`` a new table is taken under the work folder for this run, so
    the read-back holds exactly the appended rows.
    """
    target = path or scratch_path(spark, purpose)
    append_rows_to(df, target)
    return spark.read.parquet(target).select(*df.columns)
