"""Profiling any table: NULLs, numeric anomalies, time ranges, value shares and keys.

Each profile but the exact key check is one wide aggregation over the table reshaped into
long rows, so the number of scans does not grow with the number of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.checks import (
    FAIL,
    PASS,
    WARN,
    Check,
    above_zero,
    always_pass,
    key_columns,
    key_is_whole,
    long_rows,
    numeric_columns,
    q,
    run_checks,
    temporal_columns,
)
from tablegate.functions.columns import pct, ratio


def null_profile(df: DataFrame) -> DataFrame:
    """Row count, NULL count and NULL percentage for every column (blank strings are not NULL)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("null_count"),
            pct(F.col(f"_n{i}"), F.col("_rows")).alias("null_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return long_rows(wide, rows)


def conditional_nulls(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Split NULLs of a column into defects (inside its condition) and allowed ones (outside).

    ``rules`` holds ``(column, condition label, condition)``; a condition that
    evaluates to NULL counts as not met.
    """
    aggs = []
    for i, (column, _label, cond) in enumerate(rules):
        met = F.coalesce(cond, F.lit(False))
        aggs += [
            F.count_if(met).alias(f"_s{i}"),
            F.count_if(met & q(column).isNull()).alias(f"_d{i}"),
            F.count_if(~met & q(column).isNull()).alias(f"_a{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(label).alias("condition"),
            F.col(f"_s{i}").alias("rows_in_scope"),
            F.col(f"_d{i}").alias("defect_nulls"),
            F.col(f"_a{i}").alias("allowed_nulls"),
        )
        for i, (column, label, _cond) in enumerate(rules)
    ]
    return long_rows(wide, rows)


def duplicate_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Each key carried by two or more rows, its row count and distinct whole rows; a key with a NULL part is skipped.

    Keys are counted first, so only rows with a repeated key are compared as a
    whole.  Those are combined before they are dealt out: a hot key never
    gathers its raw rows in one task.
    """
    keys = [q(c) for c in key_columns(key)]
    repeated = df.where(key_is_whole(key)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    per_row = df.join(repeated, key_columns(key), "left_semi").groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def numeric_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, negatives, zeros, minimum and maximum (as double) per numeric column."""
    cols = cols if cols is not None else numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(q(c).isNull()).alias(f"_n{i}"),
            F.count_if(q(c) < 0).alias(f"_neg{i}"),
            F.count_if(q(c) == 0).alias(f"_z{i}"),
            F.min(q(c)).cast("double").alias(f"_lo{i}"),
            F.max(q(c)).cast("double").alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_neg{i}").alias("negative_count"),
            F.col(f"_z{i}").alias("zero_count"),
            F.col(f"_lo{i}").alias("min_num"),
            F.col(f"_hi{i}").alias("max_num"),
        )
        for i, c in enumerate(cols)
    ]
    return long_rows(wide, rows)


def span_days(lo: Column, hi: Column) -> Column:
    """Whole calendar days from the date of ``lo`` to the date of ``hi``."""
    return F.datediff(F.to_date(hi), F.to_date(lo))


def temporal_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULLs, earliest and latest value and span in days per date or timestamp column."""
    cols = cols if cols is not None else temporal_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(q(c).isNull()).alias(f"_n{i}"),
            F.min(q(c)).cast("timestamp_ntz").alias(f"_lo{i}"),
            F.max(q(c)).cast("timestamp_ntz").alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_lo{i}").alias("min_ts"),
            F.col(f"_hi{i}").alias("max_ts"),
            span_days(F.col(f"_lo{i}"), F.col(f"_hi{i}")).alias("span_days"),
        )
        for i, c in enumerate(cols)
    ]
    return long_rows(wide, rows)


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each value of a column, NULL kept as a value.

    The total is summed from the grouped counts (a one-row side of a
    broadcast nested-loop join), not from a second pass over the table.
    """
    counts = df.groupBy(q(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count").alias("_total"))
    return counts.crossJoin(total).select("value", "row_count", pct("row_count", "_total").alias("share_pct"))


def null_patterns(df: DataFrame, column: str, by: str) -> DataFrame:
    """NULL rate of ``column`` per segment of ``by`` beside the overall rate."""
    seg = df.groupBy(q(by)).agg(F.count(F.lit(1)).alias("rows"), F.count_if(q(column).isNull()).alias("null_count"))
    overall = seg.agg(pct(F.sum("null_count"), F.sum("rows")).alias("overall_null_pct"))
    return seg.crossJoin(overall).select(
        q(by), "rows", "null_count", pct("null_count", "rows").alias("null_pct"), "overall_null_pct"
    )


def key_candidates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact uniqueness of candidate key columns; defaults to the first column.

    Each column is read and grouped by itself, so that a task holds the values of one column only.
    """
    found = []
    for c in cols if cols is not None else df.columns[:1]:
        values = df.select(q(c).alias("_value")).groupBy("_value").agg(F.count(F.lit(1)).alias("_n"))
        rows = F.coalesce(F.sum("_n"), F.lit(0))
        nulls = F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0))
        counts = values.agg(rows.alias("row_count"), nulls.alias("null_count"), F.count("_value").alias("distinct_count"))
        found.append(counts.select(F.lit(c).alias("column_name"), "*"))
    return reduce(DataFrame.union, found).select(
        "*",
        ratio(F.col("distinct_count"), F.col("row_count") - F.col("null_count")).alias("uniqueness"),
        ((F.col("null_count") == 0) & (F.col("distinct_count") == F.col("row_count"))).alias("is_unique"),
    )


def approx_key_candidates(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Key uniqueness from HyperLogLog++ distinct estimates, for tables too large for exact counts.

    ``rsd`` is the relative standard deviation of the estimate; the default 1%
    keeps a 5% error bound at five standard deviations.
    """
    cols = cols if cols is not None else df.columns[:1]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(q(c).isNull()).alias(f"_n{i}"), F.approx_count_distinct(q(c), rsd).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        rows_, nulls, est = F.col("_rows"), F.col(f"_n{i}"), F.col(f"_d{i}").cast("double")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                rows_.alias("row_count"),
                nulls.alias("null_count"),
                est.alias("distinct_estimate"),
                ratio(est, rows_ - nulls).alias("uniqueness_estimate"),
            )
        )
    return long_rows(wide, rows)


def profile_checks(df: DataFrame, key: str | list[str] | None = None, required: list[tuple[str, str, Column]] | None = None) -> list[Check]:
    """The audit's checks for any table, chosen by column type at run time.

    NULLs and duplicate keys WARN; negatives, NULL keys and broken required
    rules FAIL; time spans are informational.  ``key`` names one or more columns; a key with a NULL part is a NULL key.
    """
    keys = key_columns(key if key is not None else df.columns[0])
    whole, key = key_is_whole(keys), ", ".join(keys)
    checks = [
        Check("null_count", c, F.count_if(q(c).isNull()), above_zero(WARN), detail="NULL rows")
        for c in df.columns
    ]
    checks += [
        Check("negative_count", c, F.count_if(q(c) < 0), above_zero(FAIL), detail="values below 0")
        for c in numeric_columns(df)
    ]
    checks += [
        Check("span_days", c, span_days(F.min(q(c)), F.max(q(c))), always_pass,
              detail="days from earliest to latest value")
        for c in temporal_columns(df)
    ]
    checks.append(
        Check("duplicate_count", key, F.count_if(whole) - F.count_distinct(*[q(c) for c in keys]), above_zero(WARN),
              detail="non-NULL key rows minus distinct keys", distinct=True)
    )
    checks.append(Check("null_key", key, F.count_if(~whole), above_zero(FAIL), detail="rows with NULL key"))
    for column, label, cond in required or []:
        checks.append(
            Check(f"required:{column}", column, F.count_if(F.coalesce(cond, F.lit(False)) & q(column).isNull()),
                  above_zero(FAIL), detail=f"NULLs where {label}")
        )
    return checks


def profile_table(df: DataFrame, table_name: str, key: str | list[str] | None = None,
                  required: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Audit any table for NULLs, negatives, time spans and key uniqueness in one scan."""
    return run_checks(df, table_name, profile_checks(df, key, required))


def load_volumes(df: DataFrame, table_name: str, column: str = "load_date", days: int = 7) -> DataFrame:
    """Rows loaded on each calendar day against the mean of the ``days`` days before it.

    Days without a load count as 0.  A day is LOW under half of the mean, HIGH above double, else PASS; the first days,
    which have no full baseline, pass.  The window runs over one row for each calendar day, however large the table is.
    """
    per_day = df.where(q(column).isNotNull()).groupBy(F.to_date(q(column)).alias("load_day")).agg(F.count(F.lit(1)).alias("_n"))
    calendar = per_day.agg(F.min("load_day").alias("_a"), F.max("load_day").alias("_b")).where("_a IS NOT NULL").select(
        F.explode(F.sequence("_a", "_b")).alias("load_day")
    )
    before = Window.partitionBy("table_name").orderBy("load_day").rowsBetween(-days, -1)
    baseline = F.when(F.count(F.lit(1)).over(before) == days, F.avg("loaded_rows").over(before))
    status = (
        F.when(F.col("loaded_rows") < F.col("baseline_rows") / 2, "LOW")
        .when(F.col("loaded_rows") > F.col("baseline_rows") * 2, "HIGH")
        .otherwise(PASS)
    )
    return (
        calendar.join(per_day, "load_day", "left")
        .select(F.lit(table_name).alias("table_name"), "load_day", F.coalesce("_n", F.lit(0)).alias("loaded_rows"))
        .withColumn("baseline_rows", baseline)
        .withColumn("status", status)
    )
