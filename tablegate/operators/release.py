"""Release validation: the five checks of a go / no-go checklist and the verdict.

``release_checks`` builds the checklist for any table from its schema; all of
it runs as one aggregation through ``run_checks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.checks import FAIL, PASS, WARN, Check, above_zero, key_columns, key_is_whole, numeric_columns, q, run_checks
from tablegate.functions.columns import ts_lit


def count_rule(base: Column, cand: Column, tol: float) -> Column:
    """PASS iff ``|base - cand| / base < tol`` (strict); a zero base passes only against zero."""
    gap = F.abs(base - cand).cast("double")
    return (
        F.when(base.isNull() | cand.isNull(), F.lit(FAIL))
        .when(base == 0, F.when(cand == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))
        .when(gap / base < F.lit(tol), F.lit(PASS))
        .otherwise(F.lit(FAIL))
    )


def baseline_count_check(df: DataFrame, baseline: DataFrame | int | None = None, tol: float = 0.01) -> DataFrame:
    """The row count, compared with a baseline count when one is given (else PASS).

    ``baseline`` may be a number or a one-row DataFrame with a ``baseline``
    column, such as the count of a prior snapshot, so nothing runs eagerly.
    """
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    if baseline is None:
        base = counted.withColumn("baseline", F.lit(None).cast("bigint"))
    elif isinstance(baseline, DataFrame):
        base = counted.crossJoin(baseline.select(F.col("baseline").cast("bigint")))
    else:
        base = counted.withColumn("baseline", F.lit(int(baseline)).cast("bigint"))
    status = F.when(F.col("baseline").isNull(), F.lit(PASS)).otherwise(count_rule(F.col("baseline"), F.col("row_count"), tol))
    return base.select("row_count", "baseline", status.alias("status"))


def required_columns_check(df: DataFrame, rules: list[tuple[str, str, Column | None]]) -> DataFrame:
    """Per rule ``(column, condition label, condition or None)``: NULLs in scope and PASS / FAIL."""
    aggs = []
    for i, (column, _label, cond) in enumerate(rules):
        scope = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(scope & q(column).isNull()).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(label).alias("condition"),
            F.col(f"_n{i}").alias("null_count"),
            F.when(F.col(f"_n{i}") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
        )
        for i, (column, label, _cond) in enumerate(rules)
    ]
    return wide.select(F.inline(F.array(*rows)))


def primary_key_check(df: DataFrame, key: str | list[str] | None = None) -> DataFrame:
    """Surplus rows and NULL keys of one or more key columns (default: the first column); FAIL on either.

    A key with a NULL part is a NULL key.
    """
    keys = key_columns(key if key is not None else df.columns[0])
    whole = key_is_whole(keys)
    wide = df.agg(
        (F.count_if(whole) - F.count_distinct(*[q(c) for c in keys])).alias("surplus_rows"),
        F.count_if(~whole).alias("null_keys"),
    )
    status = F.when((F.col("surplus_rows") > 0) | (F.col("null_keys") > 0), F.lit(FAIL)).otherwise(F.lit(PASS))
    return wide.select(F.lit(", ".join(keys)).alias("key_column"), "surplus_rows", "null_keys", status.alias("status"))


def freshness_status(newest: Column, as_of: Column, max_seconds: int) -> tuple[Column, Column]:
    """Age in whole seconds and PASS iff it is at most ``max_seconds``; no timestamp is FAIL."""
    age = F.timestamp_diff("SECOND", newest, as_of)
    return age, F.when(F.coalesce(age <= max_seconds, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL))


def freshness_check(df: DataFrame, as_of=None, column: str = "load_date", max_seconds: int = 86400) -> DataFrame:
    """Newest load, its age at ``as_of`` (default: now) and PASS only within ``max_seconds``."""
    wide = df.agg(F.max(q(column)).cast("timestamp_ntz").alias("newest_load"))
    age, status = freshness_status(F.col("newest_load"), ts_lit(as_of), max_seconds)
    return wide.select("newest_load", age.alias("age_seconds"), status.alias("status"))


def non_negative_check(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per numeric column: values below zero, FAIL when there are any."""
    cols = cols if cols is not None else numeric_columns(df)
    wide = df.agg(*[F.count_if(q(c) < 0).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("negative_count"),
            F.when(F.col(f"_n{i}") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def release_checks(
    df: DataFrame,
    as_of,
    required: list[tuple[str, str, Column | None]] | None = None,
    key: str | list[str] | None = None,
    baseline: int | None = None,
    tol: float = 0.01,
    freshness_column: str = "load_date",
    max_seconds: int = 86400,
    numeric: list[str] | None = None,
) -> list[Check]:
    """The release checklist for any table; every failure is FAIL.

    ``key`` names one or more columns that identify a row together (default: the first column).  A rule on a column the
    table lacks is a FAIL row rather than an error.
    """
    present = {c.lower(): c for c in df.columns}

    def fail_missing(obs: Column) -> Column:
        return F.lit(FAIL)

    def count_verdict(obs: Column) -> Column:
        return F.lit(PASS) if baseline is None else count_rule(F.lit(baseline), obs, tol)

    def key_verdict(surplus: Column, null_keys: Column) -> Column:
        return F.when((F.coalesce(surplus, F.lit(1)) > 0) | (null_keys > 0), F.lit(FAIL)).otherwise(F.lit(PASS))

    checks = [
        Check("row_count", None, F.count(F.lit(1)), count_verdict,
              expected=None if baseline is None else float(baseline), tolerance=tol, detail="rows against baseline")
    ]
    for column, label, cond in required or []:
        actual = present.get(column.lower())
        if actual is None:
            checks.append(Check("required", column, F.lit(None), fail_missing, detail="column is missing"))
            continue
        scope = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
        checks.append(Check("required", actual, F.count_if(scope & q(actual).isNull()), above_zero(FAIL),
                            detail=f"NULLs where {label}"))
    keys = key_columns(key if key is not None else df.columns[0])
    whole = key_is_whole(keys)
    checks.append(
        Check("primary_key", ", ".join(keys), F.count_if(whole) - F.count_distinct(*[q(c) for c in keys]), key_verdict,
              detail="surplus key rows; NULL keys also fail", aux=F.count_if(~whole), distinct=True)
    )
    actual_fresh = present.get(freshness_column.lower())
    if actual_fresh is None:
        checks.append(Check("freshness", freshness_column, F.lit(None), fail_missing,
                            expected=float(max_seconds), detail="column is missing"))
    else:
        age = F.timestamp_diff("SECOND", F.max(q(actual_fresh)).cast("timestamp_ntz"), ts_lit(as_of))
        checks.append(
            Check("freshness", actual_fresh, age,
                  lambda obs: F.when(F.coalesce(obs <= max_seconds, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL)),
                  expected=float(max_seconds), tolerance=0.0, detail="seconds since newest load")
        )
    for c in numeric if numeric is not None else numeric_columns(df):
        actual = present.get(c.lower())
        if actual is None:
            checks.append(Check("non_negative", c, F.lit(None), fail_missing, detail="column is missing"))
        else:
            checks.append(Check("non_negative", actual, F.count_if(q(actual) < 0), above_zero(FAIL),
                                detail="values below 0"))
    return checks


def release_check(df: DataFrame, table_name: str, as_of=None, **kwargs) -> DataFrame:
    """Run the release checklist over ``df`` in one scan; ``check_results`` rows."""
    return run_checks(df, table_name, release_checks(df, as_of, **kwargs))


def release_verdict(results: DataFrame) -> DataFrame:
    """Go / no-go per table: NO_GO iff any check failed; WARN never blocks."""
    return (
        results.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("status") == FAIL).alias("failed"),
            F.count_if(F.col("status") == WARN).alias("warned"),
        )
        .withColumn("verdict", F.when(F.col("failed") > 0, F.lit("NO_GO")).otherwise(F.lit("GO")))
    )
