"""A check is an aggregate expression plus a verdict expression.

``run_checks`` evaluates every check of a table in one ``agg`` -- one scan, one
partial/final aggregation -- and reshapes the single wide row into long
``check_results`` rows with ``inline``.  Profiling, metrics, regression and
release checks are different lists of ``Check`` handed to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CHECK_RESULTS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("check_name", StringType()),
        StructField("column_name", StringType()),
        StructField("observed", DoubleType()),
        StructField("expected", DoubleType()),
        StructField("tolerance", DoubleType()),
        StructField("status", StringType()),
        StructField("detail", StringType()),
    ]
)

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


def above_zero(severity: str = FAIL) -> Callable[[Column], Column]:
    """Verdict: ``severity`` when the observed value is above 0 (or unknown), else PASS."""
    return lambda obs: F.when(F.coalesce(obs, F.lit(1.0)) > 0, F.lit(severity)).otherwise(F.lit(PASS))


def always_pass(obs: Column) -> Column:
    return F.lit(PASS)


@dataclass
class Check:
    """One check: an aggregate producing ``observed`` and a verdict over it."""

    check_name: str
    column_name: str | None
    observed: Column
    verdict: Callable[[Column], Column]
    expected: float | None = 0.0
    tolerance: float | None = 0.0
    detail: Column | str | None = None
    aux: Column | None = None
    """A second aggregate; when given, the verdict is called as ``verdict(observed, aux)``."""
    distinct: bool = False
    """Whether it counts distinct values, which takes a shuffle and cannot be done while rows pass by."""


def q(name: str) -> Column:
    """A column reference that survives dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def key_columns(key: str | list[str]) -> list[str]:
    """The columns of a key given as one name or as several."""
    return [key] if isinstance(key, str) else list(key)


def key_is_whole(key: str | list[str]) -> Column:
    """True where no part of the key is NULL."""
    return reduce(Column.__and__, [q(c).isNotNull() for c in key_columns(key)])


def run_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in a single aggregation; return ``check_results`` rows."""
    if not checks:
        return df.sparkSession.createDataFrame([], CHECK_RESULTS_SCHEMA)
    return _results(df.agg(*_aggregates(checks)), table_name, checks)


def watch_checks(df: DataFrame, table_name: str, checks: list[Check]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """``df`` that measures ``checks`` while it is written, and a function that gives their results afterwards.

    The rows are not read again for them.  None of the checks may count distinct values.
    """
    if not checks:
        return df, lambda: run_checks(df, table_name, checks)
    seen = Observation()
    aggs = _aggregates(checks)
    schema = df.agg(*aggs).schema

    def results() -> DataFrame:
        found = seen.get
        return _results(df.sparkSession.createDataFrame([tuple(found[f.name] for f in schema)], schema), table_name, checks)

    return df.observe(seen, *aggs), results


def _aggregates(checks: list[Check]) -> list[Column]:
    aggs = [c.observed.cast("double").alias(f"_o{i}") for i, c in enumerate(checks)]
    return aggs + [c.aux.alias(f"_a{i}") for i, c in enumerate(checks) if c.aux is not None]


def _results(wide: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """``check_results`` rows from the one row that holds all aggregates."""
    rows = []
    for i, c in enumerate(checks):
        obs = F.col(f"_o{i}")
        status = c.verdict(obs) if c.aux is None else c.verdict(obs, F.col(f"_a{i}"))
        detail = c.detail if isinstance(c.detail, Column) else F.lit(c.detail).cast("string")
        rows.append(
            F.struct(
                F.lit(table_name).cast("string").alias("table_name"),
                F.lit(c.check_name).cast("string").alias("check_name"),
                F.lit(c.column_name).cast("string").alias("column_name"),
                obs.alias("observed"),
                F.lit(c.expected).cast("double").alias("expected"),
                F.lit(c.tolerance).cast("double").alias("tolerance"),
                status.alias("status"),
                detail.alias("detail"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def long_rows(wide: DataFrame, rows: list[Column]) -> DataFrame:
    """Reshape one wide aggregate row into one row per struct in ``rows``."""
    return wide.select(F.inline(F.array(*rows)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegralType, DecimalType, FloatType, DoubleType))]


def temporal_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]


def simple_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
