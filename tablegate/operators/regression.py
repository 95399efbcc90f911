"""Environment regression: compare a candidate (test) table with its base (production).

A failed check is a row, never an exception.  Each side is scanned once: one
``groupBy(category)`` carries every decomposable partial (sums, counts, NULL
counts), and all whole-table figures -- row counts, aggregates, NULL rates,
category shares, unexpected values -- are derived from those small summaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.checks import CHECK_RESULTS_SCHEMA, FAIL, PASS, key_columns, q
from tablegate.functions.columns import pct
from tablegate.operators.release import count_rule


@dataclass
class Measure:
    """A decomposable aggregate: partial aggregates combined by ``final``.

    ``absolute`` tolerances compare the difference itself (percentage points);
    relative ones compare it with the base value.
    """

    name: str
    partials: dict[str, Callable[[], Column]]
    final: Callable[[dict[str, Column]], Column]
    tolerance: float
    absolute: bool = False


def _sum_measure(name: str, column: str, tolerance: float = 0.05) -> Measure:
    return Measure(name, {"s": lambda: F.sum(q(column))}, lambda p: p["s"].cast("double"), tolerance)


def _avg_measure(name: str, column: str, tolerance: float = 0.05) -> Measure:
    return Measure(
        name,
        {"s": lambda: F.sum(q(column)), "n": lambda: F.count(q(column))},
        lambda p: F.when(p["n"] != 0, p["s"].cast("double") / p["n"].cast("double")),
        tolerance,
    )


def _rate_measure(name: str, column: str, value: str, tolerance: float = 2.0) -> Measure:
    return Measure(
        name,
        {"c": lambda: F.count_if(q(column) == value), "r": lambda: F.count(F.lit(1))},
        lambda p: pct(p["c"], p["r"]),
        tolerance,
        absolute=True,
    )


def flight_measures() -> list[Measure]:
    """Total and mean delay, cancellation rate and mean passengers of a flights table."""
    return [
        _sum_measure("total_delay_minutes", "delay_minutes"),
        _avg_measure("avg_delay_minutes", "delay_minutes"),
        _rate_measure("cancellation_rate_pct", "status", "CANCELLED"),
        _avg_measure("avg_passengers", "passengers_boarded"),
    ]


def measure_status(base: Column, cand: Column, tolerance: float, absolute: bool) -> Column:
    """PASS within tolerance (strict); a NULL value fails; a zero base passes only against zero."""
    diff = F.abs(cand - base)
    within = diff < F.lit(tolerance) if absolute else (
        F.when(base == 0, cand == 0).otherwise(diff / F.abs(base) < F.lit(tolerance))
    )
    return F.when(base.isNull() | cand.isNull(), F.lit(FAIL)).when(within, F.lit(PASS)).otherwise(F.lit(FAIL))


def side_summary(df: DataFrame, category: str | None, measures: list[Measure], null_columns: list[str]) -> DataFrame:
    """One row per category value with every partial aggregate of one side.

    The summary is small (one row per category value); callers that read it in
    several branches checkpoint it to the shared folder, so each side is
    scanned once and nothing stays cached.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, m in enumerate(measures):
        aggs += [build().alias(f"_m{i}_{k}") for k, build in m.partials.items()]
    aggs += [F.count_if(q(c).isNull()).alias(f"_null{i}") for i, c in enumerate(null_columns)]
    if category is None:
        return df.agg(*aggs).withColumn("_value", F.lit(None).cast("string"))
    return df.groupBy(q(category).cast("string").alias("_value")).agg(*aggs)


def side_totals(summary: DataFrame, measures: list[Measure], null_columns: list[str], prefix: str) -> DataFrame:
    """Fold a side summary into one row: rows, each measure, each NULL percentage."""
    cols = [F.sum("_rows").alias("_rows")]
    for i, m in enumerate(measures):
        cols += [F.sum(f"_m{i}_{k}").alias(f"_m{i}_{k}") for k in m.partials]
    cols += [F.sum(f"_null{i}").alias(f"_null{i}") for i in range(len(null_columns))]
    folded = summary.agg(*cols)
    out = [F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias(f"{prefix}rows")]
    for i, m in enumerate(measures):
        out.append(m.final({k: F.col(f"_m{i}_{k}") for k in m.partials}).cast("double").alias(f"{prefix}m{i}"))
    for i in range(len(null_columns)):
        out.append(pct(F.col(f"_null{i}"), F.col("_rows")).alias(f"{prefix}null{i}"))
    return folded.select(*out)


def shares(base_summary: DataFrame, cand_summary: DataFrame) -> DataFrame:
    """Share of each category value on both sides (0 when absent), joined NULL-safely."""
    def side(summary: DataFrame, name: str) -> DataFrame:
        total = summary.agg(F.sum("_rows").alias("_total"))
        return summary.crossJoin(total).select(
            F.col("_value").alias(f"{name}_value"),
            F.col("_rows").alias(f"{name}_rows"),
            pct("_rows", "_total").alias(f"{name}_pct"),
        )

    b, c = side(base_summary, "base"), side(cand_summary, "cand")
    joined = b.join(c, b["base_value"].eqNullSafe(c["cand_value"]), "full_outer")
    return joined.select(
        F.coalesce("base_value", "cand_value").alias("value"),
        F.coalesce("base_pct", F.lit(0.0)).alias("base_pct"),
        F.coalesce("cand_pct", F.lit(0.0)).alias("cand_pct"),
        F.coalesce("base_rows", F.lit(0)).cast("bigint").alias("base_rows"),
        F.coalesce("cand_rows", F.lit(0)).cast("bigint").alias("cand_rows"),
    )


def _diff_status(diff: Column, tol: float) -> Column:
    return F.when(F.coalesce(F.abs(diff) < F.lit(tol), F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL))


def schema_diff_catalogs(base_cols: DataFrame, cand_cols: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Column differences between two catalogs, matched by name ignoring case.

    Types compare ignoring case and spaces; a recased column alone is no
    difference.  ``keys`` are extra columns (such as schema and table) to match on.
    """
    keys = keys or []

    def side(cols: DataFrame, name: str) -> DataFrame:
        return (
            cols.select(*keys, F.lower("column_name").alias("column_name"), F.col("data_type"))
            .groupBy(*keys, "column_name")
            .agg(F.min("data_type").alias(f"{name}_type"))
        )

    joined = side(base_cols, "base").join(side(cand_cols, "cand"), keys + ["column_name"], "full_outer")

    def norm(c: str) -> Column:
        return F.upper(F.regexp_replace(F.col(c), r"\s+", ""))

    change = (
        F.when(F.col("cand_type").isNull(), F.lit("MISSING_IN_CAND"))
        .when(F.col("base_type").isNull(), F.lit("EXTRA_IN_CAND"))
        .when(norm("base_type") != norm("cand_type"), F.lit("TYPE_CHANGED"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys, "column_name", "base_type", "cand_type", "change"
    )


SCHEMA_DIFF_DDL = "column_name string, base_type string, cand_type string, change string"


def schema_diff_rows(base: DataFrame, cand: DataFrame) -> list[tuple]:
    """Schema differences of two DataFrames, computed from their schemas alone (no job runs)."""
    def types(df: DataFrame) -> dict[str, str]:
        out: dict[str, str] = {}
        for f in df.schema.fields:
            out.setdefault(f.name.lower(), f.dataType.simpleString())
        return out

    b, c = types(base), types(cand)
    rows = []
    for name in list(b) + [n for n in c if n not in b]:
        bt, ct = b.get(name), c.get(name)
        if ct is None:
            rows.append((name, bt, None, "MISSING_IN_CAND"))
        elif bt is None:
            rows.append((name, None, ct, "EXTRA_IN_CAND"))
        elif bt.replace(" ", "").upper() != ct.replace(" ", "").upper():
            rows.append((name, bt, ct, "TYPE_CHANGED"))
    return rows


def schema_diff(spark: SparkSession, base: DataFrame, cand: DataFrame) -> DataFrame:
    """Columns on one side only, or retyped, between two DataFrames' schemas (case ignored)."""
    return spark.createDataFrame(schema_diff_rows(base, cand), SCHEMA_DIFF_DDL)


def estate_schema_drift(inventory: DataFrame, base_env: str = "PROD", cand_env: str = "UAT") -> DataFrame:
    """Schema differences of every table present in both environments of a column catalog."""
    keys = ["table_schema", "table_name"]
    rows = inventory.distinct()
    base = rows.where(F.col("environment") == base_env)
    cand = rows.where(F.col("environment") == cand_env)
    both = base.select(*keys).distinct().join(cand.select(*keys).distinct(), keys, "inner")
    return schema_diff_catalogs(base.join(both, keys, "left_semi"), cand.join(both, keys, "left_semi"), keys)


def row_count_check(base: DataFrame, cand: DataFrame, tol: float = 0.01) -> DataFrame:
    """Base and candidate row counts, the gap and a strict relative-tolerance verdict."""
    b = base.agg(F.count(F.lit(1)).alias("base_rows"))
    c = cand.agg(F.count(F.lit(1)).alias("cand_rows"))
    gap = F.col("base_rows") - F.col("cand_rows")
    return b.crossJoin(c).select(
        "base_rows",
        "cand_rows",
        gap.alias("gap"),
        pct(F.abs(gap), F.col("base_rows")).alias("gap_pct"),
        count_rule(F.col("base_rows"), F.col("cand_rows"), tol).alias("status"),
    )


def aggregate_parity(base: DataFrame, cand: DataFrame, measures: list[Measure] | None = None) -> DataFrame:
    """Each measure on both sides with its difference, tolerance and verdict."""
    measures = measures or flight_measures()
    bt = side_totals(side_summary(base, None, measures, []), measures, [], "b_")
    ct = side_totals(side_summary(cand, None, measures, []), measures, [], "c_")
    rows = [
        F.struct(
            F.lit(m.name).alias("measure"),
            F.col(f"b_m{i}").alias("base_value"),
            F.col(f"c_m{i}").alias("cand_value"),
            (F.col(f"c_m{i}") - F.col(f"b_m{i}")).alias("difference"),
            F.lit(float(m.tolerance)).alias("tolerance"),
            measure_status(F.col(f"b_m{i}"), F.col(f"c_m{i}"), m.tolerance, m.absolute).alias("status"),
        )
        for i, m in enumerate(measures)
    ]
    return bt.crossJoin(ct).select(F.inline(F.array(*rows)))


def shared_columns(base: DataFrame, cand: DataFrame) -> list[tuple[str, str, str]]:
    """(lower-case name, base name, cand name) of columns present on both sides, case ignored."""
    cand_by_lower = {c.lower(): c for c in cand.columns}
    return [(b.lower(), b, cand_by_lower[b.lower()]) for b in base.columns if b.lower() in cand_by_lower]


def null_rate_drift(base: DataFrame, cand: DataFrame, tol: float = 2.0) -> DataFrame:
    """NULL rate of each shared column on both sides, within ``tol`` percentage points."""
    shared = shared_columns(base, cand)
    bt = side_totals(side_summary(base, None, [], [s[1] for s in shared]), [], [s[1] for s in shared], "b_")
    ct = side_totals(side_summary(cand, None, [], [s[2] for s in shared]), [], [s[2] for s in shared], "c_")
    rows = []
    for i, (name, _b, _c) in enumerate(shared):
        b, c = F.col(f"b_null{i}"), F.col(f"c_null{i}")
        both_empty = b.isNull() & c.isNull()
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                b.alias("base_null_pct"),
                c.alias("cand_null_pct"),
                (c - b).alias("diff_pp"),
                F.when(both_empty, F.lit(PASS)).otherwise(_diff_status(c - b, tol)).alias("status"),
            )
        )
    return bt.crossJoin(ct).select(F.inline(F.array(*rows)))


def distribution_drift(base: DataFrame, cand: DataFrame, column: str, tol: float = 3.0) -> DataFrame:
    """Share of each value on both sides (NULL is a value), within ``tol`` percentage points."""
    s = shares(side_summary(base, column, [], []), side_summary(cand, column, [], []))
    diff = F.col("cand_pct") - F.col("base_pct")
    return s.select("value", "base_pct", "cand_pct", diff.alias("diff_pp"), _diff_status(diff, tol).alias("status"))


def unexpected_values(base: DataFrame, cand: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` present in the candidate and absent from the base (NULL equals NULL)."""
    cand_counts = cand.groupBy(q(column).alias("value")).agg(F.count(F.lit(1)).alias("cand_rows"))
    base_values = base.select(q(column).alias("_base_value")).distinct()
    return cand_counts.join(base_values, cand_counts["value"].eqNullSafe(base_values["_base_value"]), "left_anti")


def differing_ranges(base: DataFrame, cand: DataFrame, key: str | list[str], parts: int = 4096, values: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides without the hash ranges of the key in which they hold the same rows.

    Put in front of ``key_reconciliation`` (or ``value_diff``, with the compared columns as ``values``) when few rows
    differ: each side is scanned twice, but only ranges with a difference are shuffled, and two equal tables shuffle one
    row for each range and task.  A range is known by its number of rows and the sum of their 64-bit hashes.  ``parts``
    also bounds the table of differing ranges that is broadcast.
    """
    keys = key_columns(key)
    part = F.pmod(F.xxhash64(*[q(k) for k in keys]), F.lit(parts)).alias("_range")
    row = F.xxhash64(*[F.struct(q(c).isNull(), q(c)) for c in [*keys, *(values or [])]]).cast("decimal(20,0)")
    sums = [df.groupBy(part).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(f"_{side}")) for side, df in (("base", base), ("cand", cand))]
    differ = F.broadcast(sums[0].join(sums[1], "_range", "full").where(~F.col("_base").eqNullSafe(F.col("_cand"))).select("_range"))
    return tuple(df.withColumn("_range", part).join(differ, "_range", "left_semi").drop("_range") for df in (base, cand))


def key_reconciliation(base: DataFrame, cand: DataFrame, key: str | list[str]) -> DataFrame:
    """Keys whose row counts differ: missing from the candidate, extra in it, or a different count."""
    keys = key_columns(key)
    b = base.groupBy(*[q(k).alias(f"_b{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("base_rows"))
    c = cand.groupBy(*[q(k).alias(f"_c{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("cand_rows"))
    joined = b.join(c, reduce(Column.__and__, [b[f"_b{i}"].eqNullSafe(c[f"_c{i}"]) for i in range(len(keys))]), "full_outer")
    base_rows = F.coalesce(F.col("base_rows"), F.lit(0)).cast("bigint")
    cand_rows = F.coalesce(F.col("cand_rows"), F.lit(0)).cast("bigint")
    state = (
        F.when(cand_rows == 0, F.lit("MISSING_IN_CAND"))
        .when(base_rows == 0, F.lit("EXTRA_IN_CAND"))
        .otherwise(F.lit("COUNT_DIFFERS"))
    )
    return (
        joined.select(*[F.coalesce(f"_b{i}", f"_c{i}").alias(k) for i, k in enumerate(keys)], base_rows.alias("base_rows"), cand_rows.alias("cand_rows"))
        .where(F.col("base_rows") != F.col("cand_rows"))
        .withColumn("state", state)
    )


def value_diff(base: DataFrame, cand: DataFrame, key: list[str], ignore: list[str] | None = None) -> DataFrame:
    """Keys that are not the same on both sides, with the reason and the columns that differ.

    Columns on both sides are compared, except the key and ``ignore``.  Numbers compare by value whatever their decimal
    type, and NULL equals NULL.  Rows of one side that agree in all of that count once; a key with several different
    rows on a side is AMBIGUOUS.  A key is summed up by its least and greatest row of each side, so that rows of a hot
    key are combined before the shuffle.
    """
    skip = {c.lower() for c in [*key, *(ignore or [])]}
    names = sorted(b for lower, b, _c in shared_columns(base, cand) if lower not in skip)

    def side(df: DataFrame, is_base: bool) -> DataFrame:
        return df.select(*[q(c).alias(c) for c in [*key, *names]], F.lit(is_base).alias("_is_base"))

    row = F.struct(*[q(c) for c in names]) if names else F.struct(F.lit(0))
    in_base, in_cand = F.when(F.col("_is_base"), row), F.when(~F.col("_is_base"), row)
    per_key = side(base, True).unionByName(side(cand, False)).groupBy(*[q(k) for k in key]).agg(
        F.min(in_base).alias("_b"), F.max(in_base).alias("_b_last"), F.min(in_cand).alias("_c"), F.max(in_cand).alias("_c_last")
    )
    changed = F.array_compact(F.array(*[F.when(~F.col("_b")[c].eqNullSafe(F.col("_c")[c]), F.lit(c)) for c in names]))
    state = (
        F.when(F.col("_c").isNull(), "MISSING_IN_CAND")
        .when(F.col("_b").isNull(), "EXTRA_IN_CAND")
        .when((F.col("_b") != F.col("_b_last")) | (F.col("_c") != F.col("_c_last")), "AMBIGUOUS")
        .when(F.col("_b") != F.col("_c"), "CHANGED")
    )
    return per_key.withColumn("state", state).where("state IS NOT NULL").select(
        *[q(k) for k in key], "state", F.when(F.col("state") == "CHANGED", changed).alias("changed_columns")
    )


def _check_row(table_name: str, check_name: Column | str, column_name: Column | str | None, observed: Column,
               expected: Column, tolerance: Column | float | None, status: Column, detail: Column | str | None) -> Column:

    def lit(v, t: str) -> Column:
        return v if isinstance(v, Column) else F.lit(v).cast(t)

    return F.struct(
        F.lit(table_name).cast("string").alias("table_name"),
        lit(check_name, "string").alias("check_name"),
        lit(column_name, "string").alias("column_name"),
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        lit(tolerance, "double").alias("tolerance"),
        status.alias("status"),
        lit(detail, "string").alias("detail"),
    )


def _empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CHECK_RESULTS_SCHEMA)


def compare_environments(base: DataFrame, cand: DataFrame, table_name: str, category: str = "status",
                         measures: list[Measure] | None = None, row_tol: float = 0.01, share_tol: float = 3.0) -> DataFrame:
    """Side-by-side checks: row count, column count, each aggregate and each category share.

    ``expected`` is the base value and ``observed`` the candidate's.  Each side
    is scanned once, eagerly, into a checkpointed grouped summary.
    """
    measures = measures or flight_measures()
    bs = side_summary(base, category, measures, []).checkpoint()
    cs = side_summary(cand, category, measures, []).checkpoint()
    totals = side_totals(bs, measures, [], "b_").crossJoin(side_totals(cs, measures, [], "c_"))
    n_base, n_cand = len(base.columns), len(cand.columns)
    rows = [
        _check_row(table_name, "row_count", None, F.col("c_rows"), F.col("b_rows"), row_tol,
                   count_rule(F.col("b_rows"), F.col("c_rows"), row_tol), "candidate rows against base rows"),
        _check_row(table_name, "column_count", None, F.lit(n_cand), F.lit(n_base), 0.0,
                   F.lit(PASS if n_base == n_cand else FAIL), "candidate columns against base columns"),
    ]
    for i, m in enumerate(measures):
        b, c = F.col(f"b_m{i}"), F.col(f"c_m{i}")
        rows.append(_check_row(table_name, f"aggregate:{m.name}", None, c, b, float(m.tolerance),
                               measure_status(b, c, m.tolerance, m.absolute),
                               "absolute points" if m.absolute else "relative difference"))
    fixed = totals.select(F.inline(F.array(*rows)))
    s = shares(bs, cs)
    share_rows = s.select(
        F.inline(F.array(_check_row(table_name, "status_share", F.col("value"), F.col("cand_pct"), F.col("base_pct"),
                                    share_tol, _diff_status(F.col("cand_pct") - F.col("base_pct"), share_tol),
                                    "share in percent")))
    )
    return fixed.unionByName(share_rows)


def regression_suite(spark: SparkSession, base: DataFrame, cand: DataFrame, table_name: str, category: str = "status",
                     row_tol: float = 0.01, null_tol: float = 2.0, share_tol: float = 3.0) -> DataFrame:
    """Pre-release assertions: schema, row count, NULL rates, category shares, unexpected values.

    A table compared with itself yields only PASS rows.
    """
    shared = shared_columns(base, cand)
    bs = side_summary(base, category, [], [s[1] for s in shared]).checkpoint()
    cs = side_summary(cand, category, [], [s[2] for s in shared]).checkpoint()
    totals = side_totals(bs, [], [s[1] for s in shared], "b_").crossJoin(side_totals(cs, [], [s[2] for s in shared], "c_"))
    rows = [
        _check_row(table_name, "row_count", None, F.col("c_rows"), F.col("b_rows"), row_tol,
                   count_rule(F.col("b_rows"), F.col("c_rows"), row_tol), "candidate rows against base rows")
    ]
    for i, (name, _b, _c) in enumerate(shared):
        b, c = F.col(f"b_null{i}"), F.col(f"c_null{i}")
        status = F.when(b.isNull() & c.isNull(), F.lit(PASS)).otherwise(_diff_status(c - b, null_tol))
        rows.append(_check_row(table_name, "null_rate", name, c, b, null_tol, status, "NULL percent"))
    parts = [totals.select(F.inline(F.array(*rows)))]
    diff = schema_diff_rows(base, cand)
    if diff:
        schema_rows = [
            (table_name, f"schema:{change}", name, None, None, None, FAIL, f"base {bt}, candidate {ct}")
            for name, bt, ct, change in diff
        ]
        parts.insert(0, spark.createDataFrame(schema_rows, CHECK_RESULTS_SCHEMA))
    s = shares(bs, cs)
    parts.append(
        s.select(F.inline(F.array(_check_row(table_name, f"{category}_share", F.col("value"), F.col("cand_pct"),
                                             F.col("base_pct"), share_tol,
                                             _diff_status(F.col("cand_pct") - F.col("base_pct"), share_tol),
                                             "share in percent"))))
    )
    unexpected = s.where(F.col("base_rows") == 0)
    parts.append(
        unexpected.select(F.inline(F.array(_check_row(table_name, "unexpected_value", F.col("value"),
                                                      F.col("cand_rows"), F.lit(None), None, F.lit(FAIL),
                                                      "value absent from base"))))
    )
    return reduce(DataFrame.unionByName, parts)
