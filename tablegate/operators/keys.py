"""Keys of several columns and references between tables.

Rows are counted for each key first, so that a hot key is combined before the shuffle and joins see it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.checks import FAIL, PASS, key_is_whole, q


def composite_key_check(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """One row on whether ``key`` identifies the rows of a table; FAIL on surplus rows or NULL keys.

    ``conflicting_keys`` are repeated keys whose rows differ in some column; the other repeated keys only stand on copies
    of one row.  Rows with a NULL in the key count as ``null_keys`` and in nothing else.
    """
    keys, whole = [q(c) for c in key], key_is_whole(key)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    counts = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~whole, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(whole, F.col("_n") - 1)), F.lit(0)).alias("surplus_rows"),
        F.count_if(whole & (F.col("_n") > 1)).alias("repeated_keys"),
    )
    repeated = per_key.where(whole & (F.col("_n") > 1)).select(*keys)
    row = F.struct(*[q(c) for c in df.columns])
    conflicts = (
        df.join(repeated, key, "left_semi")
        .groupBy(*keys)
        .agg((F.min(row) != F.max(row)).alias("_differ"))
        .agg(F.count_if("_differ").alias("conflicting_keys"))
    )
    failed = (F.col("surplus_rows") > 0) | (F.col("null_keys") > 0)
    return counts.crossJoin(conflicts).select(
        F.lit(table_name).alias("table_name"), "row_count", "null_keys", "surplus_rows", "repeated_keys", "conflicting_keys",
        F.when(failed, FAIL).otherwise(PASS).alias("status"),
    )


def relationship_check(child: DataFrame, parent: DataFrame, columns: dict[str, str], child_table: str, parent_table: str) -> DataFrame:
    """One row on whether every reference of ``child`` exists in ``parent``; FAIL if one does not.

    ``columns`` maps the referring columns to the parent's.  Rows with a NULL in the reference refer to nothing and are
    left out, and repeated parent rows change nothing.
    """
    names = [f"_k{i}" for i in range(len(columns))]
    references = (
        child.where(key_is_whole(list(columns)))
        .groupBy(*[q(c).alias(n) for n, c in zip(names, columns)])
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = parent.select(*[q(c).alias(n) for n, c in zip(names, columns.values())]).distinct().withColumn("_known", F.lit(True))
    orphan = F.col("_known").isNull()
    return (
        references.join(known, names, "left")
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        )
        .select(
            F.lit(child_table).alias("child_table"), F.lit(parent_table).alias("parent_table"), "*",
            F.when(F.col("orphan_rows") > 0, FAIL).otherwise(PASS).alias("status"),
        )
    )
