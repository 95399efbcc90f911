"""Column rename and drop as phased, resumable migrations over versioned tables.

Phases: backfill the new column (new version), validate it, update the
references and metric bindings, then retire the old column -- refused while
any object still references it.  Each phase writes a new version and leaves
the previous one readable; progress is recorded so a stopped run resumes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.checks import FAIL, PASS, Check, always_pass, q, run_checks, watch_checks
from tablegate.functions.sqlscope import scoped_rename
from tablegate.operators import impact
from tablegate.sources.store import TableStore


def backfill_column(store: TableStore, name: str, old: str, new: str) -> DataFrame:
    """Add ``new`` filled from ``old`` as a new published version of ``name``; returns it.

    A column that exists already is never overwritten.
    """
    current = store.read(name)
    if new.lower() in (c.lower() for c in current.columns):
        raise ValueError(f"{name} already has a column {new}")
    version = store.write_version(name, current.withColumn(new, q(old)))
    store.publish(name, version)
    return store.read(name)


def validate_backfill(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rows, rows where ``old`` and ``new`` differ (NULL-safe) and PASS iff none differ."""
    wide = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~q(old).eqNullSafe(q(new))).alias("mismatches"))
    return wide.withColumn("status", F.when(F.col("mismatches") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))


def rename_definitions(objects: DataFrame, table: str, old: str, new: str, columns: list[str]) -> DataFrame:
    """The definitions that a rename of ``table.old`` changes: ``object_name, object_type, renamed_mentions, new_definition``.

    The new text works on the renamed table and returns what the old one returned, under the same column names.  A star
    over the table counts as a change without mentions.  ``columns`` are the table's columns before the rename, in order.
    """
    found = objects.withColumn("_renamed", scoped_rename(F.col("definition"), table, old, new, columns))
    return found.where("_renamed.mentions > 0 OR _renamed.starred").select(
        "object_name", "object_type", F.col("_renamed.mentions").alias("renamed_mentions"), F.col("_renamed.definition").alias("new_definition")
    )


def rewrite_references(objects: DataFrame, table: str, old: str, new: str, columns: list[str], only: Column | None = None) -> DataFrame:
    """All objects, with ``table.old`` renamed to ``new`` in the definitions that ``only`` admits (all by default)."""
    renamed = scoped_rename(F.col("definition") if only is None else F.when(only, F.col("definition")), table, old, new, columns)
    return objects.withColumn("definition", F.coalesce(renamed["definition"], F.col("definition")))


def move_bindings(bindings: DataFrame, table: str, column: str, replacement: str | None) -> DataFrame:
    """Repoint bindings on ``table.column`` (case and spaces ignored) to ``replacement``, or remove them."""
    on_column = _on_column(table, column)
    if replacement is None:
        return bindings.where(~on_column)
    return bindings.withColumn("column_name", F.when(on_column, F.lit(replacement)).otherwise(F.col("column_name")))


def _on_column(name: str, column: str) -> Column:
    return (F.col("table_name") == name) & (F.lower(F.trim(F.col("column_name"))) == column.lower())


RETIRED_DDL = "table_name string, column_name string, remaining_references bigint, views_repointed bigint, bindings_moved bigint, dropped boolean"


def retire_column(store: TableStore, name: str, column: str, objects: str, bindings: str, replacement: str | None = None) -> DataFrame:
    """Drop ``column`` from ``name`` once only views reference it; repoint them and move or remove its metric bindings.

    ``objects`` and ``bindings`` name versioned tables of the same store.  Objects other than views that name the column
    must be changed by their owners first: while any remains, or while views do and there is no ``replacement``, the call
    is refused before anything is written.  Readers of ``*`` are no references.
    """
    spark = store.spark
    is_view = F.col("object_type") == "VIEW" if replacement else F.lit(False)
    refs = impact.find_references(store.read(objects), name, column).where("column_mentions > 0")
    remaining, views = refs.agg(F.count_if(~is_view), F.count_if(is_view)).first()
    if remaining:
        return spark.createDataFrame([(name, column, remaining, 0, 0, False)], RETIRED_DDL)
    columns = [c for c in store.read(name).columns if c != replacement]
    if views:
        repointed = rewrite_references(store.read(objects), name, column, replacement, columns, only=is_view)
        store.publish(objects, store.write_version(objects, repointed))
    moved = _drop_column(store, name, column, bindings, replacement)
    return spark.createDataFrame([(name, column, 0, views, moved, True)], RETIRED_DDL)


def _drop_column(store: TableStore, name: str, column: str, bindings: str, replacement: str | None) -> int:
    """Moves the bindings, then drops the column; returns how many bindings moved.  Steps done before are skipped."""
    current = store.read(bindings)
    on_column = current.where(_on_column(name, column)).count()
    if on_column:
        store.publish(bindings, store.write_version(bindings, move_bindings(current, name, column, replacement)))
    if column in store.read(name).columns:
        store.publish(name, store.write_version(name, store.read(name).drop(column)))
    return on_column if replacement else 0


PROGRESS_DDL = "step string, state string, detail string, finished_at timestamp_ntz"


def _done_steps(store: TableStore, progress: str) -> dict[str, str]:
    if store.current_version(progress) is None:
        return {}
    return {r.step: r.detail for r in store.read(progress).where(F.col("state") == "DONE").collect()}


def _record(store: TableStore, progress: str, step: str, state: str, detail: str) -> None:
    spark = store.spark
    row = spark.createDataFrame([(step, state, detail, _dt.datetime.now())], PROGRESS_DDL)
    if store.current_version(progress) is None:
        store.publish(progress, store.write_version(progress, row))
    else:
        store.append(progress, row)


def column_rename_migration(store: TableStore, name: str, old: str, new: str, objects: str, bindings: str,
                            progress: str | None = None) -> DataFrame:
    """Rename ``old`` to ``new`` in four recorded phases; a rerun continues where the last one stopped.

    1. backfill ``new`` from ``old``; 2. validate (stop on any mismatch); 3. rewrite every definition that means the
    column or reads it by a star; 4. move the bindings and drop ``old``, refused while a definition still means it.  A
    phase that wrote its result but was stopped before its log entry finds the result and goes on.  Returns the log.
    """
    progress = progress or f"{name}__migration"
    done = _done_steps(store, progress)
    if "BACKFILL" not in done:
        if new not in store.read(name).columns:
            backfill_column(store, name, old, new)
        _record(store, progress, "BACKFILL", "DONE", f"version {store.current_version(name)}")
    if "VALIDATE" not in done:
        check = validate_backfill(store.read(name), old, new).first()
        if check.status != PASS:
            _record(store, progress, "VALIDATE", "FAILED", f"{check.mismatches} mismatches")
            return store.read(progress)
        _record(store, progress, "VALIDATE", "DONE", f"{check.rows} rows, 0 mismatches")
    columns = [c for c in store.read(name).columns if c != new]
    if "UPDATE_REFERENCES" not in done:
        store.publish(objects, store.write_version(objects, rewrite_references(store.read(objects), name, old, new, columns)))
        _record(store, progress, "UPDATE_REFERENCES", "DONE", f"objects version {store.current_version(objects)}")
    if "RETIRE" not in done:
        remaining = rename_definitions(store.read(objects), name, old, new, columns).count()
        moved = 0 if remaining else _drop_column(store, name, old, bindings, new)
        _record(store, progress, "RETIRE", "REFUSED" if remaining else "DONE", f"{remaining} references remain, {moved} bindings moved")
    return store.read(progress)


def gated_promotion(store: TableStore, name: str, candidate: DataFrame, checks, checklist: list[Check] = ()) -> DataFrame:
    """Publish ``candidate`` as ``name`` only if ``checklist`` and ``checks`` find no FAIL row.

    The candidate is written as a staged version first.  Rows, NULLs, ranges and ages of the ``checklist`` are measured on
    the way; only its distinct counts read the staged version again, and no other columns than theirs.  ``checks`` receives
    the staged table and returns check results.  On a failure the published view keeps pointing at the previous version.
    """
    spark: SparkSession = store.spark
    rows_written = Check("rows_written", None, F.count(F.lit(1)), always_pass)
    watched, measured = watch_checks(candidate, name, [rows_written, *(c for c in checklist if not c.distinct)])
    staged_version = store.write_version(name, watched)
    staged = store.read_version(name, staged_version)
    seen = measured().collect()
    rows = next(r.observed for r in seen if r.check_name == "rows_written")
    results = checks(staged).select("status").union(run_checks(staged, name, [c for c in checklist if c.distinct]).select("status"))
    failed = sum(r.status == FAIL for r in seen) + results.where(F.col("status") == FAIL).count()
    published = failed == 0
    if published:
        store.publish(name, staged_version)
    published_rows = store.read(name).count() if store.current_version(name) is not None else 0
    return spark.createDataFrame(
        [(int(rows), int(failed), bool(published), int(published_rows))],
        "candidate_rows bigint, failed_checks bigint, published boolean, published_rows bigint",
    )
