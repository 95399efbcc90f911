"""Whole-table metrics recomputed when new data arrives, and whole-table duplicate counts on a stream.

``monitor_on_change`` keeps what each micro-batch adds to each metric (NULL counts, newest timestamp, rows for each key)
in a table partitioned by batch and binding, and the totals after each batch.  A replayed batch overwrites its own
partitions, so it is harmless.  A batch adds to the totals of the batch before.  Which of its keys are new is looked up in
a snapshot of all keys, of which only the parts with such keys are read, and in the batches since that snapshot.

``duplicate_monitor`` keeps the row count of each key in Spark's state store (the checkpoint) and adds to its totals what the
keys of a batch change.  The counts of many keys form one state, so that a large batch does not call Python once for each key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tablegate.functions.checks import q
from tablegate.functions.columns import ts_lit
from tablegate.operators.metrics import METRIC_RESULTS_SCHEMA, null_count, resolve_binding
from tablegate.streaming.common import file_stream, latest_batch, overwrite_batch, run_available, table_exists

PARTS_DDL = "key string, n bigint, newest timestamp_ntz, batch_id bigint, binding string"


def _identity(binding) -> str:
    """Names what a binding measures, so that a changed one starts over and the order of bindings does not matter."""
    fields = [binding.binding_id, binding.metric_name, binding.column_name, binding.where_sql]
    return "b" + hashlib.md5(repr(fields).encode()).hexdigest()


def _parts(rows: DataFrame, bindings: list) -> DataFrame:
    """What the rows of each ``_batch`` add to each binding: one row without a key, and one for each key counted."""
    aggregates, by_key = [], []
    for b in bindings:
        metric, column, where = resolve_binding(rows, b)
        nulls = null_count(column, where) if metric == "NULL_COUNT" else F.lit(0)
        newest = F.max(column).cast("timestamp_ntz") if metric == "FRESHNESS" else F.lit(None).cast("timestamp_ntz")
        aggregates.append(F.struct(F.lit(None).cast("string").alias("key"), nulls.cast("bigint").alias("n"),
                                   newest.alias("newest"), F.lit(_identity(b)).alias("binding")))
        if metric == "DUPLICATE_COUNT":
            scope = column.isNotNull() if where is None else column.isNotNull() & where
            counted = rows.where(scope).groupBy(F.col("_batch").alias("batch_id"), column.cast("string").alias("key"))
            by_key.append(counted.agg(F.count(F.lit(1)).alias("n")).withColumn("binding", F.lit(_identity(b))))
    once = rows.groupBy(F.col("_batch").alias("batch_id")).agg(F.array(*aggregates).alias("_a")).select("batch_id", F.inline("_a"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [once, *by_key])


def _write_parts(parts: DataFrame, path: str) -> None:
    writer = parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id", "binding").parquet(path)


def _catch_up(spark: SparkSession, source: str, schema: StructType, bindings: list, state: str) -> None:
    """Measures new bindings over the files of earlier batches, in one pass over those files."""
    files = spark.read.parquet(f"{state}/files")
    have = spark.read.schema(PARTS_DDL).parquet(f"{state}/parts").select("batch_id", "binding").distinct()
    wanted = spark.createDataFrame([(_identity(b),) for b in bindings], "binding string")
    missing = files.select("batch_id").distinct().crossJoin(wanted).join(have, ["batch_id", "binding"], "left_anti")
    names = {r.binding for r in missing.select("binding").distinct().collect()}
    if names:
        rows = spark.read.schema(schema).parquet(source).select("*", F.col("_metadata.file_path").alias("_file"))
        older = rows.join(files.select(F.col("file").alias("_file"), F.col("batch_id").alias("_batch")), "_file")
        parts = _parts(older, [b for b in bindings if _identity(b) in names])
        _write_parts(parts.join(missing, ["batch_id", "binding"], "left_semi"), f"{state}/parts")


# Keys of a snapshot are split by hash, so that a batch reads the parts with its own keys only.
KEY_PARTS = 256
# So many batches after a snapshot, the keys since are folded into a new one.
FOLD_AFTER = 16

TOTALS_DDL = "binding string, n bigint, keys bigint, newest timestamp_ntz, snapshot bigint"


def _seen_keys(session: SparkSession, state: str, known: dict, batch_id: int, parts: list[int] | None = None) -> DataFrame:
    """Columns ``binding, key``: all keys of earlier batches, from snapshots and the batches since; from ``parts`` only, if given."""
    since = session.createDataFrame([(b, r.snapshot) for b, r in known.items()], "binding string, snapshot bigint")
    newer = session.read.schema(PARTS_DDL).parquet(f"{state}/parts").where((F.col("batch_id") < batch_id) & F.col("key").isNotNull())
    found = newer.join(F.broadcast(since), "binding").where("batch_id > snapshot").select("binding", "key")
    for snapshot in sorted({r.snapshot for r in known.values() if r.snapshot >= 0}):
        folded = session.read.schema("key string, binding string, part int").parquet(f"{state}/keys-{snapshot}")
        folded = folded.where(F.col("binding").isin([b for b, r in known.items() if r.snapshot == snapshot]))
        found = found.union((folded if parts is None else folded.where(F.col("part").isin(parts))).select("binding", "key"))
    return found


def _add_to_totals(session: SparkSession, state: str, names: list[str], batch_id: int) -> DataFrame:
    """Whole-table ``n``, ``keys`` and ``newest`` of each binding after a batch whose parts are written."""
    parts = session.read.schema(PARTS_DDL).parquet(f"{state}/parts").where(F.col("binding").isin(names) & (F.col("batch_id") <= batch_id))
    known = {}
    if table_exists(session, f"{state}/totals"):
        earlier = session.read.schema(f"{TOTALS_DDL}, batch_id bigint").parquet(f"{state}/totals").where(F.col("batch_id") < batch_id)
        latest = earlier.agg(F.max("batch_id")).first()[0]
        known = {r.binding: r for r in earlier.where(F.col("batch_id") == latest).collect() if r.binding in names}
    measures = [F.sum("n").alias("n"), F.max("newest").alias("newest")]
    new = [b for b in names if b not in known]
    counted = parts.where(F.col("binding").isin(new)).groupBy("binding", "key").agg(*measures)
    rows = [(r.binding, r.n, r["keys"], r.newest, -1) for r in counted.groupBy("binding").agg(*measures, F.count("key").alias("keys")).collect()]
    part = F.pmod(F.xxhash64("key"), F.lit(KEY_PARTS)).cast("int").alias("part")
    if known:
        batch = parts.where((F.col("batch_id") == batch_id) & F.col("binding").isin(list(known)))
        arrived = batch.where("key IS NOT NULL").select("binding", "key", part)
        touched = [r.part for r in arrived.select("part").distinct().collect()]
        unseen = arrived.join(_seen_keys(session, state, known, batch_id, touched), ["binding", "key"], "left_anti")
        keys = {r.binding: r["count"] for r in unseen.groupBy("binding").count().collect()}
        added = {r.binding: r for r in batch.groupBy("binding").agg(*measures).collect()}
        for binding, old in known.items():
            r = added.get(binding, Row(n=0, newest=None))  # a file without rows adds nothing
            newest = max((t for t in (old.newest, r.newest) if t), default=None)
            rows.append((binding, old.n + r.n, old["keys"] + keys.get(binding, 0), newest, old.snapshot))
    if batch_id % FOLD_AFTER == FOLD_AFTER - 1:
        whole = {r[0]: Row(snapshot=r[4]) for r in rows}
        folded = _seen_keys(session, state, whole, batch_id + 1).distinct().select("binding", "key", part)
        folded.repartition("binding", "part").write.mode("overwrite").partitionBy("binding", "part").parquet(f"{state}/keys-{batch_id}")
        rows = [(*r[:4], batch_id) for r in rows]
    totals = session.createDataFrame(rows, TOTALS_DDL)
    overwrite_batch(totals, f"{state}/totals", batch_id)
    return totals


def monitor_on_change(spark: SparkSession, source: str, schema: StructType, bindings: list, table_name: str,
                      as_of, state: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process newly arrived files and append whole-table results for ``bindings`` per batch.

    ``bindings`` are configuration rows (``binding_id, metric_name, column_name, where_sql``) of one table; they may be
    reordered, added, changed or removed between runs.  One that cannot be evaluated gives NULL.  Results go to
    ``{state}/metric_results``.
    """
    blank = spark.createDataFrame([], schema)
    valid = [b for b in bindings if resolve_binding(blank, b)]
    config = spark.createDataFrame(
        [(_identity(b), b.binding_id, table_name, b.metric_name, b.column_name) for b in bindings],
        "binding string, binding_id string, table_name string, metric_name string, column_name string",
    )
    if valid and table_exists(spark, f"{state}/parts"):
        _catch_up(spark, source, schema, valid, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals = session.createDataFrame([], "binding string, n bigint, keys bigint, newest timestamp_ntz")
        if valid:
            _write_parts(_parts(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), valid), f"{state}/parts")
            overwrite_batch(batch.select(F.col("_file").alias("file")).distinct(), f"{state}/files", batch_id)
            totals = _add_to_totals(session, state, [_identity(b) for b in valid], batch_id)
        metric = F.upper(F.trim("metric_name"))
        value = F.when(metric == "FRESHNESS", F.timestamp_diff("SECOND", F.col("newest"), ts_lit(as_of))).otherwise(F.col("n") - F.col("keys"))
        results = config.join(totals, "binding", "left").select(
            "binding_id", "table_name", "metric_name", "column_name", ts_lit(as_of).alias("measured_at"), value.cast("double").alias("value")
        )
        overwrite_batch(results, f"{state}/metric_results", batch_id)

    stream = file_stream(spark, source, schema, max_files_per_trigger).select("*", F.col("_metadata.file_path").alias("_file"))
    run_available(stream.writeStream.foreachBatch(process), checkpoint)


def latest_results(spark: SparkSession, state: str) -> DataFrame:
    """The result of each binding in the newest batch written by ``monitor_on_change``."""
    return latest_batch(spark, f"{state}/metric_results").select("binding_id", "metric_name", "value")


def all_results(spark: SparkSession, state: str) -> DataFrame:
    """Every appended result, with its batch id, in the metric results layout."""
    df = spark.read.parquet(f"{state}/metric_results")
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in METRIC_RESULTS_SCHEMA.fields])


def _counted(key: str):
    """Counts the rows of each key in a batch, so that a frequent key sends few rows to the task that keeps its state."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).group_by(key).aggregate([([], "count_all")])
            yield from rows.select([key, "count_all"]).rename_columns([key, "n"]).to_batches()

    return counted


# Keys are dealt to so many groups by hash; the counts of a group are kept together.  A checkpoint holds for one number only.
KEY_GROUPS = 4096
COUNTS = pa.schema([("key", pa.string()), ("n", pa.int64())])


def _totals(counts: pa.Table) -> np.ndarray:
    """Rows, surplus rows and repeated keys of a table with one row for each key."""
    present = counts.column("n").filter(pc.is_valid(counts.column("key"))).to_numpy()
    return np.array([pc.sum(counts.column("n")).as_py() or 0, present.sum() - len(present), np.count_nonzero(present > 1)], np.int64)


def _add_rows(group: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds the rows that arrived to the counts of a group of keys; what that changes in the totals of the table."""
    before = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else COUNTS.empty_table()
    new = [pa.Table.from_pandas(rows[COUNTS.names], COUNTS, preserve_index=False) for rows in arrived]
    after = pa.concat_tables([before, *new]).group_by("key").aggregate([("n", "sum")]).select(["key", "n_sum"]).rename_columns(COUNTS.names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, COUNTS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(after)
    state.update((sink.getvalue().to_pybytes(),))
    yield pd.DataFrame([_totals(after) - _totals(before)], columns=["rows", "surplus_rows", "repeated_keys"])


DUPLICATES_DDL = "rows bigint, surplus_rows bigint, repeated_keys bigint"


def duplicate_monitor(spark: SparkSession, source: str, schema: StructType, key: str, state: str, checkpoint: str) -> None:
    """Whole-table rows, surplus rows and repeated keys of ``key`` over a file stream.

    The count of each key lives in the streaming state store.  A trigger touches only the groups of keys in which rows
    arrived; what they change is added to the totals of the batch before and written as this batch's partition.
    """
    keys = file_stream(spark, source, schema).select(q(key).cast("string").alias("key"))
    counts = keys.mapInArrow(_counted("key"), "key string, n bigint")
    grouped = counts.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)))
    changes = grouped.groupBy("group").applyInPandasWithState(_add_rows, DUPLICATES_DDL, "counts binary", "update", GroupStateTimeout.NoTimeout)
    names = ["rows", "surplus_rows", "repeated_keys"]

    def process(batch: DataFrame, batch_id: int) -> None:
        session, path = batch.sparkSession, f"{state}/summary"
        totals = [0, 0, 0]
        if batch_id > 0 and table_exists(session, path):
            earlier = session.read.parquet(path).where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max(F.struct("batch_id", *names)).alias("last")).first().last
            totals = [last[n] for n in names] if last else totals
        added = batch.agg(*[(F.coalesce(F.sum(n), F.lit(0)) + F.lit(t)).cast("bigint").alias(n) for n, t in zip(names, totals)])
        overwrite_batch(added, path, batch_id)

    run_available(changes.writeStream.outputMode("update").foreachBatch(process), checkpoint)


def duplicate_summary(spark: SparkSession, state: str) -> DataFrame:
    """The newest whole-table duplicate summary written by ``duplicate_monitor``."""
    return latest_batch(spark, f"{state}/summary")
