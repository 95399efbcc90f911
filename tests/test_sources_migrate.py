"""Scans, catalogs, typed writes, versioned migrations, promotion and the setup job."""

import pytest
from pyspark.sql import functions as F

from tablegate.operators import migrate, release
from tablegate.plans import migrate as migrate_plans
from tablegate.plans import sources as plans
from tablegate.sources.store import TableStore
from tests.conftest import assert_matches_sql

CASES = [
    (plans.load_table, plans.LOAD_TABLE_SQL),
    (plans.preview_table, plans.PREVIEW_TABLE_SQL),
    (plans.table_inventory, plans.TABLE_INVENTORY_SQL),
    (plans.replace_table, plans.REPLACE_TABLE_SQL),
    (migrate_plans.backfill_column, migrate_plans.BACKFILL_COLUMN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_load_table_keeps_declared_types(spark, sf001):
    df = plans.load_table(spark, sf001)
    types = dict(df.dtypes)
    assert types["scheduled_departure"] == "timestamp_ntz" and types["delay_minutes"] == "int"


def test_column_catalog(spark, sf001):
    rows = plans.column_catalog(spark, sf001).collect()
    by_key = {(r.table_schema, r.table_name, r.column_name): r for r in rows}
    assert by_key[("sales", "reservations", "ticket_price")].data_type == "decimal(10,2)"
    assert by_key[("ops", "flights", "load_date")].ordinal == 14
    assert by_key[("uat", "flights", "status")].data_type == "string"
    assert len([r for r in rows if r.table_name == "routes"]) == 5


def test_replace_table_replaces_earlier_content(spark):
    store = TableStore.isolated(spark)
    from tablegate.sources.tables import ddl_schema, replace_table

    schema = ddl_schema("k bigint, v string")
    replace_table(store, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "s.t", schema)
    out = replace_table(store, spark.createDataFrame([(3, "c")], "k int, v string"), "s.t", schema)
    assert [tuple(r) for r in out.collect()] == [(3, "c")]
    assert dict(out.dtypes)["k"] == "bigint"
    assert store.read_version("s.t", 1).count() == 2


def test_retire_is_refused_while_referenced(spark, sf0001):
    found = {r.column_name: r for r in migrate_plans.retire_column(spark, sf0001).collect()}
    refused, retired = found["flight_id"], found["delay_minutes"]
    assert refused.remaining_references > 0 and not refused.dropped
    assert refused.views_repointed == refused.bindings_moved == retired.remaining_references == 0
    assert retired.views_repointed > 0 and retired.dropped


def test_refused_retirement_writes_nothing(spark):
    store = small_estate(spark, ["SELECT k FROM ops.t"])
    before = [store.versions(n) for n in ("ops.t", "ops.o", "ops.b")]
    out = migrate.retire_column(store, "ops.t", "k", "ops.o", "ops.b").first()  # no column to repoint the view to
    assert (out.remaining_references, out.dropped) == (1, False)
    assert [store.versions(n) for n in ("ops.t", "ops.o", "ops.b")] == before


def test_retire_drops_when_unreferenced(spark):
    store = TableStore.isolated(spark)
    store.publish("ops.t", store.write_version("ops.t", spark.createDataFrame([(1, 2)], "a int, b int")))
    # Object definitions and bindings made up for the test.
    objs = spark.createDataFrame([("x.v", "VIEW", "SELECT b FROM ops.t")], "object_name string, object_type string, definition string")
    binds = spark.createDataFrame([("B1", "ops.t", "NULL_COUNT", " A ", None, "x")],
                                  "binding_id string, table_name string, metric_name string, column_name string, where_sql string, schedule string")
    store.publish("ops.objs", store.write_version("ops.objs", objs))
    store.publish("ops.binds", store.write_version("ops.binds", binds))
    out = migrate.retire_column(store, "ops.t", "a", "ops.objs", "ops.binds", replacement="c").first()
    assert (out.remaining_references, out.bindings_moved, out.dropped) == (0, 1, True)
    assert store.read("ops.t").columns == ["b"]
    assert store.read("ops.binds").first().column_name == "c"
    assert store.read_version("ops.t", 1).columns == ["a", "b"]


def test_rename_finishes_on_the_whole_estate(spark, sf0001):
    log = [(r.step, r.state) for r in migrate_plans.column_rename_migration(spark, sf0001).collect()]
    assert sorted(log) == [(s, "DONE") for s in ("BACKFILL", "RETIRE", "UPDATE_REFERENCES", "VALIDATE")]


def small_estate(spark, definitions):
    """A store with a table, its references and one binding, all made up for the test."""
    store = TableStore.isolated(spark)
    objects = spark.createDataFrame([(f"x.o{i}", "VIEW", d) for i, d in enumerate(definitions)], "object_name string, object_type string, definition string")
    binding = spark.createDataFrame([("B1", "ops.t", "k")], "binding_id string, table_name string, column_name string")
    for name, df in (("ops.t", spark.createDataFrame([(1,), (None,)], "k int")), ("ops.o", objects), ("ops.b", binding)):
        store.publish(name, store.write_version(name, df))
    return store


@pytest.mark.parametrize("writes", range(0, 14, 2))
def test_rename_resumes_after_any_write(spark, monkeypatch, writes):
    """The job stops after so many writes to the store; the next run finishes it."""
    store = small_estate(spark, ["SELECT t.k, u.k AS x FROM ops.t t JOIN ops.u u USING (k)"])
    args = (store, "ops.t", "k", "n", "ops.o", "ops.b")
    done = []

    def counted(write):
        def run(*a, **b):
            if len(done) == writes:
                raise InterruptedError
            done.append(write(*a, **b))
            return done[-1]

        return run

    with monkeypatch.context() as stopped:
        for name in ("publish", "append", "write_version"):
            stopped.setattr(store, name, counted(getattr(store, name)))
        with pytest.raises(InterruptedError):
            migrate.column_rename_migration(*args)
    log = [(r.step, r.state) for r in migrate.column_rename_migration(*args).collect()]
    assert sorted(log) == [(s, "DONE") for s in ("BACKFILL", "RETIRE", "UPDATE_REFERENCES", "VALIDATE")]
    assert store.read("ops.t").columns == ["n"] and store.read("ops.b").first().column_name == "n"
    assert store.read("ops.o").first().definition == "SELECT t.n AS k, u.k AS x FROM ops.t t JOIN ops.u u ON t.n = u.k"


def test_failed_validation_stops_migration(spark, monkeypatch):
    store = small_estate(spark, ["SELECT k FROM ops.t"])

    def broken(store, name, old, new):
        store.publish(name, store.write_version(name, store.read(name).withColumn(new, F.lit(5))))

    monkeypatch.setattr(migrate, "backfill_column", broken)
    log = migrate.column_rename_migration(store, "ops.t", "k", "n", "ops.o", "ops.b").collect()
    assert {(r.step, r.state) for r in log} == {("BACKFILL", "DONE"), ("VALIDATE", "FAILED")}
    assert store.read("ops.t").columns == ["k", "n"]


def test_source_data_and_columns_are_protected(spark, tmp_path):
    path = str(tmp_path / "source")
    spark.createDataFrame([(1, 2)], "a int, b int").write.parquet(path)
    store = TableStore.isolated(spark)
    store.publish("ops.t", store.register_version("ops.t", path))
    store.append("ops.t", spark.createDataFrame([(3, 4)], "a int, b int"))
    assert store.read("ops.t").count() == 2 and spark.read.parquet(path).count() == 1
    with pytest.raises(ValueError):
        migrate.backfill_column(store, "ops.t", "a", "B")


def test_promotion_publishes_what_passes(spark):
    store = TableStore.isolated(spark)
    store.publish("ops.t", store.write_version("ops.t", spark.createDataFrame([(1,)], "a int")))
    checks = lambda df: df.select(F.lit("PASS").alias("status"))
    out = migrate.gated_promotion(store, "ops.t", spark.createDataFrame([(7,), (8,)], "a int"), checks).first()
    assert out.published and out.published_rows == 2 and store.read("ops.t").count() == 2


def test_promotion_stops_at_each_kind_of_check(spark):
    store = TableStore.isolated(spark)
    store.publish("ops.t", store.write_version("ops.t", spark.createDataFrame([(1, 1)], "a int, b int")))
    passed = lambda df: df.select(F.lit("PASS").alias("status"))
    for rows, failed in (([(1, 5), (2, -1)], 1), ([(1, 5), (1, 6)], 1), ([(1, None), (1, -1)], 3), ([(1, 5), (2, 6), (3, 7)], 0)):
        candidate = spark.createDataFrame(rows, "a int, b int")
        checklist = [c for c in release.release_checks(candidate, "2026-06-01", required=[("b", "always", None)]) if c.check_name != "freshness"]
        out = migrate.gated_promotion(store, "ops.t", candidate, passed, checklist).first()
        assert tuple(out) == (len(rows), failed, failed == 0, 1 if failed else len(rows))


def test_gated_promotion_keeps_production(spark, sf001):
    out = migrate_plans.gated_promotion(spark, sf001).first()
    flights = spark.read.parquet(f"{sf001}/flights.parquet").count()
    uat = spark.read.parquet(f"{sf001}/flights_uat.parquet").count()
    assert out.candidate_rows == uat and out.failed_checks > 0
    assert out.published is False and out.published_rows == flights


def test_build_reference_tables(spark, sf001):
    rows = {(r.table_schema, r.table_name): r.row_count for r in plans.build_reference_tables(spark, sf001).collect()}
    assert rows == {
        ("ops", "flights"): 10_050, ("sales", "reservations"): 25_000, ("loyalty", "members"): 5_000,
        ("uat", "flights"): 9_500, ("ops", "routes"): 30,
    }
