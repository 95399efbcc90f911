"""Registered migration and promotion jobs over versioned copies of the airline tables.

Each run works in its own isolated store: the feed's files are registered as
version 1 without copying, so the source data is never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import migrate, regression, release
from tablegate.plans.quality import FLIGHT_NUMERIC, MONITOR_AS_OF
from tablegate.plans.release import flight_required_rules
from tablegate.sources.store import TableStore
from tablegate.sources.tables import read_table, table_path


def staged_estate(spark: SparkSession, folder: str, names: dict[str, str]) -> TableStore:
    """An isolated store with the given feed tables registered and published as version 1."""
    store = TableStore.isolated(spark)
    for qualified, file_name in names.items():
        store.publish(qualified, store.register_version(qualified, table_path(folder, file_name)))
    return store


ESTATE = {"ops.flights": "flights", "ops.object_definitions": "object_definitions", "ops.metric_bindings": "metric_bindings"}


def backfill_column(spark: SparkSession, folder: str) -> DataFrame:
    """First rename phase for flight_id -> flight_code: a new version with the new column filled."""
    store = staged_estate(spark, folder, {"ops.flights": "flights"})
    out = migrate.backfill_column(store, "ops.flights", "flight_id", "flight_code")
    return out.select("flight_id", "flight_code", "scheduled_departure", "load_date")


BACKFILL_COLUMN_SQL = "SELECT flight_id, flight_id AS flight_code, scheduled_departure, load_date FROM flights"


def rename_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every definition that renaming ops.flights.flight_id to flight_code changes, in its old and its new version.

    The new definitions are published as the next version of the estate's objects; the previous one stays readable.
    """
    store = staged_estate(spark, folder, {"ops.object_definitions": "object_definitions"})
    objects = store.read("ops.object_definitions")
    args = ("ops.flights", "flight_id", "flight_code", read_table(spark, folder, "flights").columns)
    version = store.write_version("ops.object_definitions", migrate.rewrite_references(objects, *args))
    changed = migrate.rename_definitions(store.read_version("ops.object_definitions", 1), *args)
    store.publish("ops.object_definitions", version)
    return changed


def retire_column(spark: SparkSession, folder: str) -> DataFrame:
    """Retire two columns of ops.flights in favour of copies under a new name, each from the same start.

    flight_id is refused, because jobs and tables still name it; delay_minutes is named by views only and goes.
    """
    found = []
    for column, replacement in (("flight_id", "flight_code"), ("delay_minutes", "delay_min")):
        store = staged_estate(spark, folder, ESTATE)
        store.publish("ops.flights", 1, computed={replacement: column})
        found.append(migrate.retire_column(store, "ops.flights", column, "ops.object_definitions", "ops.metric_bindings", replacement))
    return reduce(DataFrame.unionByName, found)


def column_rename_migration(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flight_id -> flight_code rename, run twice to show that a rerun resumes; the progress log."""
    store = staged_estate(spark, folder, ESTATE)
    args = ("ops.flights", "flight_id", "flight_code", "ops.object_definitions", "ops.metric_bindings")
    migrate.column_rename_migration(store, *args)
    return migrate.column_rename_migration(store, *args)


def gated_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the test copy of flights only if its release checks and regression suite pass."""
    store = staged_estate(spark, folder, {"ops.flights": "flights"})
    production = store.read_version("ops.flights", store.current_version("ops.flights"))
    candidate = spark.read.parquet(table_path(folder, "flights_uat"))

    def checks(staged: DataFrame) -> DataFrame:
        return regression.regression_suite(spark, production, staged, "flights")

    checklist = release.release_checks(candidate, MONITOR_AS_OF, required=flight_required_rules(), numeric=FLIGHT_NUMERIC)
    return migrate.gated_promotion(store, "ops.flights", candidate, checks, checklist)
