"""Registered jobs for scanning, cataloguing, previewing and writing the airline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import generate as gen
from tablegate.sources import catalog, tables
from tablegate.sources.store import TableStore
from tablegate.sources.tables import AIRLINE_TABLES, MEMBERS_DDL, ddl_schema, read_table, table_path


def _named_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in AIRLINE_TABLES}


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of flights exactly as stored."""
    return tables.load_table(spark, table_path(folder, "flights"))


LOAD_TABLE_SQL = "SELECT * FROM flights"


def preview_table(spark: SparkSession, folder: str) -> DataFrame:
    """The first five flights by scheduled departure, flight id and load date."""
    order = [F.col("scheduled_departure").asc(), F.col("flight_id").asc(), F.col("load_date").asc()]
    return tables.preview_table(read_table(spark, folder, "flights"), order, n=5)


PREVIEW_TABLE_SQL = "SELECT * FROM flights ORDER BY scheduled_departure, flight_id, load_date LIMIT 5"


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Schema, table, exact row count and description of the five airline tables."""
    return catalog.table_inventory(spark, _named_tables(spark, folder))


TABLE_INVENTORY_SQL = """
SELECT 'ops' AS table_schema, 'flights' AS table_name, count(*)::BIGINT AS row_count, NULL::VARCHAR AS description FROM flights
UNION ALL SELECT 'sales', 'reservations', count(*)::BIGINT, NULL FROM reservations
UNION ALL SELECT 'loyalty', 'members', count(*)::BIGINT, NULL FROM members
UNION ALL SELECT 'uat', 'flights', count(*)::BIGINT, NULL FROM flights_uat
UNION ALL SELECT 'ops', 'routes', count(*)::BIGINT, NULL FROM routes
"""


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per column of each airline table with type, position and nullability."""
    return catalog.column_catalog(spark, _named_tables(spark, folder))


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write members as a typed loyalty.members table (replacing any earlier content) and read it back."""
    store = TableStore.isolated(spark)
    return tables.replace_table(store, read_table(spark, folder, "members"), "loyalty.members", ddl_schema(MEMBERS_DDL))


REPLACE_TABLE_SQL = "SELECT * FROM members"


def build_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and write the five airline tables from the route list; report their row counts."""
    store = TableStore.isolated(spark)
    return gen.build_reference_tables(store, read_table(spark, folder, "routes"))


TABLE_DESCRIPTIONS = {
    "ops.flights": "Flights with schedule, status and delay",
    "ops.routes": "Distance and duration per route",
    "sales.reservations": "Bookings with cabin, price and check-in",
    "loyalty.members": "Loyalty members with tier and points",
    "uat.flights": "Test environment copy of flights",
}


def publish_documented_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the airline tables with a description on each, and list them from the catalog."""
    store = TableStore.isolated(spark)
    published = {}
    for name, description in TABLE_DESCRIPTIONS.items():
        df = read_table(spark, folder, name)
        published[name] = tables.replace_table(store, df, name, df.schema, description)
    return catalog.table_inventory(spark, published, {name: store.comment(name) for name in published})


PUBLISH_DOCUMENTED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name.split('.')[0]}' AS table_schema, '{name.split('.')[1]}' AS table_name, count(*)::BIGINT AS row_count, "
    f"'{description}' AS description FROM {AIRLINE_TABLES[name]}"
    for name, description in TABLE_DESCRIPTIONS.items()
)
