"""Reading stored tables and writing typed ones.

Tables are Parquet.  A stored table is addressed either by a path or by a
qualified catalog name; the airline feed lays out one Parquet file per table in
a folder, which ``read_table`` resolves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.sources.store import TableStore

from tablegate.functions.columns import ts_lit

# Qualified catalog names of the airline tables and their file names in a feed folder.
AIRLINE_TABLES = {
    "ops.flights": "flights",
    "sales.reservations": "reservations",
    "loyalty.members": "members",
    "uat.flights": "flights_uat",
    "ops.routes": "routes",
}


def table_path(folder: str, name: str) -> str:
    """Path of one table of a feed folder, by file name or qualified name."""
    return f"{folder.rstrip('/')}/{AIRLINE_TABLES.get(name, name)}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a feed folder; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def load_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Scan a stored table by qualified catalog name or by path, with its declared schema."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def inline_table(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A literal relation (SQL ``VALUES``), such as a small lookup, with a declared schema."""
    return spark.createDataFrame(rows, schema=schema)


def cast_to_schema(df: DataFrame, schema: StructType, fill: dict | None = None) -> DataFrame:
    """Align ``df`` to ``schema`` by column name (case ignored) and cast each column.

    Columns of the schema missing from ``df`` take the Column in ``fill`` or NULL;
    extra columns of ``df`` are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    fill = fill or {}
    out = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is not None:
            out.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
        elif field.name in fill:
            out.append(fill[field.name].cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


# Declared schemas of the airline tables, as written by the setup job.
FLIGHTS_DDL = (
    "flight_id string, departure_airport string, arrival_airport string, scheduled_departure timestamp_ntz, "
    "actual_departure timestamp_ntz, scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz, "
    "aircraft_type string, status string, delay_minutes int, delay_reason string, passengers_boarded int, "
    "capacity int, load_date timestamp_ntz"
)
RESERVATIONS_DDL = (
    "booking_id string, flight_id string, customer_id bigint, booking_date timestamp_ntz, cabin_class string, "
    "ticket_price decimal(10,2), ancillary_revenue decimal(8,2), check_in_status string, "
    "baggage_weight_kg decimal(5,1), is_member boolean, load_date timestamp_ntz"
)
MEMBERS_DDL = (
    "customer_id bigint, member_since date, tier string, points_balance bigint, lifetime_miles bigint, "
    "preferred_seat string, email_opted_in boolean, load_date timestamp_ntz"
)
ROUTES_DDL = "route_id bigint, origin string, destination string, distance_km int, avg_duration_min int"


def ddl_schema(ddl: str) -> StructType:
    """A StructType from a DDL column list."""
    return StructType.fromDDL(ddl)


def replace_table(store: TableStore, df: DataFrame, name: str, schema: StructType, comment: str | None = None) -> DataFrame:
    """Create the namespace if absent, then create or replace ``name`` typed as ``schema``, described by ``comment``.

    The new content is written as a new version and the view is swapped to it,
    so readers never see a half-written table; the table is read back.
    """
    version = store.write_version(name, cast_to_schema(df, schema))
    store.publish(name, version, comment)
    return store.read(name)


def append_rows(store: TableStore, batch: DataFrame, name: str, fill: dict | None = None) -> DataFrame:
    """Append ``batch`` to ``name``, matching columns by name (case ignored) and casting to its types.

    Columns missing from the batch take the Column in ``fill`` (such as a load
    stamp) or NULL.  Existing rows are unchanged and nothing is deduplicated.
    """
    target = store.read(name)
    store.append(name, cast_to_schema(batch, target.schema, fill))
    return store.read(name)


def stamp_load_date(df: DataFrame, as_of, column: str = "load_date") -> DataFrame:
    """Give every row the load time ``as_of`` in ``column`` when the column is omitted or NULL."""
    stamp = ts_lit(as_of)
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), stamp))
    return df.withColumn(column, stamp)


def preview_table(df: DataFrame, order_by: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order; plans as a top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)
