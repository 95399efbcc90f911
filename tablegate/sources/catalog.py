"""Column catalogs and table inventories built from DataFrame schemas.

Spark has no ``information_schema``; the catalog of a set of tables is built
from their schemas (metadata only, no data read) as a small DataFrame that
diffs and impact scans can join against.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

CATALOG_SCHEMA = StructType(
    [
        StructField("table_schema", StringType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("ordinal", IntegerType()),
        StructField("is_nullable", BooleanType()),
    ]
)


def split_name(qualified: str) -> tuple[str | None, str]:
    parts = qualified.split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: schema, table, name, simple type, 1-based position, nullability."""
    rows = []
    for qualified, df in tables.items():
        schema_name, table_name = split_name(qualified)
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((schema_name, table_name, field.name, field.dataType.simpleString(), i, field.nullable))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def table_inventory(spark: SparkSession, tables: dict[str, DataFrame], descriptions: dict[str, str] | None = None) -> DataFrame:
    """Schema, table, exact row count and description of each table, as one query.

    The per-table counts are unioned, so one action runs every count.  The
    description is the table comment when the caller has one, else NULL.
    """
    descriptions = descriptions or {}
    parts = []
    for qualified, df in tables.items():
        schema_name, table_name = split_name(qualified)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(schema_name).cast("string").alias("table_schema"),
                F.lit(table_name).cast("string").alias("table_name"),
                "row_count",
                F.lit(descriptions.get(qualified)).cast("string").alias("description"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
