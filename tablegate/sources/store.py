"""Versioned tables behind catalog views.

Parquet tables in Spark's built-in catalog cannot drop or rename columns or
overwrite themselves, so every change writes a new physical version
``schema.table__vN`` and publishing repoints the view ``schema.table`` at it.
Readers switch atomically, earlier versions stay readable, and a failed gate
leaves the published view untouched.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablegate.session import scratch_path


class TableStore:
    """A set of versioned tables under one shared folder.

    ``prefix`` is prepended to every database name, so independent runs can
    share a catalog without touching each other's tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or scratch_path(spark, "store")).rstrip("/")
        self.prefix = prefix

    @classmethod
    def isolated(cls, spark: SparkSession) -> "TableStore":
        """A store with its own folder and database prefix, for one run of a job."""
        return cls(spark, prefix=f"r{uuid.uuid4().hex[:10]}_")

    def _split(self, name: str) -> tuple[str, str]:
        schema, table = name.rsplit(".", 1)
        return f"{self.prefix}{schema}", table

    def ensure_namespace(self, schema: str) -> str:
        """Create the database for ``schema`` under the store folder if absent."""
        db = f"{self.prefix}{schema}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
        return db

    def view(self, name: str) -> str:
        db, table = self._split(name)
        return f"`{db}`.`{table}`"

    def version_table(self, name: str, version: int) -> str:
        db, table = self._split(name)
        return f"`{db}`.`{table}__v{version}`"

    def versions(self, name: str) -> list[int]:
        db, table = self._split(name)
        if not self.spark.catalog.databaseExists(db):
            return []
        pattern = re.compile(rf"^{re.escape(table.lower())}__v(\d+)$")
        found = [pattern.match(t.name.lower()) for t in self.spark.catalog.listTables(db)]
        return sorted(int(m.group(1)) for m in found if m)

    def current_version(self, name: str) -> int | None:
        """The version the published view points at, or None when unpublished."""
        db, table = self._split(name)
        if not self.spark.catalog.databaseExists(db) or not self.spark.catalog.tableExists(f"{db}.{table}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.view(name)}").collect()
        text = next((r.data_type for r in rows if r.col_name == "View Text"), "")
        m = re.search(r"__v(\d+)", text or "")
        return int(m.group(1)) if m else None

    def write_version(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``name`` (not yet published)."""
        schema, _table = name.rsplit(".", 1)
        self.ensure_namespace(schema)
        version = (max(self.versions(name)) + 1) if self.versions(name) else 1
        df.write.format("parquet").saveAsTable(self.version_table(name, version))
        return version

    def register_version(self, name: str, path: str) -> int:
        """Register existing Parquet data at ``path`` as the next version, without copying it."""
        schema, _table = name.rsplit(".", 1)
        self.ensure_namespace(schema)
        version = (max(self.versions(name)) + 1) if self.versions(name) else 1
        self.spark.sql(f"CREATE TABLE {self.version_table(name, version)} USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {self.version_table(name, version)} SET TBLPROPERTIES ('registered' = 'true')")
        return version

    def publish(self, name: str, version: int, comment: str | None = None, computed: dict[str, str] | None = None) -> None:
        """Point the view ``name`` at ``version``, described by ``comment``; readers switch atomically.

        ``computed`` adds columns by name and SQL expression, which are evaluated on reading.
        """
        extra = "".join(f", {expression} AS `{column}`" for column, expression in (computed or {}).items())
        described = "" if comment is None else "COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view(name)} {described} AS SELECT *{extra} FROM {self.version_table(name, version)}")

    def comment(self, name: str) -> str | None:
        """The comment that the published table carries in the catalog."""
        return self.spark.catalog.getTable(self.view(name)).description

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the published version of ``name``.

        A registered version is first copied into the store, so data outside it is never written to.
        """
        version = self.current_version(name)
        if version is None:
            raise ValueError(f"{name} is not published")
        properties = {r.key for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.version_table(name, version)}").collect()}
        if "registered" in properties:
            version = self.write_version(name, self.read_version(name, version))
            self.publish(name, version)
        df.write.format("parquet").mode("append").saveAsTable(self.version_table(name, version))

    def append_by_day(self, name: str, df: DataFrame, day: str) -> None:
        """Append rows to a plain table partitioned by the date column ``day``, created on first write."""
        schema, _table = name.rsplit(".", 1)
        db, table = self.ensure_namespace(schema), self._split(name)[1]
        writer = df.repartition(day).write.format("parquet").mode("append").partitionBy(day)
        writer.option("path", f"{self.root}/{db}.db/{table}").saveAsTable(self.view(name))

    def drop_days(self, name: str, day: str, before: _dt.date) -> None:
        """Take the days before a date out of a table partitioned by ``day``; rows without a day stay.

        Only partitions are dropped, no rows are rewritten.  The table is external, so the files of dropped days stay in
        the folder until its owner clears them.
        """
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.view(name)}").collect():
            value = partition.split("=", 1)[1]
            if value[:1].isdigit() and value < before.isoformat():
                self.spark.sql(f"ALTER TABLE {self.view(name)} DROP PARTITION (`{day}` = DATE'{value}')")

    def read(self, name: str) -> DataFrame:
        """The published version of ``name``."""
        return self.spark.table(self.view(name))

    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.table(self.version_table(name, version))
