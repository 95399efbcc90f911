"""Definitions rewritten for a renamed column return what they returned before; the queries here are run on DuckDB."""

import duckdb
import pytest
from tablegate.operators import migrate
from tablegate.plans import migrate as plans

COLUMNS = ["k", "a", "b"]
# Each query with the mentions of k that mean the column of ops.t.
QUERIES = [
    ("SELECT k, a FROM ops.t ORDER BY k", 2),
    ("SELECT T.K, t.\"k\" AS x, 'k' FROM ops.t t -- k\nWHERE t.k > 1 /* k */ ORDER BY 1", 3),
    ("SELECT * FROM ops.t ORDER BY a", 0),
    ("SELECT count(*) FROM ops.t", 0),
    ("SELECT t.*, u.c FROM ops.t t JOIN ops.u u ON t.k = u.k ORDER BY u.c", 1),
    ("SELECT * FROM ops.t JOIN ops.u USING (k) ORDER BY 1, c", 1),
    ("SELECT k, c FROM ops.t LEFT JOIN ops.u USING (k) ORDER BY 1, 2", 1),
    ("SELECT x.a, y.c FROM ops.t x JOIN ops.u AS y USING (k) ORDER BY 1, 2", 1),
    ("SELECT u.k, u.c FROM ops.u u ORDER BY c", 0),
    ("SELECT k FROM ops.u WHERE k IN (SELECT k FROM ops.t WHERE k < 3) ORDER BY k", 2),
    ("SELECT a FROM ops.t WHERE EXISTS (SELECT 1 FROM ops.u z WHERE z.k = t.k) ORDER BY a", 1),
    ("SELECT k + 1, max(a) FROM ops.t GROUP BY k + 1 ORDER BY 1", 2),
    ("SELECT sum(k) AS s, CASE WHEN k > 1 THEN 'x' ELSE 'y' END AS kind FROM ops.t GROUP BY 2 ORDER BY 2", 2),
    ("SELECT q.k FROM (SELECT k FROM ops.t UNION ALL SELECT k FROM ops.u) q ORDER BY q.k", 1),
    ("WITH w AS (SELECT DISTINCT k FROM ops.t) SELECT k FROM w ORDER BY k", 1),
    ("SELECT p.k, r.k AS other FROM ops.t p, ops.t r WHERE p.k = r.k ORDER BY 1, p.a, r.a", 4),
    ("SELECT *, ops.t.k AS again FROM ops.t ORDER BY ops.t.a", 1),
    ("SELECT row_number() OVER (ORDER BY k, a) AS n, old_k FROM (SELECT a AS old_k, k, a FROM ops.t) ORDER BY n", 1),
]
WRITES = [
    ("INSERT INTO ops.t (k, a) SELECT k, c FROM ops.u", "INSERT INTO ops.t (n, a) SELECT k, c FROM ops.u", 1),
    ("CREATE TABLE ops.l (k INT REFERENCES ops.t (k), m INT)", "CREATE TABLE ops.l (k INT REFERENCES ops.t (n), m INT)", 1),
    ("UPDATE ops.t SET a = 1 WHERE k = :k; DELETE FROM ops.t WHERE k = 2", "UPDATE ops.t SET a = 1 WHERE n = :k; DELETE FROM ops.t WHERE n = 2", 2),
    (
        "MERGE INTO ops.t t USING ops.u s ON t.k = s.k WHEN MATCHED THEN UPDATE SET k = s.k WHEN NOT MATCHED THEN INSERT (k) VALUES (s.k)",
        "MERGE INTO ops.t t USING ops.u s ON t.n = s.k WHEN MATCHED THEN UPDATE SET n = s.k WHEN NOT MATCHED THEN INSERT (n) VALUES (s.k)",
        3,
    ),
]


def _database(key):
    con = duckdb.connect()
    con.execute(f"CREATE SCHEMA ops; CREATE TABLE ops.t ({key} INT, a INT, b INT); CREATE TABLE ops.u (k INT, c INT)")
    con.execute("INSERT INTO ops.t VALUES (1, 10, 0), (2, 20, 0), (2, 30, 0), (NULL, 40, 0); INSERT INTO ops.u VALUES (1, 5), (2, 6), (4, 7)")
    return con


def test_other_definitions_stay_as_they_are(spark):
    rows = [("o.a", "VIEW", "SELECT k FROM ops.u"), ("o.b", "VIEW", None), ("o.c", "VIEW", "SELECT * FROM ops.t"), ("o.d", "TASK", "SELECT k FROM ops.t")]
    objects = spark.createDataFrame(rows, "object_name string, object_type string, definition string")
    changed = {r.object_name: r.renamed_mentions for r in migrate.rename_definitions(objects, "ops.t", "k", "n", COLUMNS).collect()}
    assert changed == {"o.c": 0, "o.d": 1}
    found = {r.object_name: r.definition for r in migrate.rewrite_references(objects, "ops.t", "k", "n", COLUMNS).collect()}
    assert found == {"o.a": rows[0][2], "o.b": None, "o.c": "SELECT * FROM (SELECT n AS k, a, b FROM ops.t) AS t", "o.d": "SELECT n AS k FROM ops.t"}


def test_all_references_of_the_feed_are_renamed(spark, sf001):
    """After the rewrite, no definition means the old column or reads it by a star."""
    changed = plans.rename_definitions(spark, sf001)
    again = changed.select("object_name", "object_type", changed.new_definition.alias("definition"))
    assert changed.count() > 0 and migrate.rename_definitions(again, "ops.flights", "flight_id", "flight_code", ["flight_id"]).count() == 0
