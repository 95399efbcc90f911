"""Session helpers: a local session for tests and benchmarks, and the shared work folder.

Jobs that write tables or cut lineage do so under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tablegate") -> SparkSession:
    """A local session configured like the library expects (UTC, AQE on, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and cut lineage.

    This is the application's checkpoint folder, which Spark places under the
    folder named by ``spark.checkpoint.dir``.  When nothing is configured and Spark
    runs in local mode, a fresh temporary folder is taken; on a cluster that is an
    error, because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tablegate-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
