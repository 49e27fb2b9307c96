"""Session helpers: a local session for tests and tools, batches sent to Python, and checkpoint folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows and bytes that a Python task gets at a time, unless the session sets its own.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864", "8388608"),
}


def local_session(cores: int = 8, app: str = "leadforge") -> SparkSession:
    """A local session tuned for small inputs (few shuffle partitions, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send texts to Python in batches of a few megabytes, where its defaults still stand."""
    for name, (default, own) in BATCH_SETTINGS.items():
        if spark.conf.get(name, default) in (default, "64MB", "64m"):
            spark.conf.set(name, own)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the session already names (``SparkContext`` checkpoint dir or
    ``spark.checkpoint.dir``).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="leadforge-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder before running iterative or streaming jobs"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's own output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of ``path`` through Hadoop's file API, so any scheme works."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself earlier in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """``path`` names an existing file (not a folder), on any file system Spark reads."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def committed_subfolders(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the subfolders of ``path`` that hold ``marker`` (by default, a finished write)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and fs.exists(hadoop_path(child, marker)):
            names.append(child.getName())
    return names
