"""Spark session settings and the shared work folder.

Jobs that stage rows or keep streaming state write below the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is missing on a local master (tests,
a laptop) does :func:`work_dir` create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Captured pages are a few kB each with a large inline script; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tabldot") -> SparkSession:
    """A local session with the settings the jobs assume (UTC clock, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings every job needs regardless of who built the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    small_batches(spark)


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of 16 MB at most, a quarter of Spark's default.

    Every task holds some batches twice, in its worker and outside the heap of its executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


_LOCAL_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path). Only for a local
    master is a private folder created and registered when it is missing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        # A folder set with setCheckpointDir; Spark adds a random folder of its own below it.
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tabldot jobs")
    global _LOCAL_ROOT
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="tabldot-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT)
    return _LOCAL_ROOT


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, through the shared folder."""
    path = work_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint root>/tabldot/<name>-<random>`` for one run."""
    return f"{checkpoint_root(spark)}/tabldot/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local-only helpers can use the path."""
    return path[5:] if path.startswith("file:") else path


def _located(spark: SparkSession, path: str):
    """``path`` and its file system, through Hadoop so that any file system works."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in ``path``, in order; nothing if it does not exist."""
    fs, hpath = _located(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _located(spark, path)
    fs.create(hpath, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, hpath = _located(spark, path)
    fs.delete(hpath, True)


def ship_package(spark: SparkSession) -> None:
    """Make ``tabldot`` importable in Python workers of a local master.

    On a cluster the package is deployed with the application (``--py-files`` or an
    installed wheel). A local master's workers inherit no ``sys.path`` changes of the
    driver, so the package is zipped once per session and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tabldot_shipped", False) or not sc.master.startswith("local"):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tabldot-code-")
    archive = os.path.join(folder, "tabldot.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._tabldot_shipped = True
