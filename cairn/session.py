"""Spark session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "cairn",
                  shuffle_partitions: int = 8, driver_memory: str = "16g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    Adaptive execution is on so that joins against small sides become broadcast
    joins after their runtime size is measured, skewed join partitions are
    split, and small shuffle partitions are coalesced.  The UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage and is only read.
    When it is unset and Spark runs in local mode (tests, a laptop) a private
    folder is created and recorded in the session.  The SparkContext checkpoint
    directory, used by ``DataFrame.checkpoint`` and by ALS, is aligned with it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cairn-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "jobs", f"{name}-{uuid.uuid4().hex}")


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Arrow kernels run in Python workers, which import their helper functions
    from this package.  The package is zipped on the driver and added with
    ``addPyFile``, which Spark copies to every executor, as ``--py-files`` would.  Spark refuses a second
    file of the same name, so jobs that start side by side wait for the first one.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId not in _SHIPPED:
            sc.addPyFile(_zipped_package())
            _SHIPPED.add(sc.applicationId)


def _zipped_package() -> str:
    """This package as a zip file in a new temporary folder."""
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="cairn-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    return target


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a result table to a fresh folder under the shared checkpoint root and
    return it read back, so downstream readers see exactly what was stored."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
