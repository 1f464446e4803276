"""Session helpers: the shared work folder and a local session for tests and tools."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_FOLDERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  On a cluster it must be a shared file system such as HDFS or
    an object store, so every executor and a restarted driver see the same
    files.  Only a local-mode session without the setting gets a private
    temporary folder, which is then registered as its checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder that all executors share; "
            "a machine-local folder cannot hold checkpoints on a cluster"
        )
    root = tempfile.mkdtemp(prefix="quotecast-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_folders(spark: SparkSession, most: int) -> Iterator[None]:
    """Let partitioned writes keep files of up to ``most`` folders open at once.

    Otherwise each task first sorts all its rows by their folder, which takes memory
    or disk for every row.
    """
    before = spark.conf.get(OPEN_FOLDERS_CONF, None)
    spark.conf.set(OPEN_FOLDERS_CONF, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FOLDERS_CONF)
        else:
            spark.conf.set(OPEN_FOLDERS_CONF, before)


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "quotecast", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that a path names, and the path as its own type."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it names."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has just written itself."""
    fs, hadoop_path = file_system(spark, path)
    fs.delete(hadoop_path, True)


def ship_code_by_value() -> None:
    """Pickle this package's functions by value when they run in Python workers.

    Executors then need only PySpark, pandas and NumPy installed, not this
    package, which keeps ``mapInPandas`` and pandas UDF jobs self-contained
    however the cluster was started.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package not in _SHIPPED:
        cloudpickle.register_pickle_by_value(package)
        _SHIPPED.append(package)


_SHIPPED: list = []
