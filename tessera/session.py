"""Session settings and shared storage locations."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the queries are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``RECOMMENDED_CONF`` on ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    When neither is set, a ``checkpoints`` folder under the session's warehouse
    folder (``spark.sql.warehouse.dir``, shared storage on a cluster) becomes
    the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code wrote itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this, the shuffle files of a query go as soon as it has run.

    Without it they stay until the driver collects its garbage, which long
    chains of queries can't wait for.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def read_once(*tables: DataFrame) -> Iterator[None]:
    """Within this, each table is computed once, however many queries start from it.

    Its rows go to the executors' local disks, not to their memory, and are
    dropped at the end. Select the needed rows and columns before.
    """
    for table in tables:
        table.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total size of the files under ``paths``, read from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        total += hadoop_path.getFileSystem(conf).getContentSummary(hadoop_path).getLength()
    return total


def size_shuffle_partitions(
    spark: SparkSession,
    paths: Iterable[str],
    target_bytes: int = 128 * 1024 * 1024,
    expansion: float = 3.0,
    minimum: int = 200,
) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the inputs and return it.

    Compressed columnar input grows when it is decoded into shuffle rows;
    ``expansion`` accounts for that, so each initial shuffle partition holds
    about ``target_bytes``. Adaptive execution then coalesces the small ones,
    so erring high costs little while erring low makes tasks spill.
    """
    wanted = math.ceil(input_bytes(spark, paths) * expansion / target_bytes)
    partitions = max(minimum, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions
