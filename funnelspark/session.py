"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution (runtime coalescing and
# skew-join splitting) and a UTC session zone so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large clusters: many shuffle partitions that adaptive execution
# coalesces to about 256 MB each, 512 MB file splits, skew-join splitting of
# partitions over 5x the median, and the RocksDB state store so stream state
# lives on local disk instead of the executor heap.
CLUSTER_CONF = {
    **{k: v for k, v in RECOMMENDED_CONF.items() if k != "spark.ui.showConsoleProgress"},
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app_name: str = "funnelspark", conf: dict[str, str] | None = None) -> SparkSession:
    """A session on the cluster the launcher names, with :data:`CLUSTER_CONF` applied.

    ``spark.checkpoint.dir`` must name shared storage; it is read, never set, here.
    """
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**CLUSTER_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "funnelspark") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, load targets and stream checkpoints live under it, so
    they survive the loss of any executor. When the setting is unset on a
    local master (development and tests) a fresh local folder is created and
    registered; on a cluster an unset setting is an error, because a
    machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="funnelspark-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table this run writes."""
    return f"{checkpoint_root(spark)}/funnelspark/{name}-{uuid.uuid4().hex[:12]}"


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return [status.getPath().getName() for status in files.listStatus(path)]


def new_mark(spark: SparkSession, path: str) -> bool:
    """Makes an empty file, a mark that something is done; False if it was there before."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path)
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(mark)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller itself has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or os.path.isabs(path)
