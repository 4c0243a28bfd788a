"""Session settings, the shared work folder and small file-system helpers.

Jobs write intermediate tables, checkpoints and models below the shared folder
the cluster names in ``spark.checkpoint.dir``.  File-system calls go through the
Hadoop ``FileSystem`` API so that they work on HDFS, object stores and local
disks alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime partition sizing,
# skew splitting of joins and rebalances) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "flightdeck", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder "
                           "for checkpoints and intermediate tables")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/flightdeck/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder ([] when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job created itself in this run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    This cuts the lineage like a checkpoint: later jobs read the written files
    instead of recomputing the plan, and the files survive lost executors.
    """
    path = new_run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Extra sizing for runs over many terabytes: plenty of shuffle partitions that
# adaptive execution coalesces to ~256 MB each, and large input splits.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Streams that keep a row per flight outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
