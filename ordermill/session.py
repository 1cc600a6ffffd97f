"""Session helpers: building a session for the command line and locating shared storage."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Session setting naming where published tables and stream progress live; it
# defaults to a folder inside the cluster's shared checkpoint folder.
WAREHOUSE_KEY = "ordermill.warehouse.dir"


# Shuffle sizing for command-line runs: about this many input bytes per shuffle
# partition (shuffled data is smaller after column pruning and partial
# aggregation, and adaptive execution merges partitions that end up small), and
# at least three partitions per core.
SHUFFLE_INPUT_BYTES_PER_PARTITION = 1 << 30
SHUFFLE_PARTITIONS_PER_CORE = 3
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class NoSharedStorage(RuntimeError):
    """Neither a warehouse folder nor a checkpoint folder is configured."""


# Streaming state (one entry per courier, member, hour, and per order id for
# de-duplicating re-sent dispatch rows) grows with the data, so it lives in
# RocksDB on executor disk rather than on the JVM heap, and each micro-batch
# uploads only its changes to the checkpoint.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "ordermill", master: str | None = None) -> SparkSession:
    """A session for command-line runs: adaptive execution on, RocksDB stream state, the UI off."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in STATE_STORE_SETTINGS.items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for a job reading ``input_bytes`` on ``cores`` executor cores."""
    by_size = -(-input_bytes // SHUFFLE_INPUT_BYTES_PER_PARTITION)
    return max(cores * SHUFFLE_PARTITIONS_PER_CORE, by_size)


def size_shuffles(spark: SparkSession, data_dir: str) -> int:
    """Set the shuffle partition count from the size of ``data_dir``, unless the user already set it.

    Returns the count in effect.  The size comes from the file system's content
    summary of the folder, so no file is opened.
    """
    conf = spark.sparkContext.getConf()
    if conf.contains(SHUFFLE_PARTITIONS_KEY):
        return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    n = shuffle_partitions_for(fs.getContentSummary(path).getLength(), spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(n))
    return n


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; raises when unset."""
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise NoSharedStorage(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder of the published tables: ``ordermill.warehouse.dir``, else ``<checkpoint dir>/ordermill``."""
    value = spark.conf.get(WAREHOUSE_KEY, None)
    return value.rstrip("/") if value else f"{checkpoint_dir(spark)}/ordermill"
