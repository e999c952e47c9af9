"""Where jobs keep the tables they write.

Jobs that must write (the cleaned table, the loader's store, streaming
checkpoints) take their paths as arguments. When a caller has none, a fresh
folder is made under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder must be reachable from every executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's output under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    What follows starts from the written table: it is computed once, however
    often it is read, and a lost executor costs only the tasks it ran.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recommended_settings(
    input_bytes: int | None = None,
    target_partition_bytes: int = 256 * 1024**2,
    shuffled_fraction: float = 0.25,
) -> dict[str, str]:
    """Session settings suited to running these jobs on a large cluster.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins with a small measured side into broadcasts.
    The shuffle partition count is sized so that one partition of the
    largest shuffle holds about ``target_partition_bytes``; that shuffle (the
    de-duplicating one) carries only the columns a job reads, taken here as
    ``shuffled_fraction`` of the input. Streaming state
    (the ids already counted) is kept in RocksDB on local disk instead of
    executor memory. Pass the result to ``SparkSession.builder.config(map=...)``.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes:
        shuffled = int(input_bytes * shuffled_fraction)
        settings["spark.sql.shuffle.partitions"] = str(max(200, -(-shuffled // target_partition_bytes)))
    return settings


def new_attempt_id() -> str:
    """A fresh, time-ordered name for one write attempt: a retried write goes
    to a new folder instead of replacing an earlier one."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
