"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingSharedStorageError
from tallyhouse.sources.filesystem import FileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise MissingSharedStorageError(
                    f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete its shuffle files without waiting for automatic cleanup."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so reads of wide results benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def partitioned_copy(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``rows`` partitioned by ``column`` to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "copy")
    rows.hint("rebalance", column).write.parquet(path, partitionBy=column)
    try:
        yield spark.read.parquet(path)
    finally:
        FileSystem(spark, path).remove(path)
