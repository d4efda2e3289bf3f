"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskmart.session import AQE_ENABLED_KEY, is_local, session_settings
from deskmart.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Only one job disables AQE at a time, so that none mistakes another's override for the session's original setting.
_PARTITIONING_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    checkpoint_dir = Path(
        tempfile.gettempdir(), f"deskmart-{uuid.uuid4().hex}"
    ).as_uri()
    files.make_temporary_folder(spark, checkpoint_dir)
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a unique directory under the checkpoint directory, deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/deskmart-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage. Use this for results that are read several times."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by ``keys``, so that joins on them need not shuffle or sort it.

    Spark preserves a checkpoint's partitioning only if it was created with AQE disabled.
    """
    with _PARTITIONING_LOCK, session_settings(
        df.sparkSession, {AQE_ENABLED_KEY: "false"}
    ):
        return checkpoint_rows(df.repartition(*keys).sortWithinPartitions(*keys))


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    Unlike a checkpoint, the copy is compressed, supports column pruning and gives Spark size statistics.
    """
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
