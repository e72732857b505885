"""Session helpers: where jobs keep intermediate and output folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  A session that has no such setting but
    already has a checkpoint folder (``SparkContext.setCheckpointDir``) uses that one.  Only a
    local session with neither gets a fresh folder of its own (as in tests); a cluster session
    with neither is an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and outputs"
            )
        root = tempfile.mkdtemp(prefix="ledgerflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back, so that later steps
    neither compute it again nor depend on the executors that computed it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block only."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def recommended_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Session settings for running these jobs at scale.

    Shuffle partitions start at the larger of three per core and one per 128 MiB of input
    (adaptive execution then merges small ones), scans split files at 256 MiB, and skewed
    join partitions are split at runtime.  Broadcasts stay with Spark's measured-size
    threshold; the jobs broadcast by hint only what is small by construction.
    """
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (128 * 1024 * 1024))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
