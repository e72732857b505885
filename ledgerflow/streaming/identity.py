"""What tells the batches of one stream from those of another."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from ledgerflow.sources import fs


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id Spark keeps in a stream's checkpoint: the same after restarts, new for each stream.

    Batch numbers alone start again at 0 with every new checkpoint.
    """
    return json.loads(fs.read_text(spark, f"{checkpoint_dir.rstrip('/')}/metadata"))["id"]
