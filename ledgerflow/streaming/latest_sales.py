"""The latest accepted version of every sale, kept up to date while landing files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.selection import first_per_group
from ledgerflow.plans.landing import LANDING_COLUMNS, LATEST_SALE_FIRST, accepted, route_landing
from ledgerflow.session import session_settings
from ledgerflow.sources.files import read_attempts
from ledgerflow.streaming.landing import batch_folder, landing_stream


#: Kept versions stay on disk, with bounded memory for each executor; a micro-batch stores its changes only.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # counting the kept rows would look up every sale once more
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_latest_sales_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None, state_parts: int = 32) -> StreamingQuery:
    """Keep one version per sale in the stream's checkpointed state; held rows change nothing.

    A sale sent again counts however late it comes, so the state never expires: it has one row per
    sale, kept on disk.  The state is dealt into ``state_parts`` for the life of the checkpoint; each
    part writes files of its own in every micro-batch, so there should be a few for each core rather
    than more with every sale.  Every micro-batch writes the sales it changed.
    """
    rows = accepted(route_landing(landing_stream(spark, input_dir, max_files_per_trigger), keep=("landed_at",)))
    latest = first_per_group(rows.select(*LANDING_COLUMNS, "landed_at"), ["Sale_ID"], LATEST_SALE_FIRST)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(spark, checkpoint_dir, output_dir, batch_id))

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    # a stream takes the session's settings when it starts
    with session_settings(spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(state_parts)}):
        return writer.start()


def read_latest_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each sale's latest version.  The rule that picks it among rows also picks it among versions,
    so neither the order of micro-batches nor a repeated one matters."""
    written = read_attempts(spark, output_dir, batch_levels=2).select(*LANDING_COLUMNS, "landed_at")
    return first_per_group(written, ["Sale_ID"], LATEST_SALE_FIRST)
