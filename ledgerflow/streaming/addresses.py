"""Address updates as a stream, applied micro-batch by micro-batch to the type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.address_history import DIM_COLUMNS
from ledgerflow.plans.scd2 import DISTINCT_VERSION, dimension_version, scd2_merge, store_checked
from ledgerflow.sources.files import attempt_folder
from ledgerflow.sources.schemas import ADDRESS_UPDATES
from ledgerflow.sources.snapshots import SnapshotStore
from ledgerflow.streaming.identity import stream_id


def start_address_scd2_stream(spark: SparkSession, updates_dir: str, store_root: str,
                              dimension: DataFrame, rejects_dir: str, checkpoint_dir: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    """Apply update files arriving in ``updates_dir`` to the dimension kept under
    ``store_root`` (seeded with ``dimension``).  Each micro-batch is one SCD2 batch: it commits
    a new dimension version tagged with the micro-batch id and writes its rejected updates to
    ``rejects_dir``; replayed micro-batches change nothing.  Updates are applied in arrival
    order, so an update older than one already applied is rejected."""
    store = SnapshotStore(spark, store_root)
    store.initialize(dimension.select(*DIM_COLUMNS))
    reader = spark.readStream.schema(ADDRESS_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = reader.parquet(updates_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        tag = f"stream-{stream}-batch-{batch_id}"
        if store.version_of_batch(tag) is not None:
            return
        distinct = store.properties().get("distinct", False)
        merged = scd2_merge(dimension_version(store), batch, dim_distinct=distinct, keep=store_checked)
        merged.rejected.write.parquet(attempt_folder(rejects_dir, f"stream={stream}/batch_id={batch_id:08d}"))
        if not distinct or not merged.new_versions.isEmpty():
            store.write(merged.dimension, batch_id=tag, properties=DISTINCT_VERSION)

    writer = updates.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
