"""Order updates as a stream, merged micro-batch by micro-batch into the stored order state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.order_changes import FROM_UPDATE, ORDER_COLUMNS, merge_candidates
from ledgerflow.sources.schemas import ORDER_STATE
from ledgerflow.sources.snapshots import SnapshotStore
from ledgerflow.streaming.identity import stream_id


def start_order_upsert_stream(spark: SparkSession, updates_dir: str, store_root: str,
                              snapshot: DataFrame, checkpoint_dir: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    """Merge update files arriving in ``updates_dir`` into the order state kept under
    ``store_root`` (seeded with ``snapshot``).

    Each micro-batch reads the current version, merges its updates and commits a complete new
    version tagged with the stream's and the micro-batch's id; a replayed micro-batch finds its version committed
    and writes nothing.  The merge rule is associative and idempotent, so any split of the
    updates into micro-batches ends in the same state as one batch upsert.
    """
    store = SnapshotStore(spark, store_root)
    store.initialize(snapshot.select(*ORDER_COLUMNS, F.lit(False).alias(FROM_UPDATE)))
    reader = spark.readStream.schema(ORDER_STATE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = reader.parquet(updates_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        tag = f"stream-{stream}-batch-{batch_id}"
        if store.version_of_batch(tag) is not None:
            return
        state = store.read()
        if store.properties().get("stream") != stream:
            # what others changed is stored state, which any update of this stream beats
            state = state.select(*ORDER_COLUMNS)
        store.write(merge_candidates(state, batch), batch_id=tag, properties={"stream": stream})

    writer = updates.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
