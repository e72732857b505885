"""Landing sales as a stream: continuous routing and running daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.selection import desc, first_per_group
from ledgerflow.plans.landing import HOLD_COLUMNS, LANDING_COLUMNS, accepted, route_landing, write_routed
from ledgerflow.sources.files import attempt_folder, read_attempts
from ledgerflow.sources.schemas import SALE_LANDING_RAW
from ledgerflow.streaming.identity import stream_id

STREAM_COLUMN = "stream"
BATCH_COLUMN = "batch_id"
_MICROS_PER_DAY = 86_400_000_000


def event_time(ntz: F.Column) -> F.Column:
    """A zoned timestamp for a wall-clock time without zone, taking the wall clock as UTC.
    Event-time watermarks need zoned timestamps; going through epoch microseconds keeps the
    session time zone out of it, so windows of one day are the calendar days of the input."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def calendar_day(ts: F.Column) -> F.Column:
    """The calendar day (UTC) of a zoned timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def landing_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landing files (Parquet, raw layout) arriving in ``input_dir``, oldest first."""
    reader = spark.readStream.schema(SALE_LANDING_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def batch_folder(spark: SparkSession, checkpoint_dir: str, root: str, batch_id: int) -> str:
    stream = stream_id(spark, checkpoint_dir)
    return attempt_folder(root, f"{STREAM_COLUMN}={stream}/{BATCH_COLUMN}={batch_id:08d}")


def start_routing_stream(spark: SparkSession, input_dir: str, accepted_dir: str, hold_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Route landing rows continuously: accepted rows (landing layout) under ``accepted_dir``,
    held rows (hold layout) under ``hold_dir``, one sub-folder per micro-batch.  A replayed
    micro-batch writes a new attempt folder next to the earlier one; readers take one attempt
    per micro-batch, so each row is read exactly once and nothing is ever deleted."""
    routed = route_landing(landing_stream(spark, input_dir, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_routed(batch, batch_folder(spark, checkpoint_dir, accepted_dir, batch_id),
                     batch_folder(spark, checkpoint_dir, hold_dir, batch_id))

    writer = routed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_routing_output(spark: SparkSession, accepted_dir: str, hold_dir: str) -> DataFrame:
    """Everything the routing stream wrote, in the hold layout (accepted rows: NULL reason)."""
    acc = read_attempts(spark, accepted_dir, batch_levels=2).select(
        *LANDING_COLUMNS, F.lit(None).cast("string").alias("Hold_Reason"))
    hold = read_attempts(spark, hold_dir, batch_levels=2)
    return acc.unionByName(hold.select(*HOLD_COLUMNS))


def start_daily_totals_stream(spark: SparkSession, input_dir: str, output_dir: str,
                              checkpoint_dir: str, lateness: str = "40 days",
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    """Running count and amount of accepted sales per sale day and currency.

    Days are event-time windows on the sale date with a watermark of ``lateness``: a day's
    state is kept until the latest sale date seen is ``lateness`` past it, and only rows later
    than that are left out.  Each micro-batch writes the changed totals (update mode) to its
    own folder; ``read_daily_totals`` takes each key's newest value.
    """
    acc = accepted(route_landing(landing_stream(spark, input_dir, max_files_per_trigger)))
    totals = (acc.withColumn("sale_time", event_time(F.col("Sale_Date")))
              .withWatermark("sale_time", lateness)
              .groupBy(F.window("sale_time", "1 day").alias("day"), "Sale_Currency")
              .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("Sale_Amount").alias("total_amount"))
              .select(calendar_day(F.col("day.start")).alias("sale_day"), "Sale_Currency",
                      "n_sales", "total_amount"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(spark, checkpoint_dir, output_dir, batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals per sale day and currency: each stream's latest value, summed over the
    streams, since every stream counts the files it has read itself."""
    key = ["sale_day", "Sale_Currency"]
    written = read_attempts(spark, output_dir, batch_levels=2)
    latest = first_per_group(written, [STREAM_COLUMN, *key], [desc(BATCH_COLUMN)])
    return latest.groupBy(*key).agg(F.sum("n_sales").alias("n_sales"), F.sum("total_amount").alias("total_amount"))
