"""Streaming jobs over the landing folder of the flat feed.

Every job reads landed Parquet files as a stream with the feed's explicit
schema, keeps its progress in a checkpoint folder (so a restart neither
loses nor repeats files) and writes through an idempotent sink. With
``availableNow`` a job processes everything landed so far and stops, which
is how scheduled incremental runs use it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightdeck.plans.history import current_state
from flightdeck.schemas import FEED_COLUMNS, FEED_SCHEMA
from flightdeck.session import stage
from flightdeck.sources.responses import JSON_TIMESTAMP_FORMAT
from flightdeck.streaming.sinks import read_if_exists, replace_partitions, touched, upsert, write_batch_part

HOUR = "1 hour"


def feed_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files under ``landing_dir`` as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- landing each distinct row once ------------------------------------------------

def row_hash():
    """SHA-256 of the row's JSON text: equal rows (nulls equal) give equal hashes.

    Null fields are written explicitly, so null and empty text differ, and
    times keep their microseconds.
    """
    cols = [F.col(c) for c in FEED_COLUMNS]
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}), 256)


def land_distinct_rows(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct feed row to ``target`` once, across restarts.

    The de-duplication state lives in the checkpoint; the file sink's log
    commits each micro-batch exactly once. Every row hash is kept, which is
    exact for rows landing at any delay.
    """
    distinct = stream.withColumn("_row", row_hash()).dropDuplicates(["_row"]).drop("_row")
    writer = distinct.writeStream.format("parquet").option("path", target).outputMode("append")
    return start_query(writer, checkpoint, available_now)


# --- current state per marketed flight ---------------------------------------------------

STATE_PARTITION = "date_part"


def maintain_current_state(stream: DataFrame, state_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch's newest polls into the current-state table.

    Stored rows of the touched flight dates are merged with the batch by
    taking the newest observation per flight, so an older, late poll never
    replaces a newer one and replaying a batch changes nothing. The table is
    partitioned by a marked copy of the flight date, since partition values
    lose their type and turn empty text into null.
    """
    part = F.concat(F.lit("d"), F.coalesce("flight_date", F.lit("")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = current_state(batch).withColumn(STATE_PARTITION, part)
        existing = read_if_exists(batch.sparkSession, state_path, fresh.schema)
        merged = fresh if existing is None else current_state(
            touched(existing, fresh, STATE_PARTITION).unionByName(fresh)).withColumn(STATE_PARTITION, part)
        replace_partitions(merged, state_path, STATE_PARTITION)

    return start_query(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


# --- hourly windows per departure airport --------------------------------------------------

def hourly_sums(rows: DataFrame) -> DataFrame:
    """Rows, reported delays and their sum per hour of observation and departure airport."""
    return (rows.groupBy(F.window("observed_at", HOUR)["start"].alias("window_start"), "departure_iata")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("departure_delay").alias("reported"),
                 F.sum("departure_delay").alias("delay_sum")))


def maintain_hourly_delay(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly windows of observation time per departure airport.

    Each batch writes its own sums under its id and reading adds them up, so
    rows count however late they land and no window state is held.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(hourly_sums(batch), target, batch_id)

    return start_query(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_hourly_delay(spark: SparkSession, target: str) -> DataFrame:
    """The hourly windows of all batches together."""
    return (spark.read.parquet(target).groupBy("window_start", "departure_iata")
            .agg(F.sum("row_count").alias("row_count"), F.sum("reported").alias("reported"),
                 F.try_divide(F.sum("delay_sum"), F.sum("reported")).alias("mean_delay")))


# --- run progress ---------------------------------------------------------------------------

def maintain_run_progress(stream: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per (run, flight date) counts and observation span, upserted as files land.

    Distinct counts are not incremental, so state is kept per (run, date)
    pair and the per-run rollup is taken on read.
    """
    per_pair = (stream.groupBy("run_id", "flight_date")
                .agg(F.count(F.lit(1)).alias("row_count"), F.min("observed_at").alias("first_observed"),
                     F.max("observed_at").alias("last_observed"))
                .withColumn("run_part", F.col("run_id")))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, target, ["run_id", "flight_date"], "run_part")

    return start_query(per_pair.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_run_progress(spark: SparkSession, target: str) -> DataFrame:
    return (spark.read.parquet(target).groupBy("run_id")
            .agg(F.sum("row_count").cast("bigint").alias("row_count"),
                 F.min("first_observed").alias("first_observed"),
                 F.max("last_observed").alias("last_observed"),
                 F.count("flight_date").alias("flight_dates")))


# --- diverting late rows -------------------------------------------------------------------

def newest_by_partition(batch: DataFrame) -> DataFrame:
    """(part, newest): the newest observed_at in each partition of a batch."""
    return batch.groupBy(F.spark_partition_id().alias("part")).agg(F.max("observed_at").alias("newest"))


def newest_landed_before(batch: DataFrame, newest: DataFrame, prior: datetime | None = None) -> DataFrame:
    """Add ``_seen``: the newest observed_at among rows that landed before each row.

    Landing order is the batch's file and row order. The newest earlier
    observation combines the earlier batches' maximum (``prior``), the
    maxima of earlier partitions (``newest``: one row per partition,
    broadcast) and a running maximum over the row's own partition, which is
    read in order: no row is moved or sorted.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.iinfo(np.int64).min
        reached = none
        for rows in parts:
            observed, before = (rows.column(c).cast(pa.int64()).fill_null(none).to_numpy() for c in ("observed_at", "_seen"))
            running = np.maximum.accumulate(np.append(reached, observed))
            reached = running[-1]
            seen = np.maximum(before, running[:-1])
            at = rows.schema.get_field_index("_seen")
            columns = [*rows.columns[:at], pa.array(seen, mask=seen == none).cast(rows.schema.field(at).type), *rows.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=rows.schema)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = newest.select(F.col("part").alias("_part"), F.max("newest").over(earlier).alias("_before"))
    rows = (batch.withColumn("_part", F.spark_partition_id()).join(F.broadcast(prefix), "_part")
            .select(*batch.columns, F.greatest("_before", F.lit(prior).cast("timestamp")).alias("_seen")))
    return rows.mapInArrow(run, rows.schema)


def divert_late_rows(stream: DataFrame, target: str, checkpoint: str, lateness_hours: int = 6,
                     available_now: bool = True) -> StreamingQuery:
    """Split landed rows into on-time rows (hourly aggregates) and late rows.

    The event-time watermark a row meets is the newest observed_at landed
    before it (in earlier micro-batches or earlier in its own batch) minus
    ``lateness_hours``; rows observed before it go to ``<target>/late``
    instead of the hourly aggregates in ``<target>/hourly``. Each batch
    writes its own parts under its id (and its newest observation under
    ``<target>/progress``), so a replayed batch replaces its own output.
    Late rows are written once, in full; the aggregates read three columns.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = read_if_exists(spark, f"{target}/progress")
        prior = None
        if progress is not None:
            prior = progress.where(F.col("batch_id") < batch_id).agg(F.max("max_observed").alias("seen")).first()["seen"]
        newest = stage(newest_by_partition(batch), "newest-landed")
        late = F.coalesce(F.col("observed_at") < F.col("_seen") - F.expr(f"INTERVAL {int(lateness_hours)} HOURS"), F.lit(False))
        write_batch_part(newest_landed_before(batch, newest, prior).where(late).drop("_seen"), f"{target}/late", batch_id)
        timed = newest_landed_before(batch.select("observed_at", "departure_iata", "departure_delay"), newest, prior)
        write_batch_part(hourly_sums(timed.where(~late)), f"{target}/hourly", batch_id)
        write_batch_part(newest.agg(F.max("newest").alias("max_observed")), f"{target}/progress", batch_id)

    return start_query(stream.writeStream.foreachBatch(split), checkpoint, available_now)


def read_late_rows(spark: SparkSession, target: str) -> DataFrame:
    late = read_if_exists(spark, f"{target}/late")
    if late is None:
        return spark.createDataFrame([], T.StructType(FEED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())]))
    return late


def read_on_time_hourly(spark: SparkSession, target: str) -> DataFrame:
    return read_hourly_delay(spark, f"{target}/hourly")
