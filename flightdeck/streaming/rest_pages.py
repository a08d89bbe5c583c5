"""Pages of the flights endpoint landed as they appear, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.schemas import RESPONSE_SCHEMA
from flightdeck.sources.responses import with_parsed_body
from flightdeck.streaming.feed_streams import start_query
from flightdeck.streaming.sinks import read_if_exists, write_batch_part


def land_pages(pages: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write streamed pages under their batch's id, so that a batch that runs again replaces its own rows."""
    return start_query(pages.writeStream.foreachBatch(lambda batch, batch_id: write_batch_part(batch, target, batch_id)),
                       checkpoint, available_now)


def read_landed_pages(spark: SparkSession, target: str) -> DataFrame:
    """The raw responses landed so far; none before the first batch."""
    stored = read_if_exists(spark, target)
    return spark.createDataFrame([], RESPONSE_SCHEMA) if stored is None else stored.select(*RESPONSE_SCHEMA.names)


def page_sizes(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` plus each body's record_count and its body_length in characters."""
    return (with_parsed_body(pages)
            .select(*[F.col(c) for c in pages.columns], F.array_size("data").cast("int").alias("record_count"),
                    F.length("body").cast("bigint").alias("body_length")))
