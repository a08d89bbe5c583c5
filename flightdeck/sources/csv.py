"""CSV landing of the flat feed, as the transform stage receives it.

Text keeps its blanks (the writer trims nothing), fields with commas,
quotes or line breaks are quoted with doubled quotes, and the reader uses
the feed's explicit schema. The source's missing-value tokens ('', 'null',
'N/A') read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.schemas import FEED_COLUMNS, FEED_SCHEMA

MISSING_TOKENS = ["", "null", "N/A"]
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Overwrite ``path`` with UTF-8 CSV files carrying a header row.

    A file holds at most ``rows_per_file`` rows, since one task reads it whole.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema.

    Quoted fields may span lines, so files are parsed whole (one task per
    file); :func:`write_csv` bounds the files, which keeps reads parallel.
    """
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)
    return null_missing_tokens(df)


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Text columns: the missing-value tokens become null."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) if c in strings else F.col(c)
                       for c in df.columns])


def csv_round_trip(feed: DataFrame, path: str) -> DataFrame:
    write_csv(feed, path)
    return read_csv(feed.sparkSession, path)


def csv_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed written as CSV and read back with its schema."""
    from flightdeck.session import scratch_path
    from flightdeck.sources.tables import read_feed

    return csv_round_trip(read_feed(spark, base_dir), scratch_path(spark, "feed-csv"))


CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {c} IN ('', 'null', 'N/A') THEN NULL ELSE {c} END AS {c}"
     if isinstance(FEED_SCHEMA[c].dataType, T.StringType) else
     (f"{c}::TIMESTAMP AS {c}" if c == "observed_at" else c))
    for c in FEED_COLUMNS) + " FROM flight_feed"
