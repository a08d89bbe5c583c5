"""Landed responses carried into the warehouse as they arrive.

Every micro-batch is validated, cleaned and merged into a stored flights
table that remembers which copy of a page each row came from. A newer copy of
a page replaces the older one, whichever arrives first, and a batch that runs
again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.functions import rules
from flightdeck.functions.times import parse_date, parse_time
from flightdeck.schemas import RESPONSE_SCHEMA
from flightdeck.session import scratch_path
from flightdeck.sources.responses import quarantine_reason, with_parsed_body
from flightdeck.streaming.feed_streams import start_query
from flightdeck.streaming.sinks import read_if_exists, replace_partitions, touched, write_batch_part

PAGE = ["run_id", "request_offset"]
VERSION = ["fetched_at", "response_id"]
LOADED = ["flight_date", "flight_status", "flight_number", "flight_iata", "flight_icao", "delay", "scheduled", "actual"]
RUN_PART = "run_part"
FLIGHTS = ("run_id bigint, request_offset int, fetched_at timestamp, response_id bigint, record_index int, flight_date date, "
           "flight_status string, flight_number string, flight_iata string, flight_icao string, delay int, scheduled timestamp, "
           "actual timestamp, run_part bigint")


def cleaned_record(record: Column) -> list[Column]:
    """A record's loaded columns, missing values filled as the flights table stores them."""
    def leaf(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(record, f"$.{path}", kind)

    number = F.coalesce(leaf("flight.number"), F.lit("0"))
    scheduled = parse_time(leaf("departure.scheduled"))
    active = F.coalesce(leaf("flight_status") == rules.ACTIVE, F.lit(False))
    columns = [parse_date(leaf("flight_date")), F.coalesce(leaf("flight_status"), F.lit(rules.UNKNOWN)), number,
               F.coalesce(leaf("flight.iata"), leaf("flight.icao"), number), F.coalesce(leaf("flight.icao"), leaf("flight.iata"), number),
               rules.round_half_away(F.coalesce(leaf("departure.delay", "double"), F.lit(0.0))).cast("int"),
               scheduled, F.coalesce(parse_time(leaf("departure.actual")), F.when(active, scheduled))]
    return [c.alias(name) for c, name in zip(columns, LOADED)]


def loaded_pages(parsed: DataFrame) -> DataFrame:
    """The rows of all good responses; a page without records gives one row without an index, to stand for it."""
    records = parsed.select(*PAGE, *VERSION, F.posexplode_outer("data").alias("record_index", "record"))
    return records.select(*PAGE, *VERSION, "record_index", *cleaned_record(F.col("record")), F.col("run_id").alias(RUN_PART))


def newest_copies(rows: DataFrame) -> DataFrame:
    """For each page, the rows of its newest copy, each once."""
    newest = Window.partitionBy(*PAGE).orderBy(*[F.desc(c) for c in VERSION])
    return (rows.withColumn("_copy", F.rank().over(newest)).where("_copy = 1").drop("_copy")
            .dropDuplicates([*PAGE, "response_id", "record_index"]))


def maintain_flights(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge landed responses into ``<target>/flights``; set aside bad ones, with the reason, in ``<target>/quarantine``.

    Only the runs a batch touches are read and written again. The quarantine
    keeps each batch's rows under its id.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_body(batch).withColumn("reason", quarantine_reason())
        write_batch_part(parsed.where("reason is not null").select(*batch.columns, "reason"), f"{target}/quarantine", batch_id)
        fresh = loaded_pages(parsed.where("reason is null"))
        existing = read_if_exists(batch.sparkSession, f"{target}/flights", FLIGHTS)
        if existing is not None:
            runs = batch.select(F.col("run_id").alias(RUN_PART))
            fresh = touched(existing, runs, RUN_PART).unionByName(fresh)
        replace_partitions(newest_copies(fresh), f"{target}/flights", RUN_PART)

    return start_query(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_flights(spark: SparkSession, target: str) -> DataFrame:
    """The flights loaded so far, by run, page and place in the page; none before the first batch."""
    stored = read_if_exists(spark, f"{target}/flights", FLIGHTS)
    if stored is None:
        stored = spark.createDataFrame([], FLIGHTS)
    return stored.where("record_index is not null").select(
        *PAGE, F.col("record_index").cast("int").alias("record_index"), *LOADED)


def response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response files as a stream."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flights table after all landed responses have streamed into it."""
    out = scratch_path(spark, "stream-etl")
    # As a pattern the name streams whether it is a file or a folder.
    maintain_flights(response_stream(spark, f"{base_dir}/api_responses.parque[t]"), out, f"{out}/checkpoint").awaitTermination()
    return read_flights(spark, out)


STREAM_ETL_SQL = r"""
WITH good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_offset ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM api_responses
    WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
          AND json_type(body, '$.data') = 'ARRAY' END, false)) WHERE k = 1),
r AS (
  SELECT run_id, request_offset, CAST(i AS INTEGER) AS record_index, json_extract(body, '$.data[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM good)),
f AS (
  SELECT *, rec ->> '$.flight_status' AS status, coalesce(rec ->> '$.flight.number', '0') AS number, rec ->> '$.flight.iata' AS iata,
         rec ->> '$.flight.icao' AS icao, rec ->> '$.flight_date' AS day,
         CASE WHEN regexp_full_match(rec ->> '$.departure.scheduled', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00')
              THEN try_strptime(rec ->> '$.departure.scheduled', '%Y-%m-%dT%H:%M:%S+00:00') END AS scheduled,
         CASE WHEN regexp_full_match(rec ->> '$.departure.actual', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00')
              THEN try_strptime(rec ->> '$.departure.actual', '%Y-%m-%dT%H:%M:%S+00:00') END AS actual
  FROM r)
SELECT run_id, request_offset, record_index,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS flight_date,
       coalesce(status, 'unknown') AS flight_status, number AS flight_number, coalesce(iata, icao, number) AS flight_iata,
       coalesce(icao, iata, number) AS flight_icao,
       CAST(round(coalesce(TRY_CAST(json_extract(rec, '$.departure.delay') AS DOUBLE), 0)) AS INTEGER) AS delay, scheduled,
       coalesce(actual, CASE WHEN status = 'active' THEN scheduled END) AS actual
FROM f
"""
