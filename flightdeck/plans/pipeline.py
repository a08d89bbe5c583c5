"""The batch pipeline: extract landed responses, transform the feed, load the warehouse.

transform_flights cleans the flat feed end to end and writes the wide
table and the five table files. load_tables appends them to the warehouse,
parents first, with ids continuing after the stored ones. etl_run chains
the stages for one run and stops cleanly at the first failed stage.
"""

from __future__ import annotations

import traceback
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions import rules
from flightdeck.operators import dimensions as dims
from flightdeck.operators.cleaning import CLEANED_COLUMNS, clean_feed
from flightdeck.operators.duration import stored_duration
from flightdeck.operators.outliers import flag_feed_outliers
from flightdeck.operators.profile import drop_duplicates, drop_empty_columns
from flightdeck.operators.ranking import dense_index_from_key
from flightdeck.schemas import TARGET_TABLES
from flightdeck.session import checkpoint_root, stage
from flightdeck.sources import responses as R
from flightdeck.sources.rest import read_pages
from flightdeck.sources.warehouse import append_rows, conform, create_tables, database_of
from flightdeck.streaming.sinks import read_if_exists

SUMMARY_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("error", T.StringType()),
])


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def wide_table(feed: DataFrame, deduplicate: bool = False, seed: int = 42) -> DataFrame:
    """The cleaned wide table: empty columns dropped, times parsed, duration derived,
    every fill applied, both outlier flags added and a unique ``row_key``.

    ``row_key`` is stored with the rows; :func:`numbered` turns it into the
    dense ``flight_row`` without sorting.

    The flags are computed from the raw values (delay unreported as zero,
    fractional duration), before the text fills, as the cleaning order requires.
    A wholly null column that a fill gives values to, or that a table needs, stays.
    """
    src = drop_duplicates(feed) if deduplicate else feed
    empty = set(src.columns) - set(drop_empty_columns(src).columns) - set(CLEANED_COLUMNS)
    return clean_feed(flag_feed_outliers(src, seed)).drop(*empty).withColumn("row_key", F.monotonically_increasing_id())


def numbered(wide: DataFrame) -> DataFrame:
    """The stored wide table with its dense ``flight_row`` (1, 2, ...) derived from ``row_key``."""
    return dense_index_from_key(wide, "row_key", "flight_row")


def five_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """The five table files from the wide table; every detail row carries its flight_row."""
    def text(c: str) -> F.Column:
        return F.col(c) if c in wide.columns else F.lit(None).cast("string")

    return {
        "airlines": wide.select("flight_row", text("airline_name").alias("name"),
                                text("airline_iata").alias("iata_code"), text("airline_icao").alias("icao_code")),
        "airports": wide.select("flight_row", text("departure_airport").alias("name"),
                                text("departure_iata").alias("iata_code"), text("departure_icao").alias("icao_code"),
                                text("departure_timezone").alias("timezone")),
        "flights": wide.select("flight_row", "flight_date", "flight_status", "flight_number", "flight_iata",
                               "flight_icao", stored_duration("flight_duration").alias("flight_duration"),
                               "delay_outlier", "flight_duration_outlier",
                               # What the load finds the airline and the airports by.
                               text("airline_name").alias("airline_name"), text("airline_iata").alias("airline_iata_code"),
                               text("airline_icao").alias("airline_icao_code"),
                               text("departure_airport").alias("departure_name"),
                               text("departure_iata").alias("departure_iata_code"),
                               text("departure_icao").alias("departure_icao_code"),
                               text("departure_timezone").alias("departure_timezone"),
                               text("arrival_iata").alias("arrival_iata"), text("arrival_icao").alias("arrival_icao")),
        "departure_detail": wide.select(
            "flight_row", text("departure_gate").alias("gate"), text("departure_terminal").alias("terminal"),
            rules.round_half_away(F.col("departure_delay")).cast("int").alias("delay"),
            F.col("departure_scheduled").alias("scheduled"), F.col("departure_estimated").alias("estimated"),
            F.col("departure_actual").alias("actual"), F.col("departure_estimated_runway").alias("estimated_runway"),
            F.col("departure_actual_runway").alias("actual_runway")),
        "arrival_detail": wide.select("flight_row", text("arrival_gate").alias("gate"),
                                      text("arrival_terminal").alias("terminal"),
                                      text("arrival_baggage").alias("baggage"),
                                      F.col("arrival_scheduled").alias("scheduled")),
    }


def transform_flights(feed: DataFrame, out_dir: str, deduplicate: bool = False, seed: int = 42) -> DataFrame:
    """Clean the feed and write ``<out_dir>/wide`` and the five table folders (Parquet).

    The wide table is written once and read back, so the five projections
    read stored rows instead of recomputing the forests. Returns
    (stage, table_name, rows, error) per table written.
    """
    spark = feed.sparkSession
    wide_table(feed, deduplicate, seed).write.mode("overwrite").parquet(f"{out_dir}/wide")
    wide = numbered(spark.read.parquet(f"{out_dir}/wide"))
    results = [("transform", "wide", wide.count(), None)]
    for name, table in five_tables(wide).items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        results.append(("transform", name, spark.read.parquet(f"{out_dir}/{name}").count(), None))
    return _summary(spark, results)


def _dimension_rows(stored: DataFrame, registry: DataFrame, attrs: list[str]) -> DataFrame:
    return registry.select("id", *attrs).unionByName(stored.select("id", *attrs))


def _linked_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with the lowest matching id of their airline and airports.

    The flights carry the names and codes they are linked by, so only one
    row per distinct airline or airport is joined to them, never another
    table of their own size.
    """
    al = dims.lowest_ids(airlines, dims.AIRLINE_ATTRS).withColumnRenamed("id", "airline_id")
    ap = dims.lowest_ids(airports, dims.AIRPORT_ATTRS).withColumnRenamed("id", "departure_airport_id")
    arrival = airports.groupBy(F.col("iata_code").alias("arrival_iata"), F.col("icao_code").alias("arrival_icao")).agg(
        F.min("id").alias("arrival_airport_id"))

    def same(prefix: str, attrs: list[str]) -> F.Column:
        return reduce(lambda a, b: a & b, [F.col(f"{prefix}_{c}").eqNullSafe(F.col(c)) for c in attrs])

    return (flights.join(al, same("airline", dims.AIRLINE_ATTRS), "left").drop(*dims.AIRLINE_ATTRS)
            .join(ap, same("departure", dims.AIRPORT_ATTRS), "left").drop(*dims.AIRPORT_ATTRS)
            .join(arrival, ["arrival_iata", "arrival_icao"], "left"))


def load_tables(tables_dir: str, warehouse_dir: str, airline_registry: DataFrame, airport_registry: DataFrame,
                only: list[str] | None = None) -> DataFrame:
    """Append the five table files to the declared warehouse tables, parents first.

    Airlines and airports append only attribute tuples the registry and the
    warehouse lack, with ids after the highest stored id. Flights get ids
    continuing after the stored flights and foreign keys to the lowest
    matching dimension ids; details reuse their flight's id. A table that
    fails is reported and the later tables are still attempted, but details
    load only with their flights: otherwise a retry would give their ids to
    other flights. ``only`` repeats a load for the tables that failed: details
    then keep the flight ids of the load before. Returns (stage, table_name,
    rows written, error).
    """
    spark = airline_registry.sparkSession
    checkpoint_root(spark)
    database = database_of(warehouse_dir)
    create_tables(spark, warehouse_dir, database)
    wanted = TARGET_TABLES if only is None else [t for t in TARGET_TABLES if t in only]
    results = []
    tables = {name: spark.read.parquet(f"{tables_dir}/{name}") for name in TARGET_TABLES}

    def attempt(name: str, build) -> bool:
        try:
            rows = conform(build(), name)
            if name in ("airlines", "airports"):  # new rows are found by reading the table that they are appended to
                rows = source = stage(rows, f"load-{name}")
            else:  # each row of the file gives one row
                source = tables[name]
            append_rows(rows, name, database)
            results.append(("load", name, source.count(), None))
            return True
        except Exception as err:  # one failed table does not stop the others
            results.append(("load", name, 0, f"{type(err).__name__}: {err}".splitlines()[0]))
            return False

    def known(name: str) -> DataFrame:
        registry, attrs = {"airlines": (airline_registry, dims.AIRLINE_ATTRS),
                           "airports": (airport_registry, dims.AIRPORT_ATTRS)}[name]
        return _dimension_rows(spark.table(f"{database}.{name}"), registry, attrs)

    def unseen(name: str, attrs: list[str], order: list[str]) -> DataFrame:
        fresh = dims.new_tuples(tables[name].select(*attrs).distinct(), known(name), attrs)
        return dims.next_ids(fresh, known(name), order).select("id", *attrs)

    if "airlines" in wanted:
        attempt("airlines", lambda: unseen("airlines", dims.AIRLINE_ATTRS, ["name", "iata_code", "icao_code"]))
    if "airports" in wanted:
        attempt("airports", lambda: unseen("airports", dims.AIRPORT_ATTRS, ["iata_code", "icao_code", "name", "timezone"]))

    # The id before this load's first flight is kept with its files, for a retry of the details alone.
    start = f"{tables_dir}/load_start"
    linked = True
    if "flights" in wanted:
        top = spark.table(f"{database}.flights").agg(F.coalesce(F.max("id"), F.lit(0)).alias("last_id"))
        stage(top, "load-start").write.mode("overwrite").parquet(start)
    stored_start = read_if_exists(spark, start)
    base = stored_start.first()["last_id"] if stored_start is not None else None
    if "flights" in wanted:
        linked = attempt("flights", lambda: _linked_flights(tables["flights"], known("airlines"), known("airports"))
                         .withColumn("id", F.lit(base).cast("bigint") + F.col("flight_row")))
    for name in wanted:
        if name not in ("departure_detail", "arrival_detail"):
            continue
        if linked and base is not None:
            attempt(name, lambda: tables[name].withColumn("flight_id", F.lit(base).cast("bigint") + F.col("flight_row")))
        else:
            results.append(("load", name, 0, "not loaded: flights failed"))
    return _summary(spark, results)


def extract_from_endpoint(spark: SparkSession, url: str, access_key: str, landing_dir: str, out_dir: str,
                          run_id: int, limit: int = 100, **options) -> DataFrame:
    """Extract one run from the endpoint: fetch every page on executors, land the raw
    responses as JSON lines, read the landed copy back strictly and flatten it.

    Later stages read the landed copy, never the endpoint again, so a rerun
    replays the run without new requests.
    """
    pages = read_pages(spark, url, access_key, limit=limit, run_id=run_id, **options)
    R.write_responses_json(pages, landing_dir)
    landed = R.read_responses_json(spark, landing_dir, strict=True)
    return extract_feed(landed, out_dir)


def extract_feed(responses: DataFrame, out_dir: str) -> DataFrame:
    """Extract stage: land the flat records of good pages and shape them as the flat feed."""
    records = R.extract_responses(responses, out_dir)
    fetched = responses.select("response_id", F.col("fetched_at").alias("observed_at"))
    return R.records_as_feed(records.join(fetched, "response_id"), F.col("observed_at"))


def etl_run(responses: DataFrame, out_dir: str, airline_registry: DataFrame, airport_registry: DataFrame,
            run_id: int | None = None, deduplicate: bool = False, seed: int = 42) -> DataFrame:
    """Run extract, transform and load for one run (or all landed runs) and report each stage.

    Each stage reads what the previous one wrote. A failing stage is
    reported with its error and the later stages are not started.
    """
    spark = responses.sparkSession
    src = responses if run_id is None else responses.where(F.col("run_id") == run_id)
    results: list[tuple] = []
    try:
        feed = extract_feed(src, f"{out_dir}/extract")
        feed.write.mode("overwrite").parquet(f"{out_dir}/feed")
        results.append(("extract", "feed", spark.read.parquet(f"{out_dir}/feed").count(), None))
    except Exception as err:
        results.append(("extract", "feed", 0, _first_line(err)))
        return _summary(spark, results)
    try:
        summary = transform_flights(spark.read.parquet(f"{out_dir}/feed"), f"{out_dir}/tables", deduplicate, seed)
        results.extend(tuple(r) for r in summary.collect())
    except Exception as err:
        results.append(("transform", None, 0, _first_line(err)))
        return _summary(spark, results)
    try:
        loaded = load_tables(f"{out_dir}/tables", f"{out_dir}/warehouse", airline_registry, airport_registry)
        results.extend(tuple(r) for r in loaded.collect())
    except Exception as err:
        results.append(("load", None, 0, _first_line(err)))
    return _summary(spark, results)


def _first_line(err: Exception) -> str:
    text = "".join(traceback.format_exception_only(type(err), err)).strip()
    return text.splitlines()[0] if text else type(err).__name__
