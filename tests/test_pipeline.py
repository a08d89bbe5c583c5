"""Pipeline stages and connectors: row counts, ids, links and round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import pipeline
from flightdeck.schemas import FEED_SCHEMA, TARGET_TABLES
from flightdeck.sources import csv as csv_io
from flightdeck.sources.tables import read_airline_registry, read_airport_registry, read_feed, read_responses
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    out = tempfile.mkdtemp(prefix="pipeline-")
    feed = read_feed(spark, small_dir)
    summary = {r["table_name"]: r["rows"] for r in pipeline.transform_flights(feed, f"{out}/tables").collect()}
    airlines, airports = read_airline_registry(spark, small_dir), read_airport_registry(spark, small_dir)
    first = pipeline.load_tables(f"{out}/tables", f"{out}/wh", airlines, airports).collect()
    second = pipeline.load_tables(f"{out}/tables", f"{out}/wh", airlines, airports).collect()
    return out, feed, summary, first, second


def test_transform_writes_every_row_to_every_table(loaded):
    out, feed, summary, _, _ = loaded
    n = feed.count()
    assert summary["wide"] == n
    for name in TARGET_TABLES:
        assert summary[name] == n


def test_wide_table_drops_empty_columns_and_keeps_required(spark, loaded):
    out = loaded[0]
    wide = pipeline.numbered(spark.read.parquet(f"{out}/tables/wide"))
    assert "aircraft" not in wide.columns and "flight_codeshared" not in wide.columns
    assert wide.where(F.col("flight_number").isNull() | F.col("flight_status").isNull()).count() == 0
    assert wide.select("flight_row").distinct().count() == wide.count()
    assert wide.agg(F.min("flight_row"), F.max("flight_row")).first() == (1, wide.count())


def test_load_appends_with_continuing_ids(spark, loaded):
    out, feed, _, first, second = loaded
    assert all(r["error"] is None for r in first + second)
    n = feed.count()
    flights = spark.read.parquet(f"{out}/wh/flights")
    assert flights.count() == 2 * n
    assert flights.agg(F.min("id"), F.max("id")).first() == (1, 2 * n)
    # Dimensions are appended once: the second load finds every tuple known.
    assert {r["table_name"]: r["rows"] for r in second}["airlines"] == 0
    detail = spark.read.parquet(f"{out}/wh/departure_detail")
    assert detail.join(flights, detail["flight_id"] == flights["id"], "left_anti").count() == 0


def test_foreign_keys_point_at_known_dimensions(spark, loaded, small_dir):
    out = loaded[0]
    flights = spark.read.parquet(f"{out}/wh/flights")
    airlines = read_airline_registry(spark, small_dir).select("id").unionByName(
        spark.read.parquet(f"{out}/wh/airlines").select("id"))
    linked = flights.where(F.col("airline_id").isNotNull())
    assert linked.count() == flights.count()
    assert linked.join(airlines, linked["airline_id"] == airlines["id"], "left_anti").count() == 0


def test_details_wait_for_their_flights(spark, loaded, small_dir):
    out, feed = loaded[:2]
    airlines, airports = read_airline_registry(spark, small_dir), read_airport_registry(spark, small_dir)
    broken = tempfile.mkdtemp(prefix="broken-")
    for name in TARGET_TABLES:  # the flights lack a column, so they can't load
        table = spark.read.parquet(f"{out}/tables/{name}")
        (table.drop("flight_status") if name == "flights" else table).write.parquet(f"{broken}/tables/{name}")
    failed = {r["table_name"]: r for r in pipeline.load_tables(f"{broken}/tables", f"{broken}/wh", airlines, airports).collect()}
    assert all(failed[t]["error"] and not failed[t]["rows"] for t in ["flights", "departure_detail", "arrival_detail"])
    pipeline.load_tables(f"{out}/tables", f"{broken}/wh", airlines, airports)
    for name in ["departure_detail", "arrival_detail"]:
        detail = spark.read.parquet(f"{broken}/wh/{name}")
        assert detail.count() == detail.select("flight_id").distinct().count() == feed.count()


def test_a_failed_detail_table_loads_again_alone(spark, loaded, small_dir):
    out, feed = loaded[:2]
    airlines, airports = read_airline_registry(spark, small_dir), read_airport_registry(spark, small_dir)
    broken = tempfile.mkdtemp(prefix="retry-")
    for name in TARGET_TABLES:  # the arrival details lack a column at first
        table = spark.read.parquet(f"{out}/tables/{name}")
        (table.drop("gate") if name == "arrival_detail" else table).write.parquet(f"{broken}/tables/{name}")
    first = {r["table_name"]: r["error"] for r in pipeline.load_tables(f"{broken}/tables", f"{broken}/wh", airlines, airports).collect()}
    assert [t for t, error in first.items() if error] == ["arrival_detail"]
    spark.read.parquet(f"{out}/tables/arrival_detail").write.mode("overwrite").parquet(f"{broken}/tables/arrival_detail")
    again = pipeline.load_tables(f"{broken}/tables", f"{broken}/wh", airlines, airports, only=["arrival_detail"]).collect()
    assert [(r["table_name"], r["rows"], r["error"]) for r in again] == [("arrival_detail", feed.count(), None)]
    flights, detail = (spark.read.parquet(f"{broken}/wh/{t}") for t in ("flights", "arrival_detail"))
    assert flights.count() == feed.count()
    assert detail.join(flights, detail["flight_id"] == flights["id"], "left_semi").count() == feed.count()


def test_columns_the_feed_never_reports_are_filled(spark, loaded):
    feed = loaded[1]
    never = ["airline_icao", "flight_icao", "arrival_iata", "arrival_baggage", "departure_gate", "departure_estimated"]
    bare = feed.withColumns({c: F.lit(None).cast(feed.schema[c].dataType) for c in never})
    out = tempfile.mkdtemp(prefix="bare-")
    pipeline.transform_flights(bare, out)
    arrival, departure = spark.read.parquet(f"{out}/arrival_detail"), spark.read.parquet(f"{out}/departure_detail")
    assert arrival.where("baggage = 'unknown'").count() == feed.count()
    assert departure.where("gate = 'unknown' and estimated is null").count() == feed.count()


def test_etl_run_reaches_the_warehouse(spark, small_dir):
    out = tempfile.mkdtemp(prefix="etl-")
    report = pipeline.etl_run(read_responses(spark, small_dir), out, read_airline_registry(spark, small_dir),
                              read_airport_registry(spark, small_dir)).collect()
    stages = {(r["stage"], r["table_name"]): r for r in report}
    assert all(r["error"] is None for r in report)
    assert stages[("extract", "feed")]["rows"] > 0
    assert stages[("load", "flights")]["rows"] == stages[("extract", "feed")]["rows"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_round_trip(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = tempfile.mkdtemp(prefix="csv-")
    got = csv_io.csv_round_trip(read_feed(spark, base), out)
    assert_same_rows(spark_rows(got), duck_rows(duck(base), csv_io.CSV_ROUND_TRIP_SQL))


def test_csv_keeps_commas_quotes_blanks_and_lines(spark):
    names = FEED_SCHEMA.fieldNames()
    row = dict.fromkeys(names)
    # Made-up values for the test: commas, quotes, a line break, blanks and non-ASCII text.
    row.update(departure_gate="C7,C8", departure_airport='Quote "Intl" ', arrival_airport="Line\nbreak",
               airline_name="  Ünïcødé 航空", flight_status="null", flight_number="")
    df = spark.createDataFrame([tuple(row[n] for n in names)], FEED_SCHEMA)
    back = csv_io.csv_round_trip(df, tempfile.mkdtemp(prefix="csv-edge-")).first()
    assert back["departure_gate"] == "C7,C8"
    assert back["departure_airport"] == 'Quote "Intl" '
    assert back["arrival_airport"] == "Line\nbreak"
    assert back["airline_name"] == "  Ünïcødé 航空"
    assert back["flight_status"] is None and back["flight_number"] is None
