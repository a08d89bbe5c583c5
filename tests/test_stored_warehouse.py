"""The loaded warehouse: declared tables, key checks, reconciliation, repair and the report."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import stored_keys as keys
from flightdeck.plans import stored_warehouse as jobs
from flightdeck.session import scratch_path
from flightdeck.sources.tables import read_loaded
from flightdeck.sources.warehouse import WAREHOUSE_SCHEMAS, append_rows, column_counts, create_tables
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

NAMES = ["create_tables", "warehouse_report", "check_warehouse", "warehouse_reconciliation", "rebuild_warehouse"]
RECORD = "run_id bigint, run_row bigint"


@pytest.mark.parametrize("name", NAMES)
def test_jobs_match_sql(spark, mid_dir, name):
    got = getattr(jobs, f"{name}_job")(spark, mid_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck(mid_dir), getattr(jobs, f"{name.upper()}_SQL")))


def warehouse(spark, airlines=(), airports=(), flights=(), departures=(), arrivals=()):
    """Small warehouse tables; flights and details name only the columns the checks read."""
    def table(rows, columns):
        return spark.createDataFrame(list(rows), f"{columns}, {RECORD}")
    full = {
        "airlines": table(airlines, "id bigint, name string, iata_code string, icao_code string"),
        "airports": table(airports, "id bigint, name string, iata_code string, icao_code string, timezone string"),
        "flights": table(flights, "id bigint, airline_id bigint, departure_airport_id bigint, arrival_airport_id bigint"),
        "departure_detail": table(departures, "flight_id bigint, delay int"),
        "arrival_detail": table(arrivals, "flight_id bigint, gate string"),
    }
    return full


def test_planted_key_faults_are_found(spark):
    tables = warehouse(
        spark,
        airlines=[(1, "Alba", "AL", "ALBA", 1, 1), (1, "Alba", "Alba", None, 1, 2), (None, "Bora", None, "BORAX", 1, 3)],
        airports=[(5, "Eins", "é€zz", "EINS", "Etc/GMT", 1, 1), (6, "Zwei", "ZWE", "ZWEI", None, 1, 2)],
        flights=[(10, 1, 5, 6, 1, 1), (11, 9, 5, None, 1, 2), (12, 9, 7, 7, 1, 3)],
        departures=[(10, 0, 1, 1), (10, 5, 1, 1), (99, 0, 1, 4)], arrivals=[(None, "A", 1, 1)])
    found = {(r["table_name"], r["column_name"], r["rule"], r["value"]): r["row_count"]
             for r in keys.check_warehouse(tables).collect()}
    assert found == {
        ("airlines", "id", "repeated", "1"): 2, ("airlines", "id", "null", None): 1,
        ("airlines", "iata_code", "too_long", "Alba"): 1, ("airlines", "icao_code", "too_long", "BORAX"): 1,
        ("airports", "iata_code", "too_long", "é€zz"): 1,
        ("flights", "airline_id", "orphan", "9"): 2, ("flights", "arrival_airport_id", "null", None): 1,
        ("flights", "departure_airport_id", "orphan", "7"): 1, ("flights", "arrival_airport_id", "orphan", "7"): 1,
        ("departure_detail", "flight_id", "repeated", "10"): 2, ("departure_detail", "flight_id", "orphan", "99"): 1,
        ("arrival_detail", "flight_id", "null", None): 1,
    }


def test_every_finding_of_the_reconciliation(spark):
    one = dict(airlines=[(1, "A", None, None, 7, 1), (2, "A", None, None, 7, 2)],
               airports=[(1, "E", None, None, None, 7, 1), (2, "E", None, None, None, 7, 1), (3, "E", None, None, None, 7, 2)],
               flights=[(1, 1, 1, 1, 7, 1)], departures=[(1, 0, 7, 1), (2, 0, 7, 2)])
    log = spark.createDataFrame(
        [(7, t, "committed") for t in ["airlines", "airports", "flights", "arrival_detail", "Flights"]]
        + [(7, "departure_detail", "failed"), (7, "airlines", "committed"), (8, "airlines", "committed")],
        "run_id bigint, target_table string, status string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in keys.reconcile_loads(warehouse(spark, **one), log).collect()}
    assert got == {
        (7, "airlines"): (2, 2, 0, 0, "ok"), (7, "airports"): (1, 3, 1, 0, "appended_twice"),
        (7, "flights"): (1, 1, 0, 1, "incomplete"), (7, "departure_detail"): (0, 2, 0, 0, "uncommitted"),
        (7, "arrival_detail"): (1, 0, 0, 2, "lost"), (7, "Flights"): (1, 0, 0, 2, "lost"),
        (8, "airlines"): (1, 0, 0, 0, "lost"),
    }


def test_rebuilding_keeps_each_record_once_and_settles(spark):
    tables = warehouse(
        spark,
        airlines=[(3, "Alba", None, "ALB", 1, 1), (2, "Alba", None, "ALB", 2, 1), (4, "alba", None, "ALB", 2, 2)],
        airports=[(5, "Eins", "EIN", None, None, 1, 1), (8, "Eins", "EIN", None, None, 2, 1), (9, "Eins", "EIN", None, "+8", 2, 2)],
        flights=[(20, 3, 8, 9, 1, 1), (10, 3, 8, 77, 1, 1), (30, 4, None, 5, 2, 2)],
        departures=[(20, 6, 1, 1), (10, 5, 1, 1), (40, 1, 3, 3)], arrivals=[(31, "B", 2, 2)])
    once = keys.rebuild_warehouse(tables, scratch_path(spark, "rebuild-once"))
    assert_same_rows(spark_rows(once["flights"]), [(10, 2, 5, None, 1, 1), (30, 4, None, 5, 2, 2)])
    assert sorted(r["id"] for r in once["airlines"].collect()) == [2, 4]
    assert sorted(r["id"] for r in once["airports"].collect()) == [5, 9]
    assert_same_rows(spark_rows(once["departure_detail"]), [(10, 5, 1, 1)])
    assert_same_rows(spark_rows(once["arrival_detail"]), [(30, "B", 2, 2)])
    twice = keys.rebuild_warehouse(once, scratch_path(spark, "rebuild-twice"))
    for name, rows in once.items():
        assert_same_rows(spark_rows(twice[name]), spark_rows(rows))


def test_details_without_a_flight_are_set_aside(spark, mid_dir):
    out = scratch_path(spark, "rebuild-aside")
    loaded = read_loaded(spark, mid_dir)
    rebuilt = keys.rebuild_warehouse(loaded, out)
    for name in keys.DETAIL_TABLES:
        aside = spark.read.parquet(f"{out}/set_aside/{name}")
        assert aside.join(rebuilt["flights"], ["run_id", "run_row"], "left_semi").count() == 0
        records = loaded[name].select("run_id", "run_row").distinct().count()
        assert aside.count() + rebuilt[name].count() == records
        assert rebuilt[name].join(rebuilt["flights"], F.col("flight_id") == F.col("id"), "left_anti").count() == 0


def test_report_by_hand(spark):
    airports = spark.createDataFrame([(1, "Eins", "EIN"), (2, "Zwei", "ZWE"), (3, None, "DRE")],
                                     "id bigint, name string, iata_code string")
    flights = spark.createDataFrame(
        [(10, 1, 2, "X1", "active"), (11, 1, None, None, "Active"), (12, 2, 0, None, None), (13, 3, 4, "X2", "landed"), (14, 9, 9, "X3", "active")],
        "id bigint, departure_airport_id bigint, flight_duration int, flight_iata string, flight_status string")
    details = spark.createDataFrame(
        [(10, 10, "2026-05-01 23:59:59"), (10, 20, "2026-05-02 23:00:00"), (11, None, "2026-05-01 00:00:00"), (12, 0, None),
         (99, 60, "1969-12-31 22:30:00")], "flight_id bigint, delay int, actual string")
    details = details.withColumn("actual", F.to_timestamp("actual"))
    assert_same_rows(spark_rows(jobs.warehouse_report(airports, flights, details)), [
        ("active_percentage", 1, "active", 40.0), ("delay_by_airport", 1, "Eins", 15.0),
        ("duration_by_airport", 1, None, 4.0), ("duration_by_airport", 2, "Eins", 2.0),
        ("delay_by_hour", 1, "23", 15.0), ("delay_by_hour", 2, "22", 60.0), ("delay_by_hour", 3, "0", None),
        ("flights_by_airport", 1, "DRE", 1.0), ("flights_by_airport", 2, "EIN", 1.0), ("flights_by_airport", 3, "ZWE", 0.0)])
    empty = jobs.warehouse_report(airports.limit(0), flights.limit(0), details.limit(0))
    assert spark_rows(empty) == [("active_percentage", 1, "active", None)]


def test_rows_are_appended_by_column_name(spark):
    folder = tempfile.mkdtemp(prefix="declared-")
    create_tables(spark, folder, "appended")
    append_rows(spark.createDataFrame([("AL", 3, "Alba", None)], "iata_code string, id int, name string, icao_code string"),
                "airlines", "appended")
    assert [tuple(r) for r in spark.table("appended.airlines").collect()] == [(3, "Alba", "AL", None)]
    counts = {(r["table_name"], r["column_name"]): r["value_count"] for r in column_counts(spark, "appended").collect()}
    assert counts[("airlines", "name")] == 1 and counts[("airlines", "icao_code")] == 0
    assert len(counts) == sum(len(s.fields) for s in WAREHOUSE_SCHEMAS.values())
