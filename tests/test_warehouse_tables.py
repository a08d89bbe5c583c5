"""Declared warehouse tables and type conforming."""

from __future__ import annotations

import tempfile

import pytest

from flightdeck.sources.warehouse import WAREHOUSE_SCHEMAS, conform, create_tables


def test_create_tables_declares_typed_tables(spark):
    folder = tempfile.mkdtemp(prefix="warehouse-")
    spark.sql("CREATE DATABASE IF NOT EXISTS wh_test")
    names = create_tables(spark, folder, "wh_test")
    for name in names:
        table = name.split(".")[1]
        assert spark.table(name).schema.simpleString() == WAREHOUSE_SCHEMAS[table].simpleString()
    create_tables(spark, folder, "wh_test")  # declaring again changes nothing


def test_conform_rounds_half_away_and_orders_columns(spark):
    df = spark.createDataFrame([(2.5, 1, "g", "t", None, None, None, None, None),
                                (0.4, 2, None, None, None, None, None, None, None),
                                (-2.5, 3, None, None, None, None, None, None, None)],
                               "delay double, flight_id int, gate string, terminal string, scheduled timestamp, "
                               "estimated timestamp, actual timestamp, estimated_runway timestamp, "
                               "actual_runway timestamp")
    out = conform(df, "departure_detail")
    assert out.columns == WAREHOUSE_SCHEMAS["departure_detail"].fieldNames()
    assert [r["delay"] for r in out.orderBy("flight_id").collect()] == [3, 0, -3]
    with pytest.raises(ValueError):
        conform(df.drop("gate"), "departure_detail")
