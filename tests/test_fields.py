"""Flat tables whose columns come from the data: made-up records and the landed ones."""

from __future__ import annotations

import json

import pytest

from flightdeck.session import scratch_path
from flightdeck.sources import fields
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

# Made-up records: a field deeper than one pass, mixed kinds, names differing in case, odd keys.
RECORDS = [
    {"number": 1, "Number": "a", "deep": {"b": {"c": {"d": {"e": {"f": True}}}}}, "list": [1, {"x": 2}], "any": 1},
    {"number": 1.0, "Number": " a", "deep": {"b": None}, "list": [], "any": "1", "odd'\"?.key": {"in side": ""}},
    {"number": 2.5, "Number": "A", "deep": "text", "list": None, "any": {"inner": 0}, "gone": None},
    {"any": 1.0},
    None,
]
WANT = {
    ("number", "number", 3, 2), ("Number", "text", 3, 3), ("deep_b_c_d_e_f", "boolean", 1, 1), ("deep", "text", 1, 1),
    ("list", "list", 2, 2), ("any", "mixed", 3, 2), ("any_inner", "number", 1, 1), ("odd'\"?.key_in side", "text", 1, 1),
}


def _responses(spark, bodies):
    rows = [(i, 1, None, i, 500, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, run_id long, fetched_at timestamp, request_offset int, http_status int, body string")


def test_columns_are_found_at_any_depth(spark):
    bodies = [json.dumps({"data": RECORDS}), '{"data": [', None, "[]", '{"data": {}}']
    path = scratch_path(spark, "flat-test")
    got = fields.flatten_any_depth(_responses(spark, bodies), path)
    assert {tuple(r) for r in got.collect()} == WANT
    with fields.exact_names(spark):
        flat = spark.read.parquet(path)
        assert flat.count() == len(RECORDS) and set(flat.columns) == {name for name, *_ in WANT}
        assert [r[0] for r in flat.select("any").where("any is not null").collect()].count("1") == 2


def test_a_new_field_adds_its_column_only(spark):
    more = [*RECORDS, {"live": {"fuel": {"left": 3e2}}}]
    got = fields.flatten_any_depth(_responses(spark, [json.dumps({"data": more})]), scratch_path(spark, "flat-test"))
    assert {tuple(r) for r in got.collect()} == WANT | {("live_fuel_left", "number", 1, 1)}


def test_values_beside_objects_and_odd_keys(spark):
    """Made-up records: objects and other values under one path, several levels of that, and keys that read like type names."""
    data = [
        {"a": 1, "": "empty", "OBJECT<": {"x`y": 1, "order": [{"X": 1, "x": "s"}]}, "12": True, "a_b": 2.5},
        {"a": {"b": "text", "c": 1.5}, "OBJECT<": {"x`y": {"deep": False}, "order": [2]}, "12": None},
        {"a": {"b": {"d": 7}, "c": 2}, "": {"": 0}, "OBJECT<": "STRING"},
        {"a": 1.0}, 5, "text", ["a"], {},
    ]
    path = scratch_path(spark, "flat-test")
    got = fields.flatten_any_depth(_responses(spark, [json.dumps({"data": data})]), path)
    assert {tuple(r) for r in got.collect()} == {
        ("a", "number", 2, 1), ("a_b", "mixed", 2, 2), ("a_c", "number", 2, 2), ("a_b_d", "number", 1, 1), ("", "text", 1, 1),
        ("_", "number", 1, 1), ("OBJECT<", "text", 1, 1), ("OBJECT<_x`y", "number", 1, 1), ("OBJECT<_x`y_deep", "boolean", 1, 1),
        ("OBJECT<_order", "list", 2, 2), ("12", "boolean", 1, 1)}
    assert spark.read.parquet(path).count() == len(data)


def test_columns_without_mixed_values_are_found_in_one_pass(spark, monkeypatch):
    passes = []
    merged = fields.merged_types
    monkeypatch.setattr(fields, "merged_types", lambda records, nodes: passes.append(len(nodes)) or merged(records, nodes))
    deep = {"a": {"b": {"c": {"d": {"e": {"f": 1}}}}}}
    records = fields.response_records(_responses(spark, [json.dumps({"data": [deep]})]))
    assert [c.name for c in fields.find_columns(records)] == ["a_b_c_d_e_f"]
    assert sum(map(bool, passes)) == 1


def test_bodies_are_searched_for_records_once(spark):
    plan = fields.response_records(_responses(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.data") == 1


def test_records_without_values_give_no_columns(spark):
    got = fields.flatten_any_depth(_responses(spark, ['{"data": [{}, {"a": null}]}']), scratch_path(spark, "flat-test"))
    assert got.columns == ["column_name", "data_type", "value_count", "distinct_count"] and got.collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(spark_rows(fields.flatten_any_depth_job(spark, base)), duck_rows(duck(base), fields.FLATTEN_ANY_DEPTH_SQL))
