"""Flattens JSON records into a table whose columns are found in the data, at any depth.

A first pass merges the records' types into one, which names every path of keys
and the type its values share; a second writes one row per record with one
column per path. Only the merged type reaches the driver, and it grows with the
number of different fields, not with the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.session import scratch_path, stage
from flightdeck.sources.responses import with_parsed_body
from flightdeck.sources.tables import read_responses

NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")
SUMMARY = "column_name string, data_type string, value_count bigint, distinct_count bigint"


@dataclass(frozen=True)
class FlatColumn:
    """A column of the flat table: its name, kind and SQL type, and the paths of keys that it is read from.

    ``beside_objects``: some records hold an object under one of the paths.
    """

    name: str
    kind: str
    sql_type: str
    paths: list[list[str]]
    beside_objects: bool


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart whose names differ in case only."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _is_object(node: Column) -> Column:
    return F.coalesce(F.schema_of_variant(node).startswith("OBJECT"), F.lit(False))


def at_path(node: Column, path: list[str], sql_type: str = "variant") -> Column:
    """The value under ``path``. Keys that a path expression can't name are looked up among the members."""
    named = "$"
    for key in path:
        if re.fullmatch(r"[\w -]+", key):
            named += f'["{key}"]'
        else:
            node, named = F.try_variant_get(node, named, "map<string,variant>").getItem(key), "$"
    return F.try_variant_get(node, named, sql_type)


def merged_types(records: DataFrame, nodes: list[Column]) -> list[T.DataType]:
    """The type that each node's values share over all records: objects are structs, values that differ in kind a variant."""
    def parsed(text: str) -> T.DataType:  # an object is written as a struct but for its first word; quoted keys stay
        return T.DataType.fromDDL(re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], text))

    return [parsed(text) for text in records.agg(*[F.schema_of_variant_agg(node) for node in nodes]).first()] if nodes else []


def leaves(merged: T.DataType, path: list[str]) -> Iterator[tuple[list[str], T.DataType]]:
    """(path, type) of everything in a merged type that is neither an object nor always null."""
    if isinstance(merged, T.StructType):
        for field in merged:
            yield from leaves(field.dataType, [*path, field.name])
    elif not isinstance(merged, T.NullType):
        yield path, merged


def kind_of(sql_type: str) -> str:
    if sql_type.startswith(NUMBER_TYPES):
        return "number"
    if sql_type.startswith("ARRAY"):
        return "list"
    return {"STRING": "text", "BOOLEAN": "boolean"}.get(sql_type, "mixed")


def find_columns(records: DataFrame) -> list[FlatColumn]:
    """The columns that the variant column ``record`` needs, sorted by name.

    One pass finds them all, unless values of different kinds share a path:
    there the next pass merges objects and other values apart. Paths whose
    keys join to the same name share a column.
    """
    found: dict[str, list[tuple[list[str], str, bool]]] = {}

    def add(path: list[str], merged: T.DataType, beside_objects: bool = False) -> None:
        if path and not isinstance(merged, T.NullType):
            found.setdefault("_".join(path), []).append((path, merged.simpleString().upper(), beside_objects))

    members = list(leaves(merged_types(records, [F.col("record")])[0], []))
    while members:
        unclear = []
        for path, merged in members:
            if isinstance(merged, T.VariantType):
                unclear.append(path)
            else:
                add(path, merged)
        nodes = [at_path(F.col("record"), path) for path in unclear]
        types = merged_types(records, [F.when(kind, node) for node in nodes for kind in (_is_object(node), ~_is_object(node))])
        members = []
        for path, objects, others in zip(unclear, types[::2], types[1::2], strict=True):
            members += leaves(objects, path)
            add(path, others, beside_objects=isinstance(objects, T.StructType))
    columns = []
    for name, sources in sorted(found.items()):
        types = {sql_type for _, sql_type, _ in sources}
        kinds = {kind_of(t) for t in types}
        kind = kinds.pop() if len(kinds) == 1 else "mixed"
        shared = types.pop() if len(types) == 1 else "DOUBLE"
        sql_type = {"number": shared, "boolean": "BOOLEAN"}.get(kind, "STRING")
        columns.append(FlatColumn(name, kind, sql_type, sorted(path for path, *_ in sources), any(beside for *_, beside in sources)))
    return columns


def value_of(column: FlatColumn) -> Column:
    """A record's value for a column, in its type; lists and values of mixed kinds are kept as JSON text."""
    def read(path: list[str]) -> Column:
        node = at_path(F.col("record"), path)
        if column.kind in ("number", "boolean", "text"):
            value = at_path(F.col("record"), path, column.sql_type)
            return F.when(~_is_object(node), value) if column.beside_objects else value
        number = F.try_variant_get(node, "$", "double")
        whole = (F.schema_of_variant(node) == "DOUBLE") & (number == F.floor(number)) & (F.abs(number) < 2.0 ** 53)
        text = F.when(whole, number.cast("bigint").cast("string")).otherwise(F.to_json(node))
        return F.when(~_is_object(node) & ~F.is_variant_null(node), text)
    return F.coalesce(*[read(path) for path in column.paths]).alias(column.name)


def write_flat_table(records: DataFrame, path: str) -> list[FlatColumn]:
    """Write one row per record and one column per path found to ``path``, and return the columns.

    Nothing is written if no record holds a value, since a table needs a column.
    """
    columns = find_columns(records)
    if columns:
        with exact_names(records.sparkSession):
            records.select(*[value_of(c) for c in columns]).write.parquet(path)
    return columns


def describe_columns(flat: DataFrame, columns: list[FlatColumn]) -> DataFrame:
    """Per column: its kind, the rows that hold a value, and how many different values there are.

    Equal values are counted together before they are counted apart, so a
    frequent value moves once from each partition.
    """
    def text(column: FlatColumn) -> Column:
        own = F.col("`" + column.name.replace("`", "``") + "`")
        return (own + F.lit(0.0) if column.sql_type == "DOUBLE" else own).cast("string")  # -0.0 equals 0.0

    values = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.lit(c.kind).alias("data_type"), text(c).alias("value"))
                       for c in columns])
    return (flat.select(F.inline(values)).where("value is not null")
            .groupBy("column_name", "data_type", "value").count()
            .groupBy("column_name", "data_type")
            .agg(F.sum("count").alias("value_count"), F.count(F.lit(1)).alias("distinct_count")))


def response_records(responses: DataFrame) -> DataFrame:
    """Every element of every body's data list, as the variant column ``record``.

    The list is read where it is exploded. As a column of its own it would be
    read again by each filter that Spark derives from exploding it.
    """
    return with_parsed_body(responses).select(F.explode(F.try_variant_get("v", "$.data", "array<variant>")).alias("record"))


def flatten_any_depth(responses: DataFrame, path: str) -> DataFrame:
    """Write the landed records' flat table to ``path`` and describe its columns."""
    spark = responses.sparkSession
    columns = write_flat_table(response_records(responses), path)
    if not columns:
        return spark.createDataFrame([], SUMMARY)
    with exact_names(spark):
        return stage(describe_columns(spark.read.parquet(path), columns), "flat-columns")


def flatten_any_depth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columns found in the landed records, with their kinds and value counts."""
    return flatten_any_depth(read_responses(spark, base_dir), scratch_path(spark, "flat-records"))


# Lists are values here, so nothing below a list counts as a path.
FLATTEN_ANY_DEPTH_SQL = r"""
WITH records AS (
  SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS record FROM api_responses
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' END, false)),
leaves AS (
  SELECT replace(substr(t.fullkey, 3), '.', '_') AS column_name, t.value,
         CASE t.type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind
  FROM records, json_tree(records.record) AS t
  WHERE t.type NOT IN ('OBJECT', 'NULL') AND t.fullkey <> '$' AND NOT contains(t.fullkey, '['))
SELECT column_name, CASE WHEN min(kind) = max(kind) THEN min(kind) ELSE 'mixed' END AS data_type, count(*) AS value_count,
       count(DISTINCT CASE WHEN kind = 'number' THEN CAST(CAST(value AS DOUBLE) AS VARCHAR) ELSE CAST(value AS VARCHAR) END) AS distinct_count
FROM leaves GROUP BY column_name
"""
