"""Landed API responses: validation, flattening, de-duplication and quarantine.

Bodies are parsed on the JVM into Spark's VARIANT type, which keeps JSON
types (a number stays a number) and lets one parse serve every check and
every leaf. A body "parses" when it is one complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.schemas import FEED_RECORD_COLUMNS, RESPONSE_SCHEMA
from flightdeck.session import scratch_path, stage
from flightdeck.sources.tables import read_responses

OK_STATUS = 200

# Leaf paths of a record, their flat names and types, in the flat table's order.
_AIRPORT = ["airport", "timezone", "iata", "icao", "terminal", "gate"]
_TIMES = ["estimated", "actual", "estimated_runway", "actual_runway"]
RECORD_LEAVES: list[tuple[str, str]] = (
    [("flight_date", "string"), ("flight_status", "string")]
    + [(f"departure.{k}", "string") for k in _AIRPORT] + [("departure.delay", "double")]
    + [(f"departure.{k}", "string") for k in ["scheduled"] + _TIMES]
    + [(f"arrival.{k}", "string") for k in _AIRPORT + ["baggage", "scheduled"]]
    + [("arrival.delay", "double")] + [(f"arrival.{k}", "string") for k in _TIMES]
    + [(f"airline.{k}", "string") for k in ["name", "iata", "icao"]]
    + [(f"flight.{k}", "string") for k in ["number", "iata", "icao"]]
    + [(f"flight.codeshared.{k}", "string") for k in
       ["airline_name", "airline_iata", "airline_icao", "flight_number", "flight_iata", "flight_icao"]]
    + [(f"aircraft.{k}", "string") for k in ["registration", "iata", "icao", "icao24"]]
    + [("live.updated", "string")]
    + [(f"live.{k}", "double") for k in
       ["latitude", "longitude", "altitude", "direction", "speed_horizontal", "speed_vertical"]]
    + [("live.is_ground", "boolean")]
)


def leaf_name(path: str) -> str:
    return path.replace(".", "_")


END_MARK = "<end>"


def _is_kind(v: Column, kind: str) -> Column:
    """Whether a (small) variant value is of ``kind``; only used on leaves and codes."""
    return F.coalesce(F.schema_of_variant(v).startswith(kind), F.lit(False))


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``v`` (the body parsed once), ``parses``, ``data`` (the record list) and ``has_data``.

    A body parses if it is one complete JSON object, with nothing but white
    space around it. It is read as the first of two list elements: a body
    that is cut off, or that something follows, gives another list or none.
    Repeated keys are valid JSON, so the session is set to accept them. The
    parse stands in a generator of one row, since filters on its result would
    otherwise be moved below it with a parse of their own.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{END_MARK}"]')))
    whole = (F.col("body").rlike(r"^[ \t\r\n]*\{") & (F.try_variant_get("_listed", "$[1]", "string") == END_MARK)
             & F.try_variant_get("_listed", "$[2]", "variant").isNull())
    return (responses.select("*", F.explode(F.array(listed)).alias("_listed"))
            .withColumn("parses", F.coalesce(whole, F.lit(False)))
            .withColumn("v", F.when(F.col("parses"), F.try_variant_get("_listed", "$[0]", "variant"))).drop("_listed")
            .withColumn("data", F.try_variant_get("v", "$.data", "array<variant>"))
            .withColumn("has_data", F.col("data").isNotNull()))


def scan_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Per response: whether the body parses, its record count, error code and page total.

    In strict mode the job fails on the first body that does not parse,
    raised from the executor that meets it.
    """
    parsed = with_parsed_body(responses)
    code = F.try_variant_get("v", "$.error.code", "variant")
    parses = F.col("parses")
    if strict:
        parses = F.when(parses, parses).otherwise(
            F.raise_error(F.concat(F.lit("malformed JSON body in response "), F.col("response_id").cast("string"))))
    return parsed.select(
        "response_id", "http_status", parses.alias("parses"),
        F.array_size("data").cast("int").alias("record_count"),
        F.when(F.col("parses") & _is_kind(code, "STRING"), F.try_variant_get("v", "$.error.code", "string"))
        .alias("error_code"),
        F.when(F.col("parses"), F.try_variant_get("v", "$.pagination.total", "bigint")).alias("page_total"))


JSON_SCAN_SQL = """
WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                     AND starts_with(trim(body), '{') AND ends_with(trim(body), '}') END, false) AS parses
  FROM api_responses)
SELECT response_id, http_status, parses,
       CASE WHEN parses THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.data') AS INTEGER) END END AS record_count,
       CASE WHEN parses THEN CASE WHEN json_type(body, '$.error.code') = 'VARCHAR'
            THEN body ->> '$.error.code' END END AS error_code,
       CASE WHEN parses THEN TRY_CAST(json_extract(body, '$.pagination.total') AS BIGINT) END AS page_total
FROM p
"""


def _leaves(record: Column) -> list[Column]:
    return [F.try_variant_get(record, f"$.{path}", kind).alias(leaf_name(path)) for path, kind in RECORD_LEAVES]


def flatten_records(responses: DataFrame) -> DataFrame:
    """One row per record of every body holding a data list, whatever its status.

    Columns: response_id, the 0-based record_index and one column per leaf,
    named by its path joined with '_'; leaves missing or under a null object
    are null. Flattening is a per-row generate: no shuffle.
    """
    parsed = with_parsed_body(responses).where("has_data")
    records = parsed.select("response_id", F.posexplode("data").alias("record_index", "record"))
    return records.select("response_id", F.col("record_index").cast("int"), *_leaves(F.col("record")))


def good_responses(responses: DataFrame) -> DataFrame:
    """Status 200 responses whose body is a JSON object with a data list."""
    return with_parsed_body(responses).where((F.col("http_status") == OK_STATUS) & F.col("has_data"))


def latest_good_pages(responses: DataFrame) -> DataFrame:
    """One good response per (run, offset): the latest fetched, ties by the larger id.

    The window is keyed by page, so a retried page costs only its attempts.
    """
    good = good_responses(responses)
    page = Window.partitionBy("run_id", "request_offset").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc())
    return good.withColumn("_pick", F.row_number().over(page)).where("_pick = 1").drop("_pick")


def quarantine_reason() -> Column:
    """Why a response cannot feed the record table; null for a good one (needs with_parsed_body)."""
    return (F.when(F.col("http_status") != OK_STATUS, F.lit("http_status"))
            .when(F.col("body").isNull(), F.lit("empty_body"))
            .when(~F.col("parses"), F.lit("malformed_body"))
            .when(~F.col("has_data"), F.lit("no_data_list")))


def flat_records(responses: DataFrame) -> DataFrame:
    """The flat record table: one good copy per page, every record flattened.

    Only ids, times and the record list cross the page window's shuffle;
    the raw text and parsed body stay behind.
    """
    good = (good_responses(responses)
            .select("response_id", "run_id", "request_offset", "fetched_at", "data"))
    page = Window.partitionBy("run_id", "request_offset").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc())
    pages = good.withColumn("_pick", F.row_number().over(page)).where("_pick = 1")
    records = pages.select("response_id", "run_id", "request_offset",
                           F.posexplode("data").alias("record_index", "record"))
    return records.select("response_id", "run_id", "request_offset", F.col("record_index").cast("int"),
                          *_leaves(F.col("record")))


def extract_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Land the flat record table and quarantine the responses that cannot feed it.

    Writes ``<out_dir>/records`` (Parquet) and ``<out_dir>/quarantine`` (the
    raw rows that are not 200 or whose body is not an object with a data
    list, plus a reason). The raw responses are only read, never rewritten,
    so a run can be replayed. Returns the landed records read back.
    """
    flat_records(responses).write.mode("overwrite").parquet(f"{out_dir}/records")
    (with_parsed_body(responses).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
     .select(*responses.columns, "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return responses.sparkSession.read.parquet(f"{out_dir}/records")


def records_as_feed(records: DataFrame, observed_at: Column | None = None) -> DataFrame:
    """Shape flat records as the flat feed (41 record columns, run_id, observed_at)."""
    cols = []
    for c in FEED_RECORD_COLUMNS:
        if c in records.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    obs = observed_at if observed_at is not None else F.lit(None).cast("timestamp")
    return records.select(*cols, F.col("run_id"), obs.alias("observed_at"))


# --- run bookkeeping -----------------------------------------------------------

def page_retries(responses: DataFrame) -> DataFrame:
    """Pages requested more than once in a run, with the outcome of the attempts."""
    return (responses.groupBy("run_id", "request_offset")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("http_status") == OK_STATUS).alias("ok_attempts"),
                 F.array_sort(F.collect_set("http_status")).alias("statuses"),
                 ((F.count("body") >= 2) & (F.min("body") == F.max("body"))).alias("same_body"))
            .where(F.col("attempts") >= 2))


PAGE_RETRIES_SQL = """
SELECT run_id, request_offset, count(*) AS attempts, count(*) FILTER (WHERE http_status = 200) AS ok_attempts,
       list_sort(list_distinct(list(http_status))) AS statuses,
       (count(body) >= 2 AND min(body) = max(body)) AS same_body
FROM api_responses GROUP BY ALL HAVING count(*) >= 2
"""


def missing_pages(responses: DataFrame) -> DataFrame:
    """Pages each run must fetch again because no good copy was landed."""
    good = good_responses(responses).select(
        "run_id", "request_offset",
        F.try_variant_get("v", "$.pagination.total", "bigint").alias("total"),
        F.try_variant_get("v", "$.pagination.limit", "bigint").alias("lim"))
    runs = (good.groupBy("run_id").agg(F.max("total").alias("total"), F.max("lim").alias("lim"))
            .where((F.col("lim") > 0) & (F.col("total") > 0)))
    expected = runs.select("run_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1,
                                                          F.col("lim"))).alias("request_offset"))
    landed = good.select("run_id", F.col("request_offset").cast("bigint"))
    return (expected.join(landed, ["run_id", "request_offset"], "left_anti")
            .select("run_id", F.col("request_offset").cast("int")))


_GOOD_SQL = """
good AS (
  SELECT *, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.pagination.total') AS BIGINT) END AS total,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.pagination.limit') AS BIGINT) END AS lim
  FROM api_responses
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
        AND json_type(body, '$.data') = 'ARRAY' END, false))"""

MISSING_PAGES_SQL = f"""
WITH {_GOOD_SQL},
runs AS (SELECT run_id, max(total) AS total, max(lim) AS lim FROM good GROUP BY run_id
         HAVING max(lim) > 0 AND max(total) > 0),
expected AS (SELECT run_id, unnest(range(0, total, lim)) AS request_offset FROM runs)
SELECT run_id, CAST(request_offset AS INTEGER) AS request_offset FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.run_id = e.run_id AND g.request_offset = e.request_offset)
"""


def run_fetch_summary(responses: DataFrame) -> DataFrame:
    """Per extract run: requests, failures, malformed bodies, pages and records landed."""
    parsed = with_parsed_body(responses).withColumn("record_count", F.array_size("data"))
    ok = (F.col("http_status") == OK_STATUS)
    usable = parsed.where(ok & F.col("parses"))
    # One copy per page: the latest fetched, ties by the larger id.
    page_records = (usable.groupBy("run_id", "request_offset")
                    .agg(F.max(F.struct("fetched_at", "response_id", "record_count")).alias("pick"))
                    .groupBy("run_id")
                    .agg(F.count(F.lit(1)).alias("pages"),
                         F.sum(F.coalesce(F.col("pick.record_count"), F.lit(0))).cast("bigint").alias("records")))
    totals = (parsed.groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(~ok).alias("http_errors"),
                   F.count_if(ok & ~F.col("parses")).alias("malformed"),
                   F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")))
    return (totals.join(page_records, "run_id", "left")
            .select("run_id", "requests", "http_errors", "malformed",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    "first_fetch", "last_fetch"))


RUN_FETCH_SUMMARY_SQL = """
WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                     AND starts_with(trim(body), '{') AND ends_with(trim(body), '}') END, false) AS parses
  FROM api_responses),
c AS (SELECT *, CASE WHEN parses THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
                     THEN json_array_length(body, '$.data') END END AS record_count FROM p),
pick AS (SELECT run_id, request_offset,
                arg_max_null(record_count, (fetched_at, response_id)) AS record_count
         FROM c WHERE http_status = 200 AND parses GROUP BY ALL),
pages AS (SELECT run_id, count(*) AS pages, sum(coalesce(record_count, 0)) AS records FROM pick GROUP BY run_id)
SELECT c.run_id, count(*) AS requests, count(*) FILTER (WHERE http_status <> 200) AS http_errors,
       count(*) FILTER (WHERE http_status = 200 AND NOT parses) AS malformed,
       CAST(coalesce(any_value(pages.pages), 0) AS BIGINT) AS pages,
       CAST(coalesce(any_value(pages.records), 0) AS BIGINT) AS records,
       min(fetched_at)::TIMESTAMP AS first_fetch, max(fetched_at)::TIMESTAMP AS last_fetch
FROM c LEFT JOIN pages USING (run_id) GROUP BY c.run_id
"""


def _object_entries(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _members(node: Column, prefix: Column, levels: int) -> Column:
    """(path, node) of an object's members; members that are objects are opened too, ``levels`` deep."""
    def opened(entry: Column) -> Column:
        path = F.concat_ws("_", prefix, entry["key"])
        itself = F.array(F.struct(path.alias("path"), entry["value"].alias("node")))
        if levels == 1:
            return itself
        return F.when(_is_kind(entry["value"], "OBJECT"), _members(entry["value"], path, levels - 1)).otherwise(itself)
    return F.flatten(F.transform(F.map_entries(_object_entries(node)), opened))


def unexpected_fields(responses: DataFrame) -> DataFrame:
    """Leaf paths outside the flat feed's columns, with the records and responses holding them.

    Object members become ``parent_child`` paths; every other non-null value
    is a leaf. One pass opens three levels. Objects nested deeper are staged
    and opened in turn until none is left.
    """
    parsed = with_parsed_body(responses).where("has_data")
    level = (parsed.select("response_id", F.posexplode("data").alias("record_index", "node"))
             .withColumn("path", F.lit(None).cast("string")))
    known, leaves = list(FEED_RECORD_COLUMNS), None
    while True:
        members = level.select("response_id", "record_index", F.explode(_members(F.col("node"), F.col("path"), 3)).alias("m"))
        nested = _is_kind(F.col("node"), "OBJECT")
        found = stage(members.select("response_id", "record_index", "m.path", "m.node")
                      .where(F.col("node").isNotNull() & ~F.is_variant_null("node") & (nested | ~F.col("path").isin(known))),
                      "record-fields")
        own = found.where(~nested).select("response_id", "record_index", "path")
        leaves = own if leaves is None else leaves.unionByName(own)
        level = found.where(nested)
        if level.isEmpty():
            break
    return (leaves.distinct().groupBy("path", "response_id").count().groupBy("path")
            .agg(F.sum("count").alias("records"), F.count(F.lit(1)).alias("responses")))


# --- landing -----------------------------------------------------------------

# Fetch times keep their microseconds and their offset when landed.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

def write_responses_json(responses: DataFrame, path: str) -> None:
    """Land responses as UTF-8 JSON lines, nulls written as null, replacing ``path``."""
    (responses.write.mode("overwrite").option("ignoreNullFields", False).option("encoding", "UTF-8")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def read_responses_json(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read landed responses with their explicit schema; malformed lines fail the job in strict mode."""
    return (spark.read.schema(RESPONSE_SCHEMA).option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def json_sink(responses: DataFrame, path: str) -> DataFrame:
    """Land the responses as JSON lines and read the landed copy back."""
    write_responses_json(responses, path)
    return read_responses_json(responses.sparkSession, path)


JSON_SINK_SQL = "SELECT response_id, run_id, fetched_at::TIMESTAMP AS fetched_at, request_offset, http_status, body FROM api_responses"


# --- jobs ----------------------------------------------------------------------

def json_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per response: parses, record count, string error code, page total."""
    return scan_responses(read_responses(spark, base_dir))


def flatten_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every body with a data list, leaf columns named by path."""
    return flatten_records(read_responses(spark, base_dir))


def page_retries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages requested more than once per run, with statuses and whether bodies agree."""
    return page_retries(read_responses(spark, base_dir))


def missing_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages each run still needs, from its largest total and page size."""
    return missing_pages(read_responses(spark, base_dir))


def run_fetch_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: requests, HTTP errors, malformed bodies, good pages, records, fetch span."""
    return run_fetch_summary(read_responses(spark, base_dir))


def unexpected_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null leaf paths outside the flat feed, with record and response counts."""
    return unexpected_fields(read_responses(spark, base_dir))


def extract_responses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat record table from one good copy per page (bad responses quarantined)."""
    return extract_responses(read_responses(spark, base_dir), scratch_path(spark, "extract"))


def json_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses landed as JSON lines and read back."""
    return json_sink(read_responses(spark, base_dir), scratch_path(spark, "landed-responses"))


# --- expected-result SQL for flattening ----------------------------------------------

def _leaf_sql(path: str, kind: str) -> str:
    ref = f"json_extract(r.rec, '$.{path}')"
    if kind == "string":
        return f"json_extract_string(r.rec, '$.{path}') AS {leaf_name(path)}"
    sql_type = {"double": "DOUBLE", "boolean": "BOOLEAN"}[kind]
    return f"TRY_CAST({ref} AS {sql_type}) AS {leaf_name(path)}"


_GOOD_BODY = ("coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND starts_with(trim(body), '{') "
              "AND ends_with(trim(body), '}') AND json_type(body, '$.data') = 'ARRAY' END, false)")

FLATTEN_RECORDS_SQL = f"""
WITH r AS (
  SELECT response_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$.data[' || i || ']') AS rec
  FROM (SELECT response_id, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i
        FROM api_responses WHERE {_GOOD_BODY}))
SELECT response_id, record_index, {", ".join(_leaf_sql(p, k) for p, k in RECORD_LEAVES)}
FROM r
"""

EXTRACT_RESPONSES_SQL = f"""
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_offset
                                 ORDER BY fetched_at DESC, response_id DESC) AS k
    FROM api_responses WHERE http_status = 200 AND {_GOOD_BODY}) WHERE k = 1),
r AS (
  SELECT response_id, run_id, request_offset, CAST(i AS INTEGER) AS record_index,
         json_extract(body, '$.data[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM pick))
SELECT response_id, run_id, request_offset, record_index,
       {", ".join(_leaf_sql(p, k) for p, k in RECORD_LEAVES)}
FROM r
"""
