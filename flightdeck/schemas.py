"""Column lists and explicit schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The flat feed: nested record paths joined with "_", in landing order,
# followed by the extract run and the provider's observation time.
FEED_RECORD_COLUMNS = [
    "flight_date", "flight_status", "aircraft", "live",
    "departure_airport", "departure_timezone", "departure_iata", "departure_icao",
    "departure_terminal", "departure_gate", "departure_delay",
    "departure_scheduled", "departure_estimated", "departure_actual",
    "departure_estimated_runway", "departure_actual_runway",
    "arrival_airport", "arrival_timezone", "arrival_iata", "arrival_icao",
    "arrival_terminal", "arrival_gate", "arrival_baggage", "arrival_scheduled",
    "arrival_delay", "arrival_estimated", "arrival_actual",
    "arrival_estimated_runway", "arrival_actual_runway",
    "airline_name", "airline_iata", "airline_icao",
    "flight_number", "flight_iata", "flight_icao", "flight_codeshared",
    "flight_codeshared_airline_name", "flight_codeshared_airline_iata",
    "flight_codeshared_airline_icao", "flight_codeshared_flight_number",
    "flight_codeshared_flight_iata", "flight_codeshared_flight_icao",
]
FEED_COLUMNS = FEED_RECORD_COLUMNS + ["run_id", "observed_at"]

_DOUBLE_FEED_COLUMNS = {"departure_delay", "arrival_delay"}


def _feed_field(name: str) -> T.StructField:
    if name in _DOUBLE_FEED_COLUMNS:
        return T.StructField(name, T.DoubleType())
    if name == "run_id":
        return T.StructField(name, T.LongType())
    if name == "observed_at":
        return T.StructField(name, T.TimestampType())
    return T.StructField(name, T.StringType())


FEED_SCHEMA = T.StructType([_feed_field(c) for c in FEED_COLUMNS])

# Time texts the cleaning stage parses: five departure times and the
# scheduled arrival. The other arrival times stay text.
DEPARTURE_TIME_COLUMNS = [
    "departure_scheduled", "departure_estimated", "departure_actual",
    "departure_estimated_runway", "departure_actual_runway",
]
PARSED_TIME_COLUMNS = DEPARTURE_TIME_COLUMNS + ["arrival_scheduled"]

# Columns the cleaning stage needs even when a batch holds no value in them.
REQUIRED_COLUMNS = ["flight_date", "flight_status", "departure_delay", "flight_number"] + PARSED_TIME_COLUMNS

CODESHARE_COLUMNS = [
    "flight_codeshared_airline_name", "flight_codeshared_airline_iata",
    "flight_codeshared_airline_icao", "flight_codeshared_flight_number",
    "flight_codeshared_flight_iata", "flight_codeshared_flight_icao",
]
UNKNOWN_FILL_COLUMNS = [
    "flight_status", "departure_terminal", "arrival_terminal",
    "departure_gate", "arrival_gate", "arrival_baggage",
]

# Columns that tell feed rows apart well enough to key a random sample on:
# the run and observation, the marketed flight, the operating flight of a
# codeshare, and the values that change between polls.
ROW_IDENTITY_COLUMNS = [
    "run_id", "observed_at", "flight_date", "departure_iata", "airline_name", "flight_number",
    "flight_codeshared_flight_iata", "flight_status", "departure_delay", "departure_scheduled",
    "arrival_scheduled",
]

# One landed HTTP response of the flights endpoint.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

_S = T.StringType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_AIRPORT_TIMES = ["scheduled", "estimated", "actual", "estimated_runway", "actual_runway"]

# The nested record as the endpoint sends it. Delays and live positions
# are JSON numbers; everything else is text.
RECORD_SCHEMA = _struct(
    ("flight_date", _S),
    ("flight_status", _S),
    ("departure", _struct(
        ("airport", _S), ("timezone", _S), ("iata", _S), ("icao", _S),
        ("terminal", _S), ("gate", _S), ("delay", _D),
        *[(t, _S) for t in _AIRPORT_TIMES])),
    ("arrival", _struct(
        ("airport", _S), ("timezone", _S), ("iata", _S), ("icao", _S),
        ("terminal", _S), ("gate", _S), ("baggage", _S), ("scheduled", _S), ("delay", _D),
        *[(t, _S) for t in _AIRPORT_TIMES if t != "scheduled"])),
    ("airline", _struct(("name", _S), ("iata", _S), ("icao", _S))),
    ("flight", _struct(
        ("number", _S), ("iata", _S), ("icao", _S),
        ("codeshared", _struct(
            ("airline_name", _S), ("airline_iata", _S), ("airline_icao", _S),
            ("flight_number", _S), ("flight_iata", _S), ("flight_icao", _S))))),
    ("aircraft", _struct(("registration", _S), ("iata", _S), ("icao", _S), ("icao24", _S))),
    ("live", _struct(
        ("updated", _S), ("latitude", _D), ("longitude", _D), ("altitude", _D),
        ("direction", _D), ("speed_horizontal", _D), ("speed_vertical", _D),
        ("is_ground", T.BooleanType()))),
)

PAGINATION_SCHEMA = _struct(("limit", T.LongType()), ("offset", T.LongType()),
                            ("count", T.LongType()), ("total", T.LongType()))

# A response body: pagination, the record list, or an error object.
BODY_SCHEMA = _struct(
    ("pagination", PAGINATION_SCHEMA),
    ("data", T.ArrayType(RECORD_SCHEMA)),
    ("error", _struct(("code", _S), ("message", _S))),
)

AIRPORT_REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", _S),
    T.StructField("iata_code", _S), T.StructField("icao_code", _S),
    T.StructField("timezone", _S), T.StructField("loaded_at", T.TimestampType()),
])
AIRLINE_REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", _S),
    T.StructField("iata_code", _S), T.StructField("icao_code", _S),
    T.StructField("loaded_at", T.TimestampType()),
])

# One attempt to append a run's rows to one warehouse table.
LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("target_table", _S), T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()), T.StructField("status", _S),
    T.StructField("error_message", _S),
])

# Warehouse tables, parents first: the order loads must follow.
TARGET_TABLES = ["airlines", "airports", "flights", "departure_detail", "arrival_detail"]

# Longest code each column may hold in the warehouse.
IATA_MAX_LENGTH = 3
ICAO_MAX_LENGTH = 4
