"""The fourteen fill rules of the cleaning stage, as DataFrame operators.

Each rule only ever replaces a missing value, so every fill is idempotent
and never changes a value that was given. All rules are row-wise and fuse
into one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import rules
from flightdeck.functions.times import parse_date, parse_time
from flightdeck.schemas import CODESHARE_COLUMNS, DEPARTURE_TIME_COLUMNS, PARSED_TIME_COLUMNS, UNKNOWN_FILL_COLUMNS


def fill_unknown(df: DataFrame) -> DataFrame:
    """Missing status, terminals, gates and baggage belt become 'unknown'."""
    present = [c for c in UNKNOWN_FILL_COLUMNS if c in df.columns]
    return df.fillna(rules.UNKNOWN, subset=present)


def fill_zero(df: DataFrame) -> DataFrame:
    """A missing delay is zero minutes; a missing flight number is the text '0'."""
    return df.withColumns({"departure_delay": rules.delay_or_zero(),
                           "flight_number": rules.flight_number_filled()})


def fill_codeshare(df: DataFrame) -> DataFrame:
    """Codeshare columns of a row that is not a codeshare become 'N/A'."""
    present = [c for c in CODESHARE_COLUMNS if c in df.columns]
    return df.fillna(rules.NOT_APPLICABLE, subset=present)


def fill_arrival_timezone(df: DataFrame) -> DataFrame:
    """A missing arrival zone takes the arrival IATA code, as the source does."""
    return df.withColumn("arrival_timezone", rules.arrival_timezone_filled())


def fill_flight_codes(df: DataFrame) -> DataFrame:
    """Flight IATA and ICAO codes fill each other, then fall back to the number."""
    return df.withColumns({"flight_iata": rules.flight_iata_filled(),
                           "flight_icao": rules.flight_icao_filled(),
                           "flight_number": rules.flight_number_filled()})


def fill_arrival_airport(df: DataFrame) -> DataFrame:
    """A missing arrival airport name takes the (filled) flight number."""
    return df.withColumn("arrival_airport", rules.arrival_airport_filled())


def fill_airline_codes(df: DataFrame) -> DataFrame:
    """Airline IATA and ICAO codes fill each other, then fall back to the name."""
    return df.withColumns({"airline_iata": rules.airline_iata_filled(),
                           "airline_icao": rules.airline_icao_filled()})


def parse_datetimes(df: DataFrame) -> DataFrame:
    """Parse the six time texts and the flight date; bad text becomes null."""
    present = {c: parse_time(c) for c in PARSED_TIME_COLUMNS if c in df.columns}
    if "flight_date" in df.columns:
        present["flight_date"] = parse_date("flight_date")
    return df.withColumns(present)


def fill_departure_times(df: DataFrame) -> DataFrame:
    """Active flights: actual departure from scheduled, then runway times from actual.

    Reads raw time texts, so it is applied before the texts are replaced.
    """
    return df.withColumns({
        "departure_actual": rules.actual_departure_filled(),
        "departure_estimated_runway": rules.runway_time_filled("departure_estimated_runway"),
        "departure_actual_runway": rules.runway_time_filled("departure_actual_runway"),
    })


# Columns that cleaning fills or parses; each is there after it, even if the feed never reports it.
CLEANED_COLUMNS = [
    *UNKNOWN_FILL_COLUMNS, *CODESHARE_COLUMNS, *DEPARTURE_TIME_COLUMNS, "arrival_scheduled", "flight_date", "departure_delay",
    "flight_iata", "flight_icao", "flight_number", "arrival_airport", "arrival_timezone", "arrival_iata", "airline_iata", "airline_icao",
]


def clean_feed(df: DataFrame) -> DataFrame:
    """All fill rules and parses in one projection over the raw feed.

    Times become timestamps (the active-flight fills applied), the flight
    date a date, and every text fill is applied. Delay stays fractional.
    """
    # Each text is parsed once, in a step of its own; the fills then read the parsed times.
    parsed = df.withColumns({**{c: parse_time(c) for c in (*DEPARTURE_TIME_COLUMNS, "arrival_scheduled")},
                             "flight_date": parse_date("flight_date")})
    departed = F.coalesce("departure_actual", F.when(rules.is_active(), F.col("departure_scheduled")))
    times = {"departure_actual": departed,
             **{c: F.coalesce(c, F.when(rules.is_active(), departed)) for c in ("departure_estimated_runway", "departure_actual_runway")}}
    texts = {
        "departure_delay": rules.delay_or_zero(),
        "flight_iata": rules.flight_iata_filled(),
        "flight_icao": rules.flight_icao_filled(),
        "flight_number": rules.flight_number_filled(),
        "arrival_airport": rules.arrival_airport_filled(),
        "arrival_timezone": rules.arrival_timezone_filled(),
        "airline_iata": rules.airline_iata_filled(),
        "airline_icao": rules.airline_icao_filled(),
    }
    # Every text is filled from the raw columns, then all replace at once.
    out = parsed.withColumns({**times, **{k: v for k, v in texts.items() if k in df.columns}})
    return fill_codeshare(fill_unknown(out))


# --- per-rule projections, as the cleaning stage exposes them -----------------

def fill_unknown_view(feed: DataFrame) -> DataFrame:
    """Status, terminals, gates and baggage of every row, missing ones as 'unknown'."""
    return fill_unknown(feed.select(*UNKNOWN_FILL_COLUMNS))


def fill_zero_view(feed: DataFrame) -> DataFrame:
    """Delay and flight number of every row, a missing delay as 0 and a missing number as '0'."""
    return fill_zero(feed.select("departure_delay", "flight_number"))


def fill_actual_departure_view(feed: DataFrame) -> DataFrame:
    """Status, scheduled and actual departure of every row.

    Active flights without an actual time take the scheduled one.
    """
    return feed.select("flight_status",
                       parse_time("departure_scheduled").alias("departure_scheduled"),
                       rules.actual_departure_filled().alias("departure_actual"))


def fill_runway_times_view(feed: DataFrame) -> DataFrame:
    """Status, filled actual departure and both runway times of every row, filled for active flights."""
    return feed.select(
        "flight_status",
        rules.actual_departure_filled().alias("departure_actual"),
        rules.runway_time_filled("departure_estimated_runway").alias("departure_estimated_runway"),
        rules.runway_time_filled("departure_actual_runway").alias("departure_actual_runway"))


def fill_codeshare_view(feed: DataFrame) -> DataFrame:
    """The six codeshare columns of every row, missing values as 'N/A'."""
    return fill_codeshare(feed.select(*CODESHARE_COLUMNS))


def fill_arrival_timezone_view(feed: DataFrame) -> DataFrame:
    """Arrival code and zone of every row, a missing zone replaced by the code."""
    return feed.select("arrival_iata", rules.arrival_timezone_filled().alias("arrival_timezone"))


def fill_flight_codes_view(feed: DataFrame) -> DataFrame:
    """Flight number, IATA and ICAO code of every row, each filled from the others."""
    return feed.select(rules.flight_number_filled().alias("flight_number"),
                       rules.flight_iata_filled().alias("flight_iata"),
                       rules.flight_icao_filled().alias("flight_icao"))


def fill_arrival_airport_view(feed: DataFrame) -> DataFrame:
    """Arrival code and airport name of every row, a missing name replaced by the flight number."""
    return feed.select("arrival_iata", rules.arrival_airport_filled().alias("arrival_airport"))


def fill_airline_codes_view(feed: DataFrame) -> DataFrame:
    """Airline name and codes of every row, each code filled from the other, then the name."""
    return feed.select("airline_name", rules.airline_iata_filled().alias("airline_iata"),
                       rules.airline_icao_filled().alias("airline_icao"))


def parse_datetimes_view(feed: DataFrame) -> DataFrame:
    """Each distinct non-null time text of the six parsed columns, with its value.

    The texts are unpivoted and de-duplicated with a partial aggregate, so
    repeated texts collapse on every partition before the shuffle.
    """
    texts = feed.select(F.explode(F.array(*[F.col(c) for c in PARSED_TIME_COLUMNS])).alias("text"))
    return (texts.where(F.col("text").isNotNull()).distinct()
            .withColumn("value", parse_time("text")))
