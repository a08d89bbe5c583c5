"""The feed's cleaning rules as column expressions.

Each rule reads raw feed columns, so callers can fuse any set of them into
one projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions.times import parse_time, time_seconds

UNKNOWN = "unknown"
NOT_APPLICABLE = "N/A"
ACTIVE = "active"


def round_half_away(c: Column) -> Column:
    """Nearest whole number, halves away from zero (0.5 -> 1, -2.5 -> -3)."""
    return F.round(c, 0)


def delay_or_zero() -> Column:
    """Departure delay with an unreported delay counted as zero minutes."""
    return F.coalesce(F.col("departure_delay"), F.lit(0.0))


def whole_minute_delay() -> Column:
    """Delay, unreported as zero, rounded to whole minutes (halves away from zero)."""
    return round_half_away(delay_or_zero())


def flight_number_filled() -> Column:
    """Flight number text, or '0' when missing; numbers stay text."""
    return F.coalesce(F.col("flight_number"), F.lit("0"))


def flight_iata_filled() -> Column:
    return F.coalesce(F.col("flight_iata"), F.col("flight_icao"), flight_number_filled())


def flight_icao_filled() -> Column:
    return F.coalesce(F.col("flight_icao"), F.col("flight_iata"), flight_number_filled())


def flight_code() -> Column:
    """The code a row is counted under: IATA, ICAO, number, else '0'."""
    return flight_iata_filled()


def airline_iata_filled() -> Column:
    return F.coalesce(F.col("airline_iata"), F.col("airline_icao"), F.col("airline_name"))


def airline_icao_filled() -> Column:
    return F.coalesce(F.col("airline_icao"), F.col("airline_iata"), F.col("airline_name"))


def is_active() -> Column:
    """Status exactly 'active' (case-sensitive); null status is not active."""
    return F.coalesce(F.col("flight_status") == F.lit(ACTIVE), F.lit(False))


def actual_departure_filled() -> Column:
    """Parsed actual departure; an active flight without one takes the scheduled time."""
    return F.coalesce(parse_time("departure_actual"),
                      F.when(is_active(), parse_time("departure_scheduled")))


def runway_time_filled(column: str) -> Column:
    """Parsed runway time; an active flight without one takes the filled actual departure."""
    return F.coalesce(parse_time(column), F.when(is_active(), actual_departure_filled()))


def duration_seconds() -> Column:
    """Absolute gap between scheduled arrival and departure in whole seconds.

    Arrival times are local clock readings, so no zone correction is made
    and an arrival before departure still gives a positive gap.
    """
    return F.abs(time_seconds("arrival_scheduled") - time_seconds("departure_scheduled"))


def duration_hours() -> Column:
    return duration_seconds() / F.lit(3600.0)


def arrival_timezone_filled() -> Column:
    return F.coalesce(F.col("arrival_timezone"), F.col("arrival_iata"))


def arrival_airport_filled() -> Column:
    return F.coalesce(F.col("arrival_airport"), flight_number_filled())


def status_or_unknown() -> Column:
    return F.coalesce(F.col("flight_status"), F.lit(UNKNOWN))
