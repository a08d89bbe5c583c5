"""DuckDB expressions mirroring the engine's parsing rules, for expected-result SQL."""

from __future__ import annotations

TIME_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00"


def ts(column: str) -> str:
    """DuckDB timestamp of a strict time text, else NULL."""
    return (f"(CASE WHEN regexp_full_match({column}, '{TIME_REGEX}') "
            f"THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%S+00:00') END)")


def date(column: str) -> str:
    return (f"(CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END)")


def duration_hours() -> str:
    return (f"abs(epoch({ts('arrival_scheduled')}) - epoch({ts('departure_scheduled')})) / 3600.0")


def delay_rounded() -> str:
    return "round(coalesce(departure_delay, 0))"


def actual_filled() -> str:
    return (f"coalesce({ts('departure_actual')}, CASE WHEN flight_status = 'active' "
            f"THEN {ts('departure_scheduled')} END)")


def stored_duration_cte() -> str:
    """CTE ``d`` holding every feed row's unrounded duration, mean-filled."""
    return (f"d AS (SELECT *, coalesce(dur, avg(dur) OVER ()) AS duration FROM "
            f"(SELECT *, {duration_hours()} AS dur FROM flight_feed))")
