"""Scheduled flight duration and its mean imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import rules


def mean_duration_hours(feed: DataFrame) -> Column:
    """Mean of all derivable durations over every row, as a scalar subquery.

    Seconds are summed as exact integers and divided once, so the mean does
    not depend on partitioning or summation order. Catalyst runs the
    subquery once and inlines the value; no row is joined or collected.
    """
    secs = rules.duration_seconds()
    return feed.agg((F.sum(secs) / F.count(secs) / F.lit(3600.0)).alias("mean_duration")).scalar()


def with_duration(feed: DataFrame, column: str = "flight_duration", mean: float | None = None) -> DataFrame:
    """Add the fractional duration in hours, mean-filled where it cannot be derived.

    ``mean`` passes an already computed mean, so plans that read the feed
    several times do not each re-run the mean's subquery.
    """
    fill = mean_duration_hours(feed) if mean is None else F.lit(mean).cast("double")
    return feed.withColumn(column, F.coalesce(rules.duration_hours(), fill))


def mean_duration_value(feed: DataFrame) -> float | None:
    """The fill mean as one number (a single two-column aggregate)."""
    secs = rules.duration_seconds()
    return feed.agg((F.sum(secs) / F.count(secs) / F.lit(3600.0)).alias("m")).first()["m"]


def stored_duration(c: Column | str) -> Column:
    """The warehouse's whole-hour duration: halves round away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return rules.round_half_away(c).cast("int")


def impute_mean_duration(feed: DataFrame) -> DataFrame:
    """The mean that fills underivable durations, and how many rows it fills."""
    secs = rules.duration_seconds()
    return feed.agg(
        (F.sum(secs) / F.count(secs) / F.lit(3600.0)).alias("mean_duration"),
        F.count_if(secs.isNull()).alias("rows_imputed"))


def flight_duration_pairs(feed: DataFrame) -> DataFrame:
    """Duration in hours for each distinct pair of scheduled texts (no zone correction)."""
    return (feed.select("departure_scheduled", "arrival_scheduled").distinct()
            .withColumn("duration_hours", rules.duration_hours()))


def staged_durations(feed: DataFrame, columns: list, column: str = "flight_duration") -> DataFrame:
    """``columns`` plus the mean-filled duration, reading the feed once.

    The raw gap in seconds is staged with the requested columns (expressions
    allowed); the mean is then taken from that small copy, so deriving and
    filling the duration costs one pass over the feed instead of two.
    """
    from flightdeck.session import stage

    raw = stage(feed.select(*columns, rules.duration_seconds().alias("_secs")), "durations")
    mean = raw.agg((F.sum("_secs") / F.count("_secs") / F.lit(3600.0)).alias("m")).scalar()
    return raw.withColumn(column, F.coalesce(F.col("_secs") / F.lit(3600.0), mean)).drop("_secs")
