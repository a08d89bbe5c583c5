"""Outlier flags for the feed: delay and duration forests, and rates per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import rules
from flightdeck.operators.duration import mean_duration_value, staged_durations, with_duration
from flightdeck.operators.isolation_forest import fit_isolation_forest, uniform_key
from flightdeck.schemas import ROW_IDENTITY_COLUMNS
from flightdeck.session import checkpoint_root, stage

DEFAULT_SEED = 42


def flag_feed_outliers(feed: DataFrame, seed: int = DEFAULT_SEED, keep: list[str] | None = None) -> DataFrame:
    """The feed with ``flight_duration`` (hours, mean-filled) and both outlier flags.

    Two separate one-feature forests: one on the delay with unreported
    delays as zero, one on the fractional duration. With a narrow ``keep``
    list, those columns, both values and both sampling keys are derived in one
    pass and staged, and the forests and flags work from that copy; with all
    columns kept, only the values and keys are staged for the fits and the
    flags are applied to the feed in its final pass.
    """
    checkpoint_root(feed.sparkSession)
    derived = [rules.delay_or_zero().alias("_delay_value"), _row_key(feed, seed).alias("_delay_key"),
               _row_key(feed, seed + 1).alias("_duration_key")]
    if keep is not None:
        # A few columns are cheap to store and save re-deriving the values per pass.
        prepared = staged_durations(feed, [*keep, *derived])
        fit_input = prepared
    else:
        # A full-width copy would cost more to write than it saves; the forests
        # fit from one staged copy of both values and keys (32 bytes a row),
        # and the mean is computed once rather than in every plan that reads it.
        prepared = with_duration(feed, mean=mean_duration_value(feed)).select(
            *feed.columns, "flight_duration", *derived)
        fit_input = stage(prepared.select("flight_duration", "_delay_value", "_delay_key", "_duration_key"),
                          "forest-input")
    delay_model = fit_isolation_forest(fit_input, "_delay_value", seed=seed, key_col="_delay_key",
                                       input_staged=True)
    duration_model = fit_isolation_forest(fit_input, "flight_duration", seed=seed + 1, key_col="_duration_key",
                                          input_staged=True)
    flagged = delay_model.transform(prepared, "_delay_value", "delay_outlier")
    flagged = duration_model.transform(flagged, "flight_duration", "flight_duration_outlier")
    return flagged.drop("_delay_value", "_delay_key", "_duration_key")


def _row_key(feed: DataFrame, seed: int):
    """Sampling key of a feed row from its identifying columns, so the fit reads few columns."""
    present = [c for c in ROW_IDENTITY_COLUMNS if c in feed.columns]
    return uniform_key(feed, seed, present or None)


def _distinct_flags(values: DataFrame, value_col: str, output_col: str, seed: int,
                    staged: bool = False) -> DataFrame:
    """Fit on ``values`` (with a ``_key`` column) and flag each distinct value."""
    model = fit_isolation_forest(values, value_col, seed=seed, key_col="_key", input_staged=staged)
    return model.distinct_flags(value_col, output_col)


def delay_outliers(feed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct delay (unreported as zero) and whether the delay forest flags it.

    The sample is keyed on whole feed rows, so it is uniform over rows and
    the flags equal those of :func:`flag_feed_outliers` with the same seed.
    """
    values = feed.select(rules.delay_or_zero().alias("departure_delay"), _row_key(feed, seed).alias("_key"))
    return _distinct_flags(values, "departure_delay", "delay_outlier", seed)


def duration_outliers(feed: DataFrame, seed: int = DEFAULT_SEED + 1) -> DataFrame:
    """Each distinct fractional duration and whether the duration forest flags it."""
    values = staged_durations(feed, [_row_key(feed, seed).alias("_key")])
    return _distinct_flags(values, "flight_duration", "flight_duration_outlier", seed, staged=True)


def _rates(flagged: DataFrame, keys: list[str]) -> DataFrame:
    return (flagged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if("delay_outlier").alias("delay_outliers"),
                 F.count_if("flight_duration_outlier").alias("duration_outliers"))
            .withColumn("delay_outlier_rate", F.col("delay_outliers") / F.col("flights"))
            .withColumn("duration_outlier_rate", F.col("duration_outliers") / F.col("flights")))


def outlier_rate_by_airline(feed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Delay and duration outliers per marketing airline: counts and rates."""
    return _rates(flag_feed_outliers(feed, seed, keep=["airline_name"]), ["airline_name"])


def outlier_rate_by_route(feed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Delay and duration outliers per departure and arrival airport pair."""
    keys = ["departure_iata", "arrival_iata"]
    return _rates(flag_feed_outliers(feed, seed, keep=keys), keys)


def outlier_rate_by_run(feed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Delay and duration outliers per extract run, to spot runs with provider glitches."""
    return _rates(flag_feed_outliers(feed, seed, keep=["run_id"]), ["run_id"])
