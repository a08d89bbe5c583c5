"""Predicts departure delays from the timetable with shrunken means per hour, airline and airport.

A prediction is the overall mean delay plus one effect each for the scheduled
hour, the marketing airline and the departure airport. Effects are fitted in
that order on what the earlier ones leave over, so an airport's predictions
keep its own mean. Each flight has a weight, since codeshare partners repeat
one departure's delay and would pass for as many departures. Flights are first summed by the values the
model knows; sums are exact decimals, so equal flights give equal models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import stage

FEATURES = ["hour", "airline", "airport"]
OVERALL = "overall"
EXACT = "decimal(38,6)"
MOST_PRIOR = 300.0  # a group's own mean counts at least half from this many departures on


def prior_weight(groups: DataFrame, variance: float) -> float:
    """How many departures' worth of the mean to mix into each group's own mean.

    It is the variance of single delays over that of the groups' true means,
    estimated from how far the observed means lie apart beyond chance, and
    MOST_PRIOR at most, so that a busy airport keeps its own mean.
    """
    n, total = F.col("n").cast("double"), F.col("total").cast("double")
    found = groups.agg(F.sum(n).alias("flights"), F.sum(n * n).alias("squares"), F.sum(total).alias("total"),
                       F.sum(total * total / n).alias("between"), F.count(F.lit(1)).alias("groups")).first()
    if found["groups"] < 2:
        return MOST_PRIOR
    beyond_chance = found["between"] - found["total"] ** 2 / found["flights"] - (found["groups"] - 1) * variance
    spread = beyond_chance / (found["flights"] - found["squares"] / found["flights"])
    return min(float(round(variance / spread)), MOST_PRIOR) if spread > 0 else MOST_PRIOR


def fit_delay_model(flights: DataFrame) -> DataFrame:
    """Rows of (feature, value, effect in minutes) from flights with FEATURES, a ``delay`` and a ``weight``.

    A null feature value is a value of its own. Flights without a delay are
    ignored; if none has one, the model is empty.
    """
    delay, weight = F.col("delay").cast("decimal(12,3)"), F.col("weight").cast("decimal(8,6)")
    cells = stage(flights.where(delay.isNotNull()).groupBy(*FEATURES)
                  .agg(F.sum(weight).cast("decimal(18,6)").alias("n"), F.sum(delay * weight).cast(EXACT).alias("total"),
                       F.sum(delay * delay * weight).cast(EXACT).alias("squares")), "delay-cells")
    whole = cells.agg(F.sum("n").cast("double").alias("n"), F.sum("total").cast("double").alias("total"), F.sum("squares").cast("double").alias("squares")).first()
    known = whole["n"] or 0
    mean = whole["total"] / known if known else None
    variance = max(whole["squares"] / known - mean ** 2, 0.0) if known else 0.0
    model = (flights.sparkSession.range(1 if known else 0)
             .select(F.lit(OVERALL).alias("feature"), F.lit(None).cast("string").alias("value"),
                     F.round(F.lit(mean).cast("double"), 6).cast("decimal(18,6)").alias("effect")))
    left = with_effect(cells, model, OVERALL)
    for feature in FEATURES:
        left = left.withColumn("total", (F.col("total") - F.col("n") * F.col("effect")).cast(EXACT)).drop("effect")
        groups = stage(left.groupBy(F.col(feature).alias("value")).agg(F.sum("n").cast("double").alias("n"), F.sum("total").cast(EXACT).alias("total")),
                       "delay-groups")
        prior = prior_weight(groups, variance)
        effect = F.col("total").cast("double") / (F.col("n") + prior)
        own = groups.select(F.lit(feature).alias("feature"), "value", F.round(effect, 6).cast("decimal(18,6)").alias("effect"))
        model = model.unionByName(own)
        left = with_effect(left, own, feature)
    return model


def with_effect(rows: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    """Add a feature's ``effect``; 0 for values that the model has not seen."""
    own = model.where(F.col("feature") == feature).select("value", F.col("effect").alias("effect"))
    value = F.lit(None).cast("string") if feature == OVERALL else F.col(feature)
    return (rows.withColumn("_value", value).join(own, F.col("_value").eqNullSafe(F.col("value")), "left")
            .withColumn("effect", F.coalesce("effect", F.lit(0).cast("decimal(18,6)"))).drop("_value", "value"))


def predict_delay(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_delay`` in minutes; null if the model is empty."""
    fitted = not model.isEmpty()
    scored = flights.withColumn("_sum", F.lit(0 if fitted else None).cast(EXACT))
    for feature in [OVERALL, *FEATURES] if fitted else []:
        scored = with_effect(scored, model, feature).withColumn("_sum", (F.col("_sum") + F.col("effect")).cast(EXACT)).drop("effect")
    return scored.withColumn("predicted_delay", F.col("_sum").cast("double")).drop("_sum")
