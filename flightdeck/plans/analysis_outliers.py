"""Outlier jobs over the feed: forests, nearest-neighbour distances and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import outliers
from flightdeck.operators.duration import staged_durations
from flightdeck.operators.knn import knn_outliers
from flightdeck.sources.tables import read_feed


def knn_duration_outliers(feed: DataFrame, k: int = 5) -> DataFrame:
    """Distinct durations with the distance to the 5th nearest other row and the flag."""
    return knn_outliers(staged_durations(feed, []), "flight_duration", k)


def _job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_feed(spark, base_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


delay_outliers_job = _job(outliers.delay_outliers)
duration_outliers_job = _job(outliers.duration_outliers)
knn_duration_outliers_job = _job(knn_duration_outliers)
outlier_rate_by_airline_job = _job(outliers.outlier_rate_by_airline)
outlier_rate_by_route_job = _job(outliers.outlier_rate_by_route)
outlier_rate_by_run_job = _job(outliers.outlier_rate_by_run)
