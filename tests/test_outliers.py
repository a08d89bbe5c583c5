"""Isolation-forest laws and a brute-force check of k-th neighbour distances."""

from __future__ import annotations

import numpy as np
import pytest

from flightdeck.operators import outliers
from flightdeck.operators.isolation_forest import fit_isolation_forest, grow_tree
from flightdeck.operators.knn import knn_outliers
from flightdeck.sources.tables import read_feed
from tests.conftest import duck


def _values(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def test_tree_splits_are_sorted_and_cover_intervals():
    rng = np.random.default_rng(1)
    splits, paths = grow_tree(rng.normal(size=256), 8, np.random.default_rng(7))
    assert splits == sorted(splits)
    assert len(paths) == len(splits) + 1


def test_planted_extremes_flagged_and_laws_hold(spark):
    rng = np.random.default_rng(3)
    base = list(np.round(rng.normal(20, 3, size=2000)))
    df = _values(spark, base + [500.0, 480.0, -300.0])
    model = fit_isolation_forest(df, "x", seed=5)
    flags = {r["x"]: r["f"] for r in model.transform(df.distinct(), "x", "f").collect()}
    assert flags[500.0] and flags[480.0] and flags[-300.0]
    rows = model.transform(df, "x", "f")
    flagged = rows.where("f").count()
    assert flagged <= 0.1 * rows.count() + 1
    # Equal values, equal flags.
    assert rows.groupBy("x").agg({"f": "count"}).count() == rows.select("x").distinct().count()
    per_value = rows.groupBy("x").agg({"f": "max"}).join(rows.groupBy("x").agg({"f": "min"}), "x")
    assert per_value.where("`max(f)` != `min(f)`").count() == 0


def test_constant_and_tiny_inputs_flag_nothing(spark):
    for values in ([7.0] * 50, [1.0], []):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        model = fit_isolation_forest(df, "x")
        assert model.transform(df, "x", "f").where("f").count() == 0


def test_one_seed_one_result_and_partitioning_free(spark):
    rng = np.random.default_rng(11)
    df = _values(spark, list(np.round(rng.exponential(10, size=3000))))
    a = {r["x"]: r["f"] for r in fit_isolation_forest(df, "x", seed=9).transform(df.distinct(), "x", "f").collect()}
    shuffled = df.repartition(7)
    b = {r["x"]: r["f"] for r in fit_isolation_forest(shuffled, "x", seed=9).transform(
        shuffled.distinct(), "x", "f").collect()}
    assert a == b


def test_feed_delay_outliers_laws(spark, small_dir):
    flags = outliers.delay_outliers(read_feed(spark, small_dir))
    assert flags.columns == ["departure_delay", "delay_outlier"]
    assert flags.count() == flags.select("departure_delay").distinct().count()
    feed = read_feed(spark, small_dir).fillna({"departure_delay": 0.0})
    n = feed.count()
    flagged = feed.join(flags.where("delay_outlier"), "departure_delay").count()
    assert flagged <= 0.1 * n + 1


def _brute_knn(values: np.ndarray, k: int):
    out = {}
    for v in np.unique(values):
        d = np.sort(np.round(np.abs(values - v), 9))[1:]  # drop the row itself
        out[v] = d[k - 1] if len(values) > k else None
    return out


@pytest.mark.parametrize("n", [4, 6, 40])
def test_knn_matches_brute_force_on_small_rows(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.normal(0, 5, size=n)) / 2
    values[:3] = values[0]  # repeated values
    df = _values(spark, values)
    got = {r["x"]: r["knn_distance"] for r in knn_outliers(df, "x").collect()}
    want = _brute_knn(values, 5)
    assert set(got) == set(want)
    for v, d in want.items():
        assert (got[v] is None and d is None) or abs(got[v] - d) < 1e-9


def test_knn_duration_matches_brute_force_on_feed(spark, small_dir):
    from flightdeck.plans.analysis_outliers import knn_duration_outliers
    from flightdeck.plans.sqlparts import stored_duration_cte

    con = duck(small_dir)
    durations = con.execute(f"WITH {stored_duration_cte()} SELECT duration FROM d").fetchnumpy()["duration"]
    durations = np.asarray(durations, dtype=float)
    want = _brute_knn(durations, 5)
    got = knn_duration_outliers(read_feed(spark, small_dir)).toPandas()
    assert len(got) == len(want)
    dist = np.array([want[v] for v in durations])
    cut = np.quantile(dist, 0.9)
    for row in got.itertuples():
        match = [v for v in want if abs(v - row.flight_duration) < 1e-9]
        assert match
        assert abs(row.knn_distance - want[match[0]]) < 1e-9
        assert bool(row.is_outlier) == bool(want[match[0]] > cut)


def test_outlier_rates_add_up(spark, small_dir):
    from pyspark.sql import functions as F

    feed = read_feed(spark, small_dir)
    by_run = outliers.outlier_rate_by_run(feed)
    by_airline = outliers.outlier_rate_by_airline(feed)
    totals = [df.agg(F.sum("flights"), F.sum("delay_outliers"), F.sum("duration_outliers")).first()
              for df in (by_run, by_airline)]
    assert totals[0] == totals[1]
    assert totals[0][0] == feed.count()
    assert by_run.where("delay_outlier_rate < 0 or delay_outlier_rate > 1").count() == 0


def test_nan_and_null_values_are_never_flagged(spark):
    rng = np.random.default_rng(2)
    # Made-up values for the test, with NaN and null mixed in.
    values = [float(x) for x in np.round(rng.normal(10, 2, size=300))] + [500.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    model = fit_isolation_forest(df, "x", seed=4)
    assert model.rows == 301
    flags = model.transform(df, "x", "f")
    assert flags.where("f and (x is null or isnan(x))").count() == 0
    assert flags.where("f and x = 500").count() == 1
