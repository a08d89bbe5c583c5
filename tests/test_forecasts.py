"""Airport names by majority, the accuracy of estimates, and predicted delays."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import airports, forecasts
from flightdeck.schemas import FEED_SCHEMA
from flightdeck.session import scratch_path
from flightdeck.sources.tables import read_feed
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def _feed(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FEED_SCHEMA.names) for r in rows], FEED_SCHEMA)


@pytest.mark.parametrize("job,sql", [
    (airports.unify_airports_job, airports.UNIFY_AIRPORTS_SQL),
    (forecasts.estimate_accuracy_job, forecasts.ESTIMATE_ACCURACY_SQL),
], ids=["airports", "estimates"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def test_the_most_frequent_name_wins(spark):
    # Made-up airports: names with odd blanks, one in upper case, one without any name.
    def row(name, other=None):
        return {"departure_iata": "AAA", "departure_airport": name, "departure_icao": "AAAA", "arrival_iata": "BBB", "arrival_airport": other}
    feed = _feed(spark, [row("North　"), row(" North"), row("NORTH"), row("NORTH"), row(None), row(" "), row("")])
    path = scratch_path(spark, "airports-test")
    got = {tuple(r) for r in airports.unify_airports(feed, path).collect()}
    want = {("AAA", name, n, "NORTH", "AAAA", None)
            for name, n in [("North　", 1), (" North", 1), ("NORTH", 2), (None, 1), (" ", 1), ("", 1)]}
    assert got == want | {("BBB", None, 7, None, None, None)}
    assert {r["iata_code"] for r in spark.read.parquet(path).collect()} == {"AAA", "BBB"}


def test_estimates_are_held_against_the_last_actual_time(spark):
    # Made-up polls of one flight, and of one that never departed.
    def row(hour, status, estimated, actual=None, number="1"):
        def text(minute):
            return None if minute is None else f"2026-05-01T10:{minute:02d}:00+00:00"
        return {"flight_date": "2026-05-01", "departure_iata": "AAA", "flight_number": number, "observed_at": datetime(2026, 5, 1, hour),
                "flight_status": status, "departure_scheduled": text(0), "departure_estimated": text(estimated), "departure_actual": text(actual)}
    rows = [row(6, "scheduled", 10), row(6, "scheduled", 10), row(7, "scheduled", 30), row(8, "active", 5, 15), row(9, "landed", 5, 20),
            row(10, "landed", 5), row(6, "scheduled", 10, number="2")]
    assert [tuple(r) for r in forecasts.estimate_accuracy(_feed(spark, rows)).collect()] == [("AAA", 2, 0.0, 10.0, 20.0)]


def test_predictions_beat_or_match_the_mean(spark, mid_dir):
    feed = read_feed(spark, mid_dir)
    path = scratch_path(spark, "delay-model-test")
    got = forecasts.predict_departure_delay(feed, path)
    rows = {tuple(r)[:4]: (r["delay"], r["predicted_delay"]) for r in got.collect()}
    dates = sorted({r[0] for r in feed.select("flight_date").distinct().collect()})[-7:]
    assert len(rows) == feed.where(F.col("flight_date") >= dates[0]).select(*forecasts.FLIGHT_KEY).distinct().count() == got.count()
    assert all(p is not None for _, p in rows.values())
    learned = forecasts.timetable(feed).where(F.col("flight_date") < dates[0])
    mean = learned.agg(F.avg("delay")).first()[0]
    known = [(d, p) for d, p in rows.values() if d is not None]
    assert sum((d - p) ** 2 for d, p in known) <= 1.02 * sum((d - mean) ** 2 for d, _ in known)
    for airport, n, own in learned.groupBy("departure_iata").agg(F.count("delay"), F.avg("delay")).collect():
        predicted = [p for key, (_, p) in rows.items() if key[1] == airport]
        if n >= 1000 and predicted:
            assert abs(sum(predicted) / len(predicted) - own) <= 0.25 * own, airport
    # What happens to the predicted flights changes no prediction.
    late = F.col("flight_date") >= dates[0]
    changed = (feed.withColumn("departure_delay", F.when(late, 999.0).otherwise(F.col("departure_delay")))
               .withColumn("departure_actual", F.when(~late, F.col("departure_actual")))
               .withColumn("flight_status", F.when(~late, F.col("flight_status"))))
    again = forecasts.predict_departure_delay(changed.repartition(5), scratch_path(spark, "delay-model-test"))
    assert {tuple(r)[:4]: r["predicted_delay"] for r in again.collect()} == {k: p for k, (_, p) in rows.items()}


def test_nothing_to_learn_from_predicts_null(spark):
    feed = _feed(spark, [{"flight_date": "2026-05-01", "departure_iata": "AAA", "departure_delay": 5.0, "observed_at": datetime(2026, 5, 1)}])
    got = forecasts.predict_departure_delay(feed, scratch_path(spark, "delay-model-test")).collect()
    assert [tuple(r) for r in got] == [("2026-05-01", "AAA", None, None, 5.0, None)]
    assert forecasts.predict_departure_delay(feed.limit(0), scratch_path(spark, "delay-model-test")).collect() == []
