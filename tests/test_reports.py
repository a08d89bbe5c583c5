"""Reports against expected-result SQL over the same tables in DuckDB."""

from __future__ import annotations

import pytest

from flightdeck.plans import reports
from flightdeck.sources.tables import read_feed
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (reports.active_percentage, reports.ACTIVE_PERCENTAGE_SQL, False),
    (reports.status_share, reports.STATUS_SHARE_SQL, False),
    (reports.daily_status_counts, reports.DAILY_STATUS_COUNTS_SQL, False),
    (reports.top_airports_by_delay, reports.TOP_AIRPORTS_BY_DELAY_SQL, True),
    (reports.delay_whole_minutes, reports.DELAY_WHOLE_MINUTES_SQL, True),
    (reports.top_airlines_by_delay, reports.TOP_AIRLINES_BY_DELAY_SQL, True),
    (reports.delay_by_hour, reports.DELAY_BY_HOUR_SQL, True),
    (reports.delay_by_morning_hour, reports.DELAY_BY_MORNING_HOUR_SQL, True),
    (reports.daily_delay_trend, reports.DAILY_DELAY_TREND_SQL, False),
    (reports.distinct_flights_approx, reports.DISTINCT_FLIGHTS_APPROX_SQL, False),
    (reports.top_airports_by_duration, reports.TOP_AIRPORTS_BY_DURATION_SQL, True),
    (reports.elapsed_duration_by_route, reports.ELAPSED_DURATION_BY_ROUTE_SQL, False),
    (reports.top_airports_by_flights, reports.TOP_AIRPORTS_BY_FLIGHTS_SQL, True),
    (reports.route_traffic, reports.ROUTE_TRAFFIC_SQL, False),
    (reports.operating_flights, reports.OPERATING_FLIGHTS_SQL, False),
    (reports.codeshare_partners, reports.CODESHARE_PARTNERS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, fn, sql, ordered, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_rows(fn(read_feed(spark, base)))
    want = duck_rows(duck(base), sql)
    assert_same_rows(got, want, ordered)


def test_percentiles_within_rank_error(spark, mid_dir):
    con = duck(mid_dir)
    got = {r[0]: r[1:] for r in spark_rows(reports.delay_percentiles_by_airport(read_feed(spark, mid_dir)))}
    groups = con.execute("SELECT departure_iata, list(departure_delay ORDER BY departure_delay) "
                         "FROM flight_feed WHERE departure_delay IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(groups)
    for iata, values in groups:
        n = len(values)
        reported, *ps = got[iata]
        assert reported == n
        for q, v in zip([0.5, 0.9, 0.99], ps):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (iata, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (iata, q, v)


def test_empty_feed_gives_null_percentage(spark):
    from flightdeck.schemas import FEED_SCHEMA
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert reports.active_percentage(empty).collect()[0][0] is None
    assert [r[1] for r in reports.status_share(empty).collect()] == [None, None]


def test_state_periods_by_hand(spark, mid_dir):
    from flightdeck.plans import history

    assert_same_rows(spark_rows(history.flight_state_history_job(spark, mid_dir)),
                     duck_rows(duck(mid_dir), history.FLIGHT_STATE_HISTORY_SQL))
    polls = [(1, "scheduled", None, None), (2, "scheduled", None, None), (3, "active", "A1", 5.0), (3, "active", "A1", None),
             (4, "scheduled", None, None), (4, "scheduled", None, None), (5, None, None, None)]
    feed = spark.createDataFrame([("2026-05-01", "AAA", None, "7", f"2026-05-01 0{h}:00:00", *state) for h, *state in polls],
                                 "flight_date string, departure_iata string, airline_name string, flight_number string, "
                                 "observed_at string, flight_status string, departure_gate string, departure_delay double")
    periods = history.state_periods(feed.selectExpr("* except (observed_at)", "cast(observed_at as timestamp) observed_at"))
    found = [(r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["flight_status"], r["departure_delay"], r["observations"])
             for r in periods.orderBy("valid_from").collect()]
    assert found == [(1, 3, "scheduled", None, 2), (3, 4, "active", 5.0, 1), (4, 5, "scheduled", None, 1), (5, None, None, None, 1)]
    assert history.state_at(periods, "2026-05-01 03:30:00").first()["flight_status"] == "active"
    assert history.state_at(periods, "2026-05-01 00:30:00").isEmpty()
