"""Properties over generated feeds: fills are idempotent and keep given values,
results do not depend on partitioning, and ids are dense."""

from __future__ import annotations

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from flightdeck.operators import cleaning
from flightdeck.operators.ranking import with_dense_index, with_global_index
from flightdeck.plans import reports
from flightdeck.schemas import FEED_SCHEMA
from tests.conftest import assert_same_rows, spark_rows

NAMES = FEED_SCHEMA.fieldNames()
# Made-up values for the generated rows, including blanks, case copies and junk times.
TEXT = st.sampled_from([None, "", " ", "A", "a", "Airport X ", "C7,C8", "active", "Active", "scheduled",
                        "2026-05-01T10:00:00+00:00", "2026-02-30T10:00:00+00:00", "TBD"])
ROW = st.fixed_dictionaries({
    "flight_status": st.sampled_from([None, "active", "Active", "scheduled", "landed"]),
    "departure_airport": TEXT, "departure_iata": st.sampled_from(["AAA", "BBB", None]),
    "arrival_iata": st.sampled_from(["AAA", "CCC"]), "departure_gate": TEXT, "departure_terminal": TEXT,
    "departure_delay": st.one_of(st.none(), st.floats(-30, 500, allow_nan=False).map(lambda x: round(x, 1))),
    "departure_scheduled": TEXT, "departure_actual": TEXT, "arrival_scheduled": TEXT,
    "flight_number": st.sampled_from([None, "0740", "12"]), "flight_iata": TEXT, "flight_icao": TEXT,
    "airline_name": TEXT, "airline_iata": TEXT, "airline_icao": TEXT, "flight_date": TEXT,
})
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(NAMES)
        d.update(r)
        full.append(tuple(d[n] for n in NAMES))
    return spark.createDataFrame(full, FEED_SCHEMA)


@SETTINGS
@given(st.lists(ROW, min_size=0, max_size=12))
def test_fills_idempotent_and_keep_values(spark, rows):
    df = _frame(spark, rows)
    once = cleaning.fill_airline_codes(cleaning.fill_flight_codes(cleaning.fill_unknown(df)))
    twice = cleaning.fill_airline_codes(cleaning.fill_flight_codes(cleaning.fill_unknown(once)))
    assert_same_rows(spark_rows(once), spark_rows(twice))
    for before, after in zip(df.collect(), once.collect()):
        for c in ("departure_gate", "flight_iata", "airline_icao", "flight_status"):
            if before[c] is not None:
                assert after[c] == before[c]


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=15))
def test_reports_do_not_depend_on_partitioning(spark, rows):
    df = _frame(spark, rows)
    spread = df.repartition(5)
    for fn in (reports.top_airports_by_delay, reports.delay_by_hour, reports.top_airports_by_duration,
               reports.daily_status_counts):
        assert_same_rows(spark_rows(fn(spread)), spark_rows(fn(df)))


def test_ids_are_dense(spark):
    df = spark.range(0, 500).selectExpr("cast(id * 7 % 500 as string) as k").repartition(6)
    ranked = with_global_index(df, ["k"], "rid")
    got = sorted(r["rid"] for r in ranked.collect())
    assert got == list(range(1, 501))
    by_order = {r["k"]: r["rid"] for r in ranked.collect()}
    keys = sorted(by_order)
    assert [by_order[k] for k in keys] == list(range(1, 501))
    dense = sorted(r["n"] for r in with_dense_index(df, "n").collect())
    assert dense == list(range(1, 501))


def test_weighted_quantile_matches_numpy(spark):
    import numpy as np

    from flightdeck.operators.ranking import weighted_quantile

    rng = np.random.default_rng(5)
    values = np.round(rng.exponential(3, size=300), 2)
    weights = rng.integers(1, 6, size=300)
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(values, weights)], "v double, w long")
    flat = np.repeat(values, weights)
    for q in (0.0, 0.5, 0.9, 0.99, 1.0):
        assert abs(weighted_quantile(df.repartition(5), "v", "w", q) - np.quantile(flat, q)) < 1e-9
    empty = spark.createDataFrame([], "v double, w long")
    assert weighted_quantile(empty, "v", "w", 0.9) is None
