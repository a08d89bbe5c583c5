"""Route-network jobs against recursive expected-result SQL, and on made-up small graphs."""

from __future__ import annotations

import os

import pytest

from flightdeck.operators import graph
from flightdeck.plans import network
from flightdeck.schemas import FEED_SCHEMA
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (network.airport_network_components_job, network.AIRPORT_NETWORK_COMPONENTS_SQL),
    (network.hub_reachability_job, network.HUB_REACHABILITY_SQL),
], ids=["components", "reachability"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def _feed(spark, pairs):
    names = FEED_SCHEMA.fieldNames()
    rows = []
    for dep, arr in pairs:
        row = dict.fromkeys(names)
        row.update(departure_iata=dep, arrival_iata=arr)
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_chain_and_islands(spark):
    feed = _feed(spark, [("D", "C"), ("C", "B"), ("B", "A"), ("X", "Y"), ("Z", None), ("D", "C")])
    comp = dict(spark_rows(graph.airport_network_components(feed)))
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "Z": "Z"}
    legs = dict(spark_rows(graph.hub_reachability(feed)))
    assert legs == {"D": 0, "C": 1, "B": 2, "A": 3}
