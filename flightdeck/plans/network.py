"""Route-network jobs: connected airport networks and reachability from the main hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import graph
from flightdeck.sources.tables import read_feed


def airport_network_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airport with the smallest code of its connected network."""
    return graph.airport_network_components(read_feed(spark, base_dir))


def hub_reachability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest legs from the busiest departure airport to each airport it reaches."""
    return graph.hub_reachability(read_feed(spark, base_dir))


AIRPORT_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT departure_iata AS a, arrival_iata AS b FROM flight_feed
  WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL
  UNION SELECT DISTINCT arrival_iata, departure_iata FROM flight_feed
  WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL),
n AS (SELECT departure_iata AS iata FROM flight_feed WHERE departure_iata IS NOT NULL
      UNION SELECT arrival_iata FROM flight_feed WHERE arrival_iata IS NOT NULL),
reach(iata, other) AS (
  SELECT iata, iata FROM n
  UNION
  SELECT r.iata, e.b FROM reach r JOIN e ON e.a = r.other)
SELECT iata, min(other) AS component FROM reach GROUP BY iata
"""

HUB_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT departure_iata AS a, arrival_iata AS b FROM flight_feed
  WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL),
hub AS (SELECT departure_iata AS iata FROM flight_feed WHERE departure_iata IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
walk(iata, legs) AS (
  SELECT iata, 0 FROM hub
  UNION
  SELECT e.b, w.legs + 1 FROM walk w JOIN e ON e.a = w.iata WHERE w.legs < 64)
SELECT iata, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY iata
"""
