"""One name, ICAO code and time zone for every airport, by majority over the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import scratch_path, stage
from flightdeck.sources.tables import read_feed

ATTRIBUTES = ["clean_name", "icao_code", "timezone"]


def trimmed(name: Column) -> Column:
    """``name`` without white space of any Unicode kind at its ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def named_airports(feed: DataFrame) -> DataFrame:
    """How often the feed gives each combination of code, name, ICAO code and zone, at either end of a flight."""
    ends = F.array(*[F.struct(F.col(f"{end}_iata").alias("iata_code"), F.col(f"{end}_airport").alias("name"),
                              F.col(f"{end}_icao").alias("icao_code"), F.col(f"{end}_timezone").alias("timezone"))
                     for end in ("departure", "arrival")])
    return (feed.select(F.inline(ends)).groupBy("iata_code", "name", "icao_code", "timezone")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def majority_airports(named: DataFrame) -> DataFrame:
    """One row per IATA code with the values it is given most often; ties go to the smallest by code point."""
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), (trimmed(F.col("name")) if a == "clean_name" else F.col(a)).alias("value"))
                       for a in ATTRIBUTES])
    votes = (named.select("iata_code", "occurrences", F.inline(values))
             .groupBy("iata_code", "attribute", "value").agg(F.sum("occurrences").alias("votes")))

    def winner(attribute: str) -> Column:
        counts = (F.col("attribute") == attribute) & F.col("value").isNotNull()
        return F.min(F.when(counts, F.struct((-F.col("votes")).alias("rank"), "value")))["value"].alias(attribute)
    return votes.groupBy("iata_code").agg(*[winner(a) for a in ATTRIBUTES])


def unify_airports(feed: DataFrame, path: str) -> DataFrame:
    """Write one row per airport to ``path``; return every code and name as given, with its airport's values.

    The feed is counted once; voting and the join see only its distinct combinations.
    """
    named = stage(named_airports(feed), "named-airports")
    majority_airports(named).write.parquet(path)
    airports = feed.sparkSession.read.parquet(path).withColumnRenamed("iata_code", "airport_code")
    given = named.groupBy("iata_code", "name").agg(F.sum("occurrences").alias("occurrences"))
    return (given.join(airports, F.col("iata_code").eqNullSafe(F.col("airport_code")))
            .select("iata_code", "name", "occurrences", *ATTRIBUTES))


def unify_airports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airport code and name as given, with the name, ICAO code and zone that stand for the airport."""
    return unify_airports(read_feed(spark, base_dir), scratch_path(spark, "airports"))


# Unicode's white space characters.
_SPACES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_TRIM = f"nullif(trim(name, {' || '.join(f'chr({c})' for c in _SPACES)}), '')"


def _vote_sql(attribute: str, value: str) -> str:
    return (f"(SELECT value FROM (SELECT {value} AS value, count(*) AS n FROM named AS v "
            f"WHERE v.iata_code IS NOT DISTINCT FROM codes.iata_code AND {value} IS NOT NULL GROUP BY 1) "
            f"ORDER BY n DESC, encode(value) LIMIT 1) AS {attribute}")


UNIFY_AIRPORTS_SQL = f"""
WITH named AS (
  SELECT departure_iata AS iata_code, departure_airport AS name, departure_icao AS icao_code, departure_timezone AS timezone FROM flight_feed
  UNION ALL SELECT arrival_iata, arrival_airport, arrival_icao, arrival_timezone FROM flight_feed),
codes AS (SELECT DISTINCT iata_code FROM named),
airports AS (SELECT iata_code, {_vote_sql('clean_name', _TRIM)}, {_vote_sql('icao_code', 'icao_code')}, {_vote_sql('timezone', 'timezone')}
             FROM codes)
SELECT n.iata_code, n.name, count(*) AS occurrences, a.clean_name, a.icao_code, a.timezone
FROM named AS n JOIN airports AS a ON n.iata_code IS NOT DISTINCT FROM a.iata_code GROUP BY ALL
"""
