"""Dimension work: distinct tuples, registry lookups, dense ids, upserts and checks.

Text is compared exactly and null equals null (null-safe equi-joins).
Feed rows are reduced to distinct dimension tuples before any join, so a
hot airport or airline is one row by the time it meets the registry. No
side is forced to broadcast: the registries grow with the world's airports
and airlines, and Spark broadcasts a side only when its measured size is
under the broadcast threshold (adaptive execution re-checks at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import rules
from flightdeck.operators.ranking import with_global_index
from flightdeck.schemas import IATA_MAX_LENGTH, ICAO_MAX_LENGTH
from flightdeck.session import checkpoint_root, stage

AIRPORT_ATTRS = ["name", "iata_code", "icao_code", "timezone"]
AIRLINE_ATTRS = ["name", "iata_code", "icao_code"]


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def feed_departure_airports(feed: DataFrame) -> DataFrame:
    """Distinct departure airport tuples of the feed."""
    return feed.select(F.col("departure_airport").alias("name"), F.col("departure_iata").alias("iata_code"),
                       F.col("departure_icao").alias("icao_code"),
                       F.col("departure_timezone").alias("timezone")).distinct()


def feed_airlines(feed: DataFrame) -> DataFrame:
    """Distinct airline triples with the codes filled as the airlines table stores them."""
    return feed.select(F.col("airline_name").alias("name"), rules.airline_iata_filled().alias("iata_code"),
                       rules.airline_icao_filled().alias("icao_code")).distinct()


def lowest_ids(registry: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per distinct attribute tuple of a registry, with its lowest id."""
    return registry.groupBy(*attrs).agg(F.min("id").alias("id"))


def link(tuples: DataFrame, registry: DataFrame, attrs: list[str]) -> DataFrame:
    """Each tuple with the lowest registry id whose attributes all equal it, else null."""
    ids = lowest_ids(registry, attrs)
    joined = tuples.join(ids, null_safe_on(tuples, ids, attrs), "left")
    return joined.select(*[tuples[c] for c in attrs], ids["id"])


def new_tuples(tuples: DataFrame, registry: DataFrame, attrs: list[str]) -> DataFrame:
    """Tuples no registry row matches on ``attrs`` (null-safe)."""
    reg = registry.select(*attrs)
    return tuples.join(reg, null_safe_on(tuples, reg, attrs), "left_anti")


def next_ids(new: DataFrame, registry: DataFrame, order: list[str]) -> DataFrame:
    """Dense ids after the registry's highest id, in ``order`` ascending, nulls first."""
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    ranked = with_global_index(new, order, "_rank")
    return ranked.withColumn("id", (top + F.col("_rank")).cast("bigint")).drop("_rank")


def surrogate_ids(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Dense ids for departure airports not yet in the registry."""
    new = new_tuples(feed_departure_airports(feed), registry, AIRPORT_ATTRS)
    return next_ids(new, registry, ["iata_code", "icao_code", "name", "timezone"]).select("id", *AIRPORT_ATTRS)


def link_dimensions(feed: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Registry ids for every distinct feed airline and departure airport."""
    al = link(feed_airlines(feed), airlines, AIRLINE_ATTRS).select(
        F.lit("airline").alias("dimension"), *AIRLINE_ATTRS, F.lit(None).cast("string").alias("timezone"), "id")
    ap = link(feed_departure_airports(feed), airports, AIRPORT_ATTRS).select(
        F.lit("airport").alias("dimension"), *AIRPORT_ATTRS, "id")
    return al.unionByName(ap)


def link_arrival_airports(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Each distinct arrival code pair with the lowest registry id of equal codes."""
    pairs = feed.select("arrival_iata", "arrival_icao").distinct()
    ids = airports.groupBy("iata_code", "icao_code").agg(F.min("id").alias("arrival_airport_id"))
    on = (pairs["arrival_iata"] == ids["iata_code"]) & (pairs["arrival_icao"] == ids["icao_code"])
    return pairs.join(ids, on, "left").select("arrival_iata", "arrival_icao", "arrival_airport_id")


def _write_registry(merged: DataFrame, target_path: str) -> DataFrame:
    """Replace the registry at ``target_path`` with ``merged``.

    The merged rows are checkpointed first, so the write no longer reads the
    old registry (which may live at ``target_path``) and a lost executor
    recomputes from the checkpoint, not from a half-replaced table.
    """
    checkpoint_root(merged.sparkSession)
    stable = stage(merged, "registry-merge")
    stable.write.mode("overwrite").parquet(target_path)
    return merged.sparkSession.read.parquet(target_path)


def merged_airports(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry plus one row per feed airport code pair it lacks."""
    dep = feed.select(F.col("departure_iata").alias("iata_code"), F.col("departure_icao").alias("icao_code"),
                      F.col("departure_airport").alias("name"), F.col("departure_timezone").alias("timezone"))
    arr = feed.select(F.col("arrival_iata").alias("iata_code"), F.col("arrival_icao").alias("icao_code"),
                      F.col("arrival_airport").alias("name"), F.col("arrival_timezone").alias("timezone"))
    pairs = (dep.unionByName(arr).groupBy("iata_code", "icao_code")
             .agg(F.min("name").alias("name"), F.min("timezone").alias("timezone")))
    unknown = new_tuples(pairs, registry, ["iata_code", "icao_code"])
    added = next_ids(unknown, registry, ["iata_code", "icao_code"]).select(
        "id", "name", "iata_code", "icao_code", "timezone", F.lit(None).cast("timestamp").alias("loaded_at"))
    return registry.select("id", "name", "iata_code", "icao_code", "timezone", "loaded_at").unionByName(added)


def merge_airports(feed: DataFrame, registry: DataFrame, target_path: str) -> DataFrame:
    """Upsert feed airports into the registry and write it to ``target_path``."""
    return _write_registry(merged_airports(feed, registry), target_path)


def merged_airlines(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry plus one row per feed airline triple it lacks; idempotent."""
    unknown = new_tuples(feed_airlines(feed), registry, AIRLINE_ATTRS)
    added = next_ids(unknown, registry, ["name", "iata_code", "icao_code"]).select(
        "id", *AIRLINE_ATTRS, F.lit(None).cast("timestamp").alias("loaded_at"))
    return registry.select("id", *AIRLINE_ATTRS, "loaded_at").unionByName(added)


def merge_airlines(feed: DataFrame, registry: DataFrame, target_path: str) -> DataFrame:
    """Upsert feed airlines into the registry and write it to ``target_path``."""
    return _write_registry(merged_airlines(feed, registry), target_path)


def _violations(registry: DataFrame, table: str) -> DataFrame:
    checks = F.array(
        F.when(F.length("iata_code") > IATA_MAX_LENGTH,
               F.struct(F.lit("iata_too_long").alias("rule"), F.col("iata_code").alias("value"))),
        F.when(F.length("icao_code") > ICAO_MAX_LENGTH,
               F.struct(F.lit("icao_too_long").alias("rule"), F.col("icao_code").alias("value"))),
        F.when(F.col("name").isNull(),
               F.struct(F.lit("name_missing").alias("rule"), F.lit(None).cast("string").alias("value"))),
    )
    per_row = (registry.select("id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
               .select(F.lit(table).alias("table_name"), "id", "v.rule", "v.value"))
    repeated = (registry.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.lit(table).alias("table_name"), "id",
                        F.explode(F.sequence(F.lit(2), F.col("n"))).alias("_extra"))
                .select("table_name", "id", F.lit("id_repeated").alias("rule"),
                        F.lit(None).cast("string").alias("value")))
    return per_row.unionByName(repeated)


def check_constraints(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Registry rows breaking the warehouse constraints: long codes, missing names, repeated ids."""
    return _violations(airlines, "airlines").unionByName(_violations(airports, "airports"))


def registry_duplicates(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Groups of registry rows with equal attributes under different ids, and the id to keep."""
    def dupes(reg: DataFrame, attrs: list[str], dimension: str) -> DataFrame:
        g = (reg.groupBy(*attrs).agg(F.count(F.lit(1)).alias("copies"),
                                     F.array_sort(F.collect_list("id")).alias("ids"))
             .where("copies >= 2"))
        tz = F.col("timezone") if "timezone" in attrs else F.lit(None).cast("string")
        return g.select(F.lit(dimension).alias("dimension"), "name", "iata_code", "icao_code", tz.alias("timezone"),
                        "copies", F.col("ids")[0].alias("keep_id"),
                        F.slice("ids", 2, F.size("ids") - 1).alias("other_ids"))
    return dupes(airlines, AIRLINE_ATTRS, "airline").unionByName(dupes(airports, AIRPORT_ATTRS, "airport"))


def airport_flight_totals(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Linked rows and delay totals per registry airport id.

    Feed rows are first reduced per departure tuple (one partial aggregate),
    then linked; tuples without a registry id drop out.
    """
    per_tuple = (feed.groupBy(F.col("departure_airport").alias("name"), F.col("departure_iata").alias("iata_code"),
                              F.col("departure_icao").alias("icao_code"),
                              F.col("departure_timezone").alias("timezone"))
                 .agg(F.count(F.lit(1)).alias("flights"), F.sum(rules.delay_or_zero()).alias("delay_sum")))
    ids = lowest_ids(airports, AIRPORT_ATTRS)
    linked = per_tuple.join(ids, null_safe_on(per_tuple, ids, AIRPORT_ATTRS), "inner")
    # An id is the lowest of exactly one attribute tuple, so its name is the registry row's.
    return (linked.groupBy(ids["id"], ids["name"])
            .agg(F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum")))


def join_airport_flights(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Registry airports with their linked departing rows: id, registry name, flights."""
    return airport_flight_totals(feed, airports).select("id", "name", "flights")


def join_departure_detail(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Per linked registry airport: rows, delay sum (unreported as zero) and mean."""
    totals = airport_flight_totals(feed, airports)
    return totals.select("id", "flights", "delay_sum", (F.col("delay_sum") / F.col("flights")).alias("delay_mean"))


def airline_code_conflicts(feed: DataFrame) -> DataFrame:
    """Airline IATA codes the feed attaches to two or more distinct names (null counts)."""
    per_name = (feed.where(F.col("airline_iata").isNotNull())
                .groupBy("airline_iata", "airline_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_name.groupBy("airline_iata")
            .agg(F.count(F.lit(1)).alias("values"), F.array_sort(F.collect_list("airline_name")).alias("names"),
                 F.sum("n").alias("row_count"))
            .where("values >= 2").select("airline_iata", "names", "row_count"))
