"""Checks and repairs of the loaded warehouse: keys, loads and repeated records.

Each warehouse table is a DataFrame with run_id and run_row, which name the
source record a row came from. Every check reduces the keys of all tables in
one shared grouping, so a popular airline or a hot flight is combined before
the shuffle and no table is joined with another just to look for gaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.dimensions import AIRLINE_ATTRS, AIRPORT_ATTRS, null_safe_on
from flightdeck.schemas import IATA_MAX_LENGTH, ICAO_MAX_LENGTH, TARGET_TABLES
from flightdeck.session import stage

# Where each table's ids are used: (table, column, whether the column is that table's primary key).
KEY_USES: dict[str, list[tuple[str, str, bool]]] = {
    "airlines": [("airlines", "id", True), ("flights", "airline_id", False)],
    "airports": [("airports", "id", True), ("flights", "departure_airport_id", False),
                 ("flights", "arrival_airport_id", False)],
    "flights": [("flights", "id", True), ("departure_detail", "flight_id", True),
                ("arrival_detail", "flight_id", True)],
}
DETAIL_TABLES = ["departure_detail", "arrival_detail"]


def key_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Null, repeated and orphaned keys: table_name, column_name, rule, value, row_count.

    All uses of one table's ids are grouped together by id, so a single
    aggregate tells how often each column holds it and whether its own table does.
    """
    found = []
    for owner, uses in KEY_USES.items():
        # An array of the columns of one table keeps it to one scan, however many keys it holds.
        by_table: dict[str, list[Column]] = {}
        for i, (table, column, _) in enumerate(uses):
            by_table.setdefault(table, []).append(F.struct(F.lit(i).alias("place"), F.col(column).alias("key")))
        keys = reduce(DataFrame.unionByName, [tables[t].select(F.inline(F.array(*c))) for t, c in by_table.items()])
        counted = keys.groupBy("key").agg(*[F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(len(uses))])
        checks = []
        for i, (table, column, primary) in enumerate(uses):
            n, key = F.col(f"n{i}"), F.col("key")
            broken = [("null", key.isNull() & (n > 0))]
            if primary:
                broken.append(("repeated", key.isNotNull() & (n > 1)))
            if table != owner:
                broken.append(("orphan", key.isNotNull() & (n > 0) & (F.col("n0") == 0)))
            checks += [F.when(holds, F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                              F.lit(rule).alias("rule"), key.cast("string").alias("value"),
                                              n.alias("row_count"))) for rule, holds in broken]
        found.append(counted.select(F.inline(F.array_compact(F.array(*checks)))))
    return reduce(DataFrame.unionByName, found)


def long_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Airline and airport codes longer than their columns allow, in the form of :func:`key_findings`."""
    found = [tables[table].where(F.length(column) > longest)
             .groupBy(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit("too_long").alias("rule"), F.col(column).alias("value"))
             .agg(F.count(F.lit(1)).alias("row_count"))
             for table in ("airlines", "airports")
             for column, longest in (("iata_code", IATA_MAX_LENGTH), ("icao_code", ICAO_MAX_LENGTH))]
    return reduce(DataFrame.unionByName, found)


def check_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value that breaks a declared key or length, with the number of rows that hold it."""
    return key_findings(tables).unionByName(long_codes(tables))


def reconcile_loads(tables: dict[str, DataFrame], load_log: DataFrame) -> DataFrame:
    """Stored rows against committed loads, per run and target table.

    A run's records are the run_row values that any of its tables holds; each
    should stand once in every table. Rows are first counted per record and
    table, then per run, so a run of any size is combined before each shuffle.
    """
    places = reduce(DataFrame.unionByName, [
        tables[t].select("run_id", "run_row", F.lit(i).alias("place")) for i, t in enumerate(TARGET_TABLES)])
    spots = range(len(TARGET_TABLES))
    records = places.groupBy("run_id", "run_row").agg(
        *[F.count_if(F.col("place") == i).alias(f"n{i}") for i in spots])
    runs = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.struct(F.lit(t).alias("target_table"), F.sum(f"n{i}").alias("row_count"),
                           F.count_if(F.col(f"n{i}") > 0).alias("held")) for i, t in enumerate(TARGET_TABLES)]).alias("per_table"))
    # Two small branches read these rows, one per run.
    runs = stage(runs, "run-records")
    stored = (runs.select("run_id", F.inline("per_table")).where("row_count > 0")
              .withColumn("commits", F.lit(0).cast("bigint")))
    committed = (load_log.where(F.col("status") == "committed").groupBy("run_id", "target_table")
                 .agg(F.count(F.lit(1)).alias("commits"))
                 .withColumns({"row_count": F.lit(0).cast("bigint"), "held": F.lit(0).cast("bigint")}))
    pairs = (stored.unionByName(committed).groupBy("run_id", "target_table")
             .agg(*[F.sum(c).alias(c) for c in ("commits", "row_count", "held")]))
    known = runs.select(F.col("run_id").alias("_run"), "records")
    repeated = F.col("row_count") - F.col("held")
    missing = F.coalesce("records", F.lit(0)) - F.col("held")
    finding = (F.when(F.col("commits") == 0, "uncommitted").when(F.col("row_count") == 0, "lost")
               .when(repeated > 0, "appended_twice").when(missing > 0, "incomplete").otherwise("ok"))
    return pairs.join(known, F.col("run_id").eqNullSafe(F.col("_run")), "left").select(
        "run_id", "target_table", "commits", "row_count", repeated.alias("repeated_rows"),
        missing.cast("bigint").alias("missing_rows"), finding.alias("finding"))


def kept_ids(rows: DataFrame, attrs: list[str]) -> DataFrame:
    """(old, kept): every id with the lowest id whose row has the same attributes, null equal to null."""
    lowest = rows.groupBy(*attrs).agg(F.min("id").alias("kept"))
    pairs = rows.join(lowest, null_safe_on(rows, lowest, attrs)).select(rows["id"].alias("old"), "kept")
    return pairs.groupBy("old").agg(F.min("kept").alias("kept"))


def _first_rows(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One whole row per key: the lowest in ``order``, then in the other columns."""
    columns = [order, *[c for c in rows.columns if c != order]]
    picked = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(F.struct(*columns)).alias("_row"))
    return picked.select("_row.*").select(*rows.columns)


def rebuild_warehouse(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write the warehouse anew under ``out_dir``, with each record, airline and airport once.

    A record's flight is its stored row with the lowest id. Every foreign key
    moves to the lowest id with the same attributes; one that points to
    nothing becomes null. Each record keeps one row per detail table, tied to
    the kept flight; details whose record has no flight go to
    ``<out_dir>/set_aside/<table>``. Rebuilding the result changes nothing.
    Returns the five tables read back.

    The joined ids and records grow with the loaded rows but are stored small,
    so the joins are sorted: copied to every machine, they would not fit.
    """
    spark = tables["flights"].sparkSession
    attrs = {"airlines": AIRLINE_ATTRS, "airports": AIRPORT_ATTRS}
    moved = {}
    for name, own in attrs.items():
        _first_rows(tables[name], own, "id").write.parquet(f"{out_dir}/{name}")
        moved[name] = stage(kept_ids(tables[name], own), f"kept-{name}")
    flights = _first_rows(tables["flights"], ["run_id", "run_row"], "id")
    for column, name in (("airline_id", "airlines"), ("departure_airport_id", "airports"),
                         ("arrival_airport_id", "airports")):
        ids = moved[name].hint("merge")
        flights = (flights.join(ids, flights[column] == ids["old"], "left").withColumn(column, F.col("kept"))
                   .drop("old", "kept"))
    flights.select(*tables["flights"].columns).write.parquet(f"{out_dir}/flights")
    kept = spark.read.parquet(f"{out_dir}/flights").select("run_id", "run_row", F.col("id").alias("_kept")).hint("merge")
    for name in DETAIL_TABLES:
        detail = _first_rows(tables[name], ["run_id", "run_row"], "flight_id")
        matched = stage(detail.join(kept, ["run_id", "run_row"], "left"), f"rebuilt-{name}")
        (matched.where("_kept is not null").withColumn("flight_id", F.col("_kept")).select(*detail.columns)
         .write.parquet(f"{out_dir}/{name}"))
        matched.where("_kept is null").select(*detail.columns).write.parquet(f"{out_dir}/set_aside/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in TARGET_TABLES}


def record_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Each flight's record, id and keys, and whether either detail table holds its record.

    Records grow with the loaded rows, so the joins are sorted.
    """
    links = tables["flights"].select("id", "run_id", "run_row", "airline_id", "departure_airport_id", "arrival_airport_id")
    for name in DETAIL_TABLES:
        held = tables[name].select("run_id", "run_row").distinct().withColumn("_held", F.lit(True)).hint("merge")
        links = (links.join(held, ["run_id", "run_row"], "left")
                 .withColumn(f"has_{name}", F.coalesce("_held", F.lit(False))).drop("_held"))
    return links.select("id", "run_id", "run_row", "airline_id", "departure_airport_id", "arrival_airport_id",
                        *[f"has_{name}" for name in DETAIL_TABLES])
