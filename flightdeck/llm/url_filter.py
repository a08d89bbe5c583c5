"""URL filtering: host and path rules first, a linear model for the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.texts import hash_sample, lower_ascii, read_table

# verdict, host, start of the path
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def split_url(pages: DataFrame) -> DataFrame:
    """Adds host and path; both are empty for a null url or one without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.col("url").substr(at + 3, F.length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns({"host": lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
                              "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host and path, as (rule, verdict); null if none does."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        value = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = found.when(fits, value)
    return found


def grams(column: str, mark: str) -> Column:
    """Marked character trigrams of a column."""
    text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))),
                       lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(3))))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    ``labelled`` is a small table of url and verdict (allow or block). Without
    both verdicts in it there is nothing to learn, and unmatched pages pass.
    Null urls have an empty host and path and are judged by the model like others.
    """
    table = HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features")
    gram = F.concat(grams("host", "h"), grams("path", "p"))
    parts = split_url(pages.select("page_id", "url")).withColumn("found", matching_rule(rules))
    known = split_url(labelled).select(gram.alias("grams"), (F.col("verdict") == "block").cast("double").alias("label"))
    if known.select("label").distinct().count() < 2:
        blocked = F.lit(False)
        scored = parts
    else:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(table.transform(known))
        scored = model.transform(table.transform(parts.withColumn("grams", gram)))
        blocked = vector_to_array("probability")[1] >= 0.5
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str, examples: int = 2000) -> DataFrame:
    """Verdicts for all pages; the model learns from at most ``examples`` pages that a rule decides."""
    pages = read_table(spark, folder, "pages")
    decided = split_url(pages.select("page_id", "url")).withColumn("found", matching_rule(RULES)).where("found is not null")
    labelled = hash_sample(decided.select("page_id", "url", "found.verdict"), ["page_id", "url"], examples)
    return filter_urls(pages, RULES, labelled)
