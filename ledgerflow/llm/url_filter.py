"""URL filter: allow and block rules for hosts with their subdomains and for path prefixes.

Each URL is expanded into expressions: every host suffix joined to every path prefix that is
as long as some rule's path. Expressions meet the rules on the first four bytes of their
digest, the whole digest confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict)
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null and for URLs without it."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host with its port, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path up to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _keyed(frame: DataFrame, expression: Column) -> DataFrame:
    """Adds the expression's digest and its first four bytes."""
    return (frame.withColumn("digest", F.sha2(expression, 256))
            .withColumn("short", F.substring("digest", 1, 8)))


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """A verdict for every distinct value of the column ``url``.

    ``rules`` holds ``host``, ``path`` and ``verdict``; a rule with a null is no rule, and of
    rules with equal host and path a blocking one wins. Among equally long matches the longer
    host wins. A URL without a matching rule gets ``default`` and a null rule; a null or
    malformed URL has an empty host and path. Columns: url, host, path, rule, verdict.
    """
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    # lengths of rule paths: as many as the longest path has characters, at most
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths])
                                if lengths else F.array().cast("array<string>"))
    seen = (urls.select("url").distinct()
            .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))
    asked = (seen.select("url", F.explode(suffixes).alias("of_host"), prefixes.alias("prefixes"))
             .select("url", "of_host", F.explode("prefixes").alias("of_path")))
    expression = F.concat_ws("\n", "of_host", "of_path")
    known = _keyed(rules.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"),
                                "verdict"), expression).drop("of_host", "of_path")
    longest = F.struct(F.length("of_host") + F.length("of_path"), F.length("of_host"))
    found = (_keyed(asked, expression).alias("a")
             .join(known.alias("k"), F.expr("a.short = k.short and a.digest = k.digest"))
             .groupBy("url").agg(F.max_by(F.struct(F.concat("of_host", "of_path").alias("rule"),
                                                   "verdict"), longest).alias("best")))
    return seen.join(found, "url", "left").select(
        "url", "host", "path", "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the ``pages`` table with its URL's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    verdicts = judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    return (pages.alias("p").join(verdicts.alias("v"), F.expr("p.url <=> v.url"), "left")
            .select("page_id", "host", "path", "rule", "verdict"))
