"""Allow and block rules for URLs, found through hashed host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path of the crawl's rules.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Hex digits of a digest by which rules are looked up before the digests are compared.
SHORT_DIGITS = 8
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``rules(verdict, host, path)`` hold for a host and its subdomains, and for
    paths that start with the rule's. The longest rule wins; of equally long
    ones the longer path, then ``block``. URLs without a rule get ``default``
    and a null rule, as do null URLs and those without ``://``.

    Each distinct address is expanded once, however many pages share it.
    """
    lengths = sorted(row[0] for row in rules.select(F.char_length("path")).distinct().collect() if row[0] is not None)
    digest = F.sha2(F.concat("host", "path"), 256)
    hashed = rules.dropna().distinct().select(
        F.concat("host", "path").alias("rule"), F.char_length("path").alias("path_length"), "verdict",
        digest.alias("rule_digest"), F.substring(digest, 1, SHORT_DIGITS).alias("short"),
    )
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.char_length("path"))
    prefixes = F.transform(fitting, lambda n: F.col("path").substr(F.lit(1), n))
    expressions = (
        judged.where("host <> ''").select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", F.explode("prefixes").alias("prefix"), "suffix")
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    best = F.max(F.struct(F.char_length("rule").alias("length"), "path_length", "verdict", "rule")).alias("best")
    found = expressions.join(hashed, "short").where("digest = rule_digest").groupBy("host", "path").agg(best)
    return judged.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The crawl's rules applied to the address of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules)
