"""Judges URLs by rules on hosts and path prefixes.

A URL is expanded into expressions, one for each of its host's suffixes with each
of its path's beginnings. Expressions meet the rules in an equi-join on the first
eight hex digits of their SHA-256 digest; the whole digest then confirms a match.
The longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import read_table, replaced

#: Verdict, host and path of the rules that `judged_pages` applies.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to `pages`, which has a column url.

    Rules are (verdict, host, path): a rule fits its host and all subdomains, for
    paths that start with its path. The longest rule wins; of equal rules with
    different verdicts, block does. Where none fits, rule is null and the
    verdict is `default`. Existing columns of these names are replaced.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    rules = rules.where("host is not null and path is not null").select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), F.length("path").alias("size"), F.size(F.split("host", r"\.")).alias("depth"), "verdict")
    rules = rules.groupBy("rule", "size", "depth").agg(F.max(F.struct((F.col("verdict") == "block").alias("blocks"), "verdict"))["verdict"].alias("verdict"))
    # Lengths of paths and numbers of host labels that occur in rules; no more than a URL has characters.
    sizes, depths = rules.agg(F.sort_array(F.collect_set("size")), F.sort_array(F.collect_set("depth"))).first()
    rules = rules.select("rule", F.col("verdict").alias("rule_verdict"), F.sha2("rule", 256).alias("rule_digest")).withColumn("short", F.substring("rule_digest", 1, 8))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda host: F.transform(starts, lambda path: F.concat(host, path))))
    urls = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host <> ''").distinct()
    expanded = urls.select("host", "path", F.explode(expressions).alias("expression")).withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, 8))
    matched = expanded.join(rules, "short").where("digest = rule_digest")
    decided = matched.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", F.col("rule_verdict").alias("verdict"))).alias("best_rule_"))

    judged = replaced(pages, host=host_of(F.col("url")), path=path_of(F.col("url")))
    judged = judged.join(decided, ["host", "path"], "left")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*(f"`{c}`" for c in kept), "host", "path", F.col("best_rule_.rule").alias("rule"), F.coalesce("best_rule_.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES).drop("url")
