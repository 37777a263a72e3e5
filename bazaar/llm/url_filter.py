"""Judging web addresses by a list of allowed and blocked hosts and paths.

A rule fits its host and all subdomains if the address's path starts with the rule's.
Of the rules that fit, the longest wins (host and path together; then the one with the
longer host, then a block). An address that no rule fits gets the default verdict.

An address is expanded into its host's suffixes joined with its path's prefixes, but only
of the shapes (number of labels, length of path) that occur among the rules. The
expressions meet the rules by a short prefix of their SHA-256 digest, and the whole
digests then confirm the match. Each distinct host and path is judged once.

Defined cases: a null address, or one without ``://``, has an empty host and path,
which no rule fits; repeated rules count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hex digits of a digest that addresses and rules are joined on: 32 bits.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to its path, A-Z lower-cased, and the path."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(url, ADDRESS, 2))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (its host and path, or null), ``verdict`` of each page.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("depth"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest")).distinct()
    rules = rules.withColumn("short", F.left("digest", F.lit(SHORT)))
    # At most as many shapes as labels in a host times characters in a path.
    shapes = [tuple(row) for row in rules.select("labels", "depth").distinct().sort("labels", "depth").collect()]

    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = pages.select("host", "path").distinct()
    labels = F.size(F.split("host", r"\."))
    expressions = F.array_compact(F.array(*(
        F.when((labels >= n) & (F.length("path") >= depth),
               F.sha2(F.concat_ws("\n", F.substring_index("host", ".", -n), F.left("path", F.lit(depth))), 256))
        for n, depth in shapes))) if shapes else F.array().cast("array<string>")
    best = F.max_by(F.struct("rule", "verdict"),
                    F.struct(F.length("rule"), "labels", F.col("verdict") == "block"))
    judged = (places.select("host", "path", F.explode(expressions).alias("expression"))
              .withColumn("short", F.left("expression", F.lit(SHORT)))
              .join(rules, "short").where(F.col("expression") == F.col("digest"))
              .groupBy("host", "path").agg(best.alias("best")))
    return (pages.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
