"""Judge URLs by host and path rules, through joins on hashed expressions.

As in safe-browsing lists, a URL becomes the pairs of host suffix and path prefix that some
rule could be made of. They meet the rules on the first 32 bits of a SHA-256 digest; the full
digest then confirms, and of the rules that fit, the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small ASCII letters; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the path starts with the rule's. The longest rule wins; of equally long ones that with the longer
    host, then ``block``. URLs without a rule get a null rule and the ``default`` verdict. Columns of
    these names are replaced; null and repeated URLs keep their rows.
    """
    rules = rules.dropna().select(F.translate("host", UPPER, UPPER.lower()).alias("host"), "path", "verdict").distinct()
    # a rule's shape: how many labels its host has and how long its path is; long lists have few shapes
    shape = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct()
    shapes = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("length")) for a, b in shape.collect()] or
                     [F.struct(F.lit(0).alias("labels"), F.lit(0).alias("length"))])
    own = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    # equal URLs are judged once
    asked = (own.select("host", "path").distinct().withColumn("shape", F.explode(shapes))
             .where((F.col("shape.length") <= F.length("path")) & (F.col("shape.labels") <= F.size(F.split("host", r"\."))))
             .withColumn("full", _digest(F.expr("substring_index(host, '.', -shape.labels)"),
                                         F.substring("path", F.lit(1), F.col("shape.length")))))
    listed = rules.withColumn("full", _digest(F.col("host"), F.col("path"))).select(
        F.substring("full", 1, 8).alias("short"), F.struct(
            (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict").alias("won"),
        F.col("full").alias("rule_full"))
    fits = (asked.withColumn("short", F.substring("full", 1, 8)).join(listed, "short").where("full = rule_full")
            .groupBy("host", "path").agg(F.max("won").alias("won")))
    return own.join(fits, ["host", "path"], "left").select(
        *[c for c in own.columns if c not in ("host", "path")], "host", "path", F.col("won.rule").alias("rule"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
