"""Allow and block rules for URLs, matched through hashed host and path expressions.

A URL is expanded into host suffixes combined with path prefixes, of the
shapes that occur among the rules.  Expressions meet rules in an equi-join on
a short prefix of their digest; the full digest then confirms the match, and
the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of the digest that the join uses.
PREFIX_DIGITS = 8
#: Up to so many rules are sent to every task; more are joined by a shuffle.
BROADCAST_RULES = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty for null and for URLs without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's.  The longest rule wins, of equally long ones that with the longer
    host, and ``block`` against an equal ``allow``.  Without a fitting rule,
    ``rule`` is null and ``verdict`` is ``default``.  Existing columns with the
    new names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    rows = (pages.drop("host", "path", "rule", "verdict")
            .withColumn("host", host).withColumn("path", path))
    known = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                         F.col("path").alias("rule_path"), "verdict").dropna().distinct()
    labels = F.size(F.split("rule_host", r"\."))
    # One row: the distinct pairs of label count and path length.
    shapes = known.agg(F.collect_set(F.struct(labels.alias("labels"),
                                              F.length("rule_path").alias("chars"))).alias("shapes"))
    expanded = (rows.select("host", "path").distinct().crossJoin(F.broadcast(shapes))
                .select("host", "path", F.inline("shapes"))
                .where((F.size(F.split("host", r"\.")) >= F.col("labels"))
                       & (F.length("path") >= F.col("chars")))
                .withColumn("digest", F.sha2(F.concat(
                    F.expr("substring_index(host, '.', -labels)"), F.expr("left(path, chars)")), 256))
                .withColumn("short", F.left("digest", F.lit(PREFIX_DIGITS))))
    rule = F.concat("rule_host", "rule_path")
    index = known.select(rule.alias("rule"), "rule_host", "verdict",
                         F.sha2(rule, 256).alias("rule_digest"),
                         F.left(F.sha2(rule, 256), F.lit(PREFIX_DIGITS)).alias("short"))
    if known.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    decided = (expanded.join(index, "short").where("digest = rule_digest")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule"), F.length("rule_host"), "verdict", "rule"))
                    .alias("best"))
               .select("host", "path", "best.rule", "best.verdict"))
    return (rows.join(decided, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
