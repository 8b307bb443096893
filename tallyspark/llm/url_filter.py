"""Decides by rules which URLs a crawl may keep, for all addresses of a page alike.

Redirects and canonical links join the addresses of one page.  The connected components of these
links carry a decision from the address that a rule names to all its aliases; where rules of one
page disagree, an explicit allow wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.graph import connected_components
from tallyspark.session import materialize

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?\s*[\d.]*\s*;?\s*url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case;
    empty without ``://`` and for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def declared_links(pages: DataFrame) -> DataFrame:
    """``url, target``: the canonical links and the refresh redirects that pages (``url, html``) declare.
    Targets that start with ``/`` are on the page's own host; other relative ones are left out."""
    targets = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REFRESH)])
    links = pages.select("url", F.explode(targets).alias("target"))
    root = F.regexp_extract("url", r"(?s)\A(.*?://[^/?#]*)", 1)
    own = F.col("target").startswith("/") & ~F.col("target").startswith("//")
    return links.select("url", F.when(own, F.concat(root, "target")).otherwise(F.col("target")).alias("target")).where(
        F.contains("target", F.lit("://"))
    )


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for each distinct ``url`` that a rule fits, with the longest such rule.

    ``rules`` holds ``host, path, verdict`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains if the path starts with the rule's.  Each URL looks its domains up among the rules'
    hosts and then one beginning of its path for each length that the rules of that host have, so the
    work doesn't grow with the number of rules.
    """
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    hosts = materialize(rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths")), "rule-hosts")
    longest = hosts.agg(F.max(F.length("host"))).first()[0]
    if longest is None:
        return urls.select("url", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).limit(0)
    labels = F.split(F.right(F.concat(F.lit("."), url_host(F.col("url"))), F.lit(longest + 1)), r"\.")
    domains = F.transform(F.sequence(F.lit(2), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    named = (
        urls.select("url").distinct().where("url is not null")
        .select("url", url_path(F.col("url")).alias("whole"), labels.alias("labels"))
        .select("url", "whole", F.explode(domains).alias("host"))
        .join(hosts, "host")
        .select("url", "whole", "host", F.explode("lengths").alias("length")).where(F.col("length") <= F.length("whole"))
        .select("url", "host", F.substring("whole", F.lit(1), F.col("length")).alias("path"))
        .join(rules, ["host", "path"])
        .select("url", F.concat("host", "path").alias("rule"), "verdict")
    )
    best = named.groupBy("url").agg(F.min(F.struct((-F.length("rule")).alias("length"), "rule", "verdict")).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for their column ``url``.

    A page that a rule fits gets the longest rule and its verdict.  Another gets the verdict of its
    aliases, the URLs that ``links`` (``url, target``) join it to in any number of steps: ``allow`` if a
    rule allows one of them, else ``block`` if a rule blocks one, else ``allow``.  Null URLs and those
    without ``://`` have an empty host and path and are allowed.  Repeated rows stay; columns of
    ``pages`` named like a result column are replaced.
    """
    links = links.select("url", "target").where("url like '%://%' and target like '%://%'")
    ends = links.select("url").unionByName(links.select(F.col("target").alias("url")))
    own = materialize(longest_rules(pages.select("url").unionByName(ends), rules), "url-rules")
    alias = materialize(connected_components(links, "url", "target").withColumnRenamed("node", "url"), "url-aliases")
    decided = materialize(alias.join(own, "url").groupBy("component").agg(F.min("verdict").alias("inherited")), "alias-verdicts")
    inherited = materialize(alias.join(decided, "component").select("url", "inherited"), "inherited-verdicts")
    kept = pages.drop("host", "path", "rule", "verdict", "inherited")
    return (
        kept.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .join(own, "url", "left").join(inherited, "url", "left")
        .withColumn("verdict", F.coalesce("verdict", "inherited", F.lit("allow")))
        .select(*kept.columns, "host", "path", "rule", "verdict")
    )
