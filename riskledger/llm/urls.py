"""URL filter: pattern rules found through their rarest literal word.

A rule may be a site rule (a host with its subdomains, and a path prefix) or a free regular
expression with the words that every match contains. Rules are indexed by the one of their
words that is rarest among the URLs. A URL's own words fetch the candidate rules, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose host and path, joined, match ``pattern``.

    ``words`` are lower-case runs of letters and digits that each match contains whole.
    Site rules outrank free patterns; within a kind the longest name wins.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for ``host``, its subdomains, and the paths that start with ``path``."""
    whole = re.findall(r"[a-z0-9]+(?![a-z0-9]*$)", f"{host}{path}".lower())
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?\Q{host}\E\Q{path}\E", tuple(whole), True)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for URLs with ``word`` as a whole word of the host or the path."""
    return UrlRule(word, verdict, rf"(?i)(?:^|[^a-z0-9]){word}(?:[^a-z0-9]|$)", (word,))


def pattern_rule(verdict: str, name: str, pattern: str, *words: str) -> UrlRule:
    """A rule for URLs that match a regular expression anywhere, in any case; matches hold all ``words``."""
    return UrlRule(name, verdict, f"(?i){pattern}", words)


#: Pages that carry no prose worth training on: forms, shops, adult and pirated content, and lists of links.
PAGE_KIND_RULES = [
    *[
        word_rule("block", word)
        for word in ("login", "signup", "cart", "checkout", "casino", "porn", "xxx", "torrent", "tracker", "pills", "viagra", "bets", "betting")
    ],
    pattern_rule("block", "tag listing", r"/tag/[^/]+/page/[0-9]+(?:/|$)", "tag", "page"),
    pattern_rule("block", "archive listing", r"/archive/[0-9]{4}/page/[0-9]+(?:/|$)", "archive", "page"),
    pattern_rule("block", "calendar day", r"/calendar/[0-9]{4}[-/][0-9]{1,2}(?:[-/]|$)", "calendar"),
    pattern_rule("block", "site administration", r"/wp[-_]admin(?:/|$)", "wp", "admin"),
    pattern_rule("block", "password reset", r"/(?:reset|forgot)[-_]password(?:/|$)", "password"),
    pattern_rule("block", "search results", r"/search/(?:results|page)/", "search"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], keys: list[str], url: str = "url", default: str = "allow"
) -> DataFrame:
    """Return ``keys`` and host, path, rule, is_site and verdict for every row of ``pages``.

    A URL that no rule fits gets a null rule and the default verdict. Null URLs and URLs
    without ``://`` have an empty host and path. Repeated rows stay repeated; other columns
    of ``pages`` are left out, so their names cannot clash.
    """
    spark = pages.sparkSession
    parted = pages.select(
        *[F.col(k) for k in keys], url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    address = F.concat("host", "path")
    words = F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))

    # The rule list comes from the caller's code, so it is small enough for every task.
    listed = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.words), r.is_site) for r in rules],
        "rule string, rule_verdict string, pattern string, words array<string>, is_site boolean",
    )
    rule_words = F.broadcast(listed.select("rule", F.explode("words").alias("word")))
    seen = (
        parted.select(F.explode(words).alias("word"))
        .join(F.broadcast(listed.select(F.explode("words").alias("word")).distinct()), "word")
        .groupBy("word")
        .count()
    )
    rarest = (
        rule_words.join(seen, "word", "left")
        .groupBy("rule")
        .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    )
    index = F.broadcast(listed.drop("words").join(rarest, "rule"))

    best = (
        parted.select("host", "path", F.explode(words).alias("word"))
        .join(index, "word")
        .filter(F.regexp_like(address, F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("is_site", F.length("rule").alias("size"), "rule", "rule_verdict")).alias("best"))
    )
    return parted.join(best, ["host", "path"], "left").select(
        *keys,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.is_site", F.lit(False)).alias("is_site"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
