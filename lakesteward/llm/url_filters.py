"""URL filter: allow and block rules found through their rarest literal token.

A rule is a regular expression and the literal tokens that any matching URL must hold. Each rule is
indexed by the one that the fewest URLs have. The tokens of a URL fetch its candidate rules from
that index, and only those run their expressions, so thousands of rules cost little. Rules that
need no token are candidates for every URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.components import join_groups
from lakesteward.llm.text import stored

# Stands for the token of rules that need none; every URL has it.
ANY = ""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; ``tokens`` are runs of a-z, 0-9 that it needs.

    The matching rule with the greatest ``weight`` decides; site rules have their length.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int = 0
    site: bool = False


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and a start of the path, like ``example.net/en/``."""
    host, slash, path = site.partition("/")
    # A path may go on within its last segment, so that one is no whole token.
    tokens = re.findall("[a-z0-9]+", host) + re.findall("(?<=[^A-Za-z0-9])[a-z0-9]+(?=[^A-Za-z0-9])", slash + path)
    return Rule(site, verdict, rf"\A([^/]*\.)?{re.escape(site)}", tuple(tokens), len(site), True)


SITES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
         site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
# Hosts whose name says what they sell or do.
TOPICS = tuple(Rule(f"host:{word}", "block", rf"\A([^/]*[.-])?{word}[.-]", (word,))
               for word in ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "track"))


def url_parts(url: Column) -> dict[str, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)\A[^/?#]*", 0)
    return {"host": F.translate(host, UPPER, LOWER),
            "path": F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)}


def _tokens(value: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(value, F.lit("[a-z0-9]+"), 0))


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = SITES + TOPICS, default: str = "allow") -> DataFrame:
    """Judge every page by its URL.

    Returns page_id, ``host``, ``path``, ``rule`` (the site rule that decides, else null), ``verdict``
    and ``matched`` (the name of whatever rule decides). The longest matching site rule wins; then
    other rules, of which the heaviest and first by name wins; then ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches nothing. Repeated rows
    and ids are judged each. An empty table gives an empty result; further columns are ignored.
    URLs that occur often are judged once. Rules may share a name.
    """
    rules = list(dict.fromkeys(rules))
    spark = pages.sparkSession
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = (pages.groupBy("url").agg(F.count("*").alias("n")).withColumns(url_parts(F.col("url")))
            .withColumn("place", F.concat("host", "path")).withColumn("tokens", F.array_append(_tokens(F.lower("place")), F.lit(ANY))))
    wanted = F.array(F.lit(ANY), *(F.lit(t) for t in sorted({t for rule in rules for t in rule.tokens})))
    # One count for each token in the rules.
    seen = {r.token: r["count"] for r in urls.select(F.explode(F.array_intersect("tokens", wanted)).alias("token"))
            .groupBy("token").count().collect()}
    index = spark.createDataFrame(
        [(min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default=ANY), rule.site, rule.weight, rule.name, rule.verdict,
          rule.pattern) for rule in rules],
        "token string, site boolean, weight int, name string, rule_verdict string, pattern string")
    best = (urls.select("url", "place", F.explode("tokens").alias("token"))
            .join(F.broadcast(index), "token").filter("place rlike pattern")
            .groupBy("url").agg(F.min_by(F.struct("site", "name", "rule_verdict"),
                                         F.struct(~F.col("site"), -F.col("weight"), "name", "rule_verdict")).alias("best")))
    judged = stored(urls.select("url", "n").join(best, "url", "left"), "urls")
    return (join_groups(pages, judged, "url").withColumns(url_parts(F.col("url")))
            .select("page_id", "host", "path", F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
                    F.col("best.name").alias("matched")))
