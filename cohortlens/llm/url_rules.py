"""Judge URLs by pattern rules, each looked up by its rarest literal token.

A rule is a regular expression over host and path with the literal tokens that
any match must hold. It is indexed under the token that the fewest URLs carry.
The tokens of a URL fetch candidate rules, and only those run their expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rules up to which the index is sent to every task; beyond it, the join shuffles.
BROADCAST_ROWS = 500_000
RULE_SCHEMA = "rule string, action string, rank int, pattern string, tokens array<string>"
# Path and host words that block a page where no host rule holds.
BLOCKED_WORDS = ["ads", "adult", "advert", "bets", "casino", "gambling", "login", "porn", "spam", "tracker", "viagra", "xxx"]


def host_rule(rule: str, action: str) -> tuple[str, str, int, str, list[str]]:
    """A rule like ``example.com/en/``: the host with its subdomains, and paths that start with ``/en/``."""
    host, _, path = rule.partition("/")
    whole = path.split("/")[:-1]  # what follows the last slash may go on in the URL
    return rule, action, 1, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", [x for x in re.split(r"[^a-zA-Z0-9]+", "/".join([host, *whole])) if x]


def word_rule(word: str, action: str = "block") -> tuple[str, str, int, str, list[str]]:
    """A rule on one whole word of host or path. It yields to any host rule."""
    return word, action, 0, rf"(?:^|[^a-zA-Z0-9]){re.escape(word)}(?:[^a-zA-Z0-9]|$)", [word]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule and verdict.

    ``rules`` has the columns of RULE_SCHEMA. Among the rules that match, the
    highest rank wins, then the longest, then the first by code point. ``rule``
    names a winning host rule and is null for word rules and for no rule, where
    the verdict is ``otherwise``. Null and malformed URLs match nothing.
    Repeated rows are judged each. Other columns are ignored.
    """
    prepare(pages.sparkSession)
    host, path = url_parts(F.col("url").cast("string"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parsed.select("host", "path").where("host <> ''").distinct().select(
        "host", "path", F.array_distinct(F.split(F.concat("host", "path"), "[^a-zA-Z0-9]+")).alias("tokens"))
    used = rules.select("rule", F.explode("tokens").alias("token"))
    seen = places.select(F.explode("tokens").alias("token")).groupBy("token").count()
    rarest = used.join(seen, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("least"))
    index = rules.join(rarest, "rule").select("rule", "action", "rank", "pattern", F.col("least.token").alias("token")).checkpoint()
    index = F.broadcast(index) if index.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else index
    tried = places.select("host", "path", F.explode("tokens").alias("token")).join(index, "token").where(
        F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = tried.groupBy("host", "path").agg(F.min(F.struct(-F.col("rank"), -F.length("rule"), "rule", "action")).alias("best"))
    rank = F.col("best.col1")
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(rank == -1, F.col("best.rule")).alias("rule"), F.coalesce("best.action", F.lit(otherwise)).alias("verdict"))
