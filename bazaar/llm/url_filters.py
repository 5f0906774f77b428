"""Verdicts on web addresses by pattern rules that are indexed by a literal word."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.joins import sent_if_small

WORDS = "[a-z0-9]+"
#: Host and path, after the first ``://``.
ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, the words that every match holds in full, and the verdict.

    A rule with a ``name`` goes before all without; among those, that with the
    longest name wins, then one that blocks.
    """

    pattern: str
    words: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host with all its subdomains, and for paths that begin with ``path``."""
    literal = (host + path).lower()
    words = [m[0] for m in re.finditer(WORDS, literal) if m.end() < len(literal)]
    return UrlRule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(words), verdict, host + path)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for addresses that hold ``word`` between other characters than letters and digits."""
    return UrlRule(rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(re.findall(WORDS, word)), verdict)


#: Site rules in force, and words of addresses that no site rule allows.
SITE_RULES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]
BLOCKED_WORDS = ["spam-farm", "spam", "link-farm", "casino", "poker", "viagra", "porn", "xxx", "torrent", "warez", "malware", "phishing"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for one that is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, ADDRESS, 2)


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """One row for each page: ``page_id``, ``host``, ``path``, ``rule`` (its name, or null) and ``verdict``.

    Every rule is filed under the rarest of its words among all addresses (one
    without words under the empty word, which every address has).  The words of
    an address fetch the rules filed under them, and only these run their
    regular expression.  Addresses are judged once each, whatever the number of
    pages that have them.  A null address has an empty host and path.
    """
    spark: SparkSession = pages.sparkSession
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("address", F.concat("host", "path"))
    held = F.array_union(F.array(F.lit("")), F.regexp_extract_all(F.lower("address"), F.lit(WORDS), F.lit(0)))
    words = rows.select("address").distinct().select("address", F.explode(held).alias("word"))

    table = [(k, r.pattern, list(r.words) or [""], r.verdict, r.name) for k, r in enumerate(rules)]
    listed = spark.createDataFrame(table, "id int, pattern string, words array<string>, judged string, name string")
    choices = listed.select("id", F.explode("words").alias("word"))
    common = words.join(sent_if_small(choices.select("word").distinct()), "word").groupBy("word").count()
    filed = choices.join(common, "word", "left").groupBy("id").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word"))["word"].alias("word")
    )
    index = sent_if_small(listed.drop("words").join(filed, "id"))

    rank = F.struct(
        F.coalesce(F.length("name"), F.lit(-1)).alias("length"), (F.col("judged") == "block").alias("blocks"), "name", "judged"
    )
    best = words.join(index, "word").filter(F.rlike("address", F.col("pattern"))).groupBy("address").agg(F.max(rank).alias("best"))
    verdict = F.coalesce(F.col("best.judged"), F.lit(otherwise))
    return rows.join(best, "address", "left").select("page_id", "host", "path", F.col("best.name").alias("rule"), verdict.alias("verdict"))
