"""Allow or block web pages by their address.

Rules decide the addresses they fit.  For all others, host names are split into
the words they are made of (``cheappills`` into ``cheap pills``) by the most
probable sequence of single words, and a multinomial naive Bayes model scores the
words of the host and of the path.  The model learns from the addresses that the
rules decide, word frequencies come from the text of the pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import prepare, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
NAMES = r"\p{L}+|[0-9]+"
LONGEST_WORD = 24
LONGEST_NAME = 63  # letters in one part of a host name, by the rules of the domain name system
UNITS = 1_000_000  # weights are whole millionths, so that their sums do not depend on the order


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def count_words(pages: DataFrame, html: str = "html") -> DataFrame:
    """How often each word of ASCII letters stands in the text of web pages: word, n."""
    text = F.regexp_replace(F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    return (pages.select(F.explode(words).alias("word")).where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable sequence of words that make up a name.

    A stretch that is no known word costs ten times more for each letter.
    """
    best, cut = [0.0] * (len(name) + 1), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        best[end], cut[end] = min(
            (best[at] + (math.log(total / counts[name[at:end]]) if name[at:end] in counts
                         else math.log(total + 1) + (end - at) * math.log(10)), at)
            for at in range(max(0, end - LONGEST_WORD), end))
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def _split_with(total: int):
    @F.pandas_udf("array<string>")
    def split(names: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([[name] if len(name) > LONGEST_NAME else
                          split_name(name, {} if known is None else {w["word"]: w["n"] for w in known}, total)
                          for name, known in zip(names, found)])

    return split


def _tokens(part: Column) -> Column:
    """Names in a host or path; a number counts as ``0``, whatever it is."""
    return F.transform(F.regexp_extract_all(F.translate(part, UPPER, LOWER), F.lit(NAMES), F.lit(0)),
                       lambda t: F.when(t.rlike("^[0-9]"), F.lit("0")).otherwise(t))


def segment_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """(host, word) for each word in the distinct ``hosts``, given word counts ``words``.

    Names longer than a host name may have stay whole.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    named = stored(hosts.select("host", F.explode(_tokens(F.col("host"))).alias("name")), "host-names")
    names = named.select("name").distinct()
    pieces = F.expr(f"flatten(transform(sequence(1, length(name)), i -> transform("
                    f"sequence(1, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n))))")
    found = (names.where(F.length("name") <= LONGEST_NAME)
             .select("name", F.explode(F.array_distinct(pieces)).alias("word")).join(words, "word")
             .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    split = stored(names.join(found, "name", "left").select("name", _split_with(total)("name", "found").alias("words")),
                   "split-names")
    return named.join(split, "name").select("host", F.explode("words").alias("word"))


def judge_urls(pages: DataFrame, words: DataFrame, rules: Sequence[Rule], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """``key``, host, path, rule and verdict (allow or block) of every page.

    ``rule`` is the longest fitting one, else null.  ``words`` has the counts of
    ``count_words``.  A page that no rule fits is blocked if its words are likelier
    in blocked than in allowed addresses; with equal odds, as when no rule fits any
    page, it is allowed.  Null and malformed addresses have an empty host and path
    and are judged by the share of blocked pages alone.  Repeated rows stay; other
    columns are not carried.
    """
    prepare(pages.sparkSession)
    host, path = url_parts(F.col(url))
    parts = (pages.select(F.col(key), host.alias("host"), path.alias("path"))
             .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    allowed, blocked = (F.count_if(F.col("fit.verdict") == verdict).alias(verdict) for verdict in ("allow", "block"))
    hosts = stored(parts.groupBy("host").agg(allowed, blocked), "hosts")
    host_words = stored(segment_hosts(hosts, words), "host-words")
    path_words = (parts.where("fit IS NOT NULL").select("fit", F.explode(_tokens(F.col("path"))).alias("word"))
                  .groupBy("word").agg(allowed, blocked))
    counts = stored(host_words.join(hosts, "host").select("word", "allow", "block").unionAll(path_words)
                    .groupBy("word").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "url-words")
    n = counts.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("allow", "block")]).first()
    prior = hosts.agg(*[F.coalesce(F.sum(c), F.lit(0)) + 1 for c in ("block", "allow")]).first()

    def units(odds: Column) -> Column:
        return F.round(F.log(odds) * UNITS).cast("long")

    weights = counts.select("word", units((F.col("block") + 1) * float(n[1] + n[0]) /
                                          ((F.col("allow") + 1) * float(n[2] + n[0]))).alias("weight"))
    undecided = parts.where("fit IS NULL")
    paths = undecided.select("path").distinct().select("path", F.explode(_tokens(F.col("path"))).alias("word"))
    by_host = host_words.join(weights, "word").groupBy("host").agg(F.sum("weight").alias("host_odds"))
    by_path = paths.join(weights, "word").groupBy("path").agg(F.sum("weight").alias("path_odds"))
    odds = (F.coalesce("host_odds", F.lit(0)) + F.coalesce("path_odds", F.lit(0))
            + F.lit(round(math.log(prior[0] / prior[1]) * UNITS)))
    judged = undecided.join(by_host, "host", "left").join(by_path, "path", "left")
    return (parts.where("fit IS NOT NULL").select(key, "host", "path", "fit.rule", "fit.verdict")
            .unionAll(judged.select(key, "host", "path", "fit.rule",
                                    F.when(odds > 0, F.lit("block")).otherwise(F.lit("allow")).alias("verdict"))))
