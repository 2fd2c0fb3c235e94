"""URL filtering with many rules: each rule waits under its rarest word, and a
URL runs only the rules filed under its own words."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

TOKEN = r"[0-9a-z]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; every match has all of
    ``tokens`` among its host's and path's words.  ``site`` rules go before
    the others, and among them the longest name wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()
    site: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule like ``example.com/de/``: that host and its subdomains, paths
    that start with the rule's."""
    host, slash, path = site.partition("/")
    whole = re.sub(rf"{TOKEN}$", "", (slash + path).lower())  # a path may go on within its last word
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(site)}",
                   tuple(re.findall(TOKEN, f"{host.lower()}{whole or '/'}")), site=True)


def word_rule(words: str, verdict: str = "block") -> UrlRule:
    """A rule for hosts with ``words`` (such as ``cheap-pills``) as whole words."""
    return UrlRule(words, verdict, rf"^(?:[^/]*[^0-9a-z/])?{re.escape(words)}(?![0-9a-z])",
                   tuple(re.findall(TOKEN, words)))


# Sites of a crawl's own policy.
SITES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
         site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
# Words in host names that mark gambling, adult, drug-selling, tracking and spam sites.
HOST_WORDS = tuple(word_rule(w) for w in (
    "casino", "poker", "bets", "betting", "jackpot", "adult", "porn", "xxx", "escort", "pills",
    "viagra", "cialis", "ads", "adserver", "doubleclick", "tracker", "spam", "warez", "torrent"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty for null and for texts without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(sites: DataFrame, col: str, tokens: Sequence[str]) -> dict[str, int]:
    """How many rows of ``col`` hold each of ``tokens`` as a word; one number
    per token comes to the driver."""
    words = F.array_distinct(F.split(F.lower(F.col(col)), "[^0-9a-z]+"))
    found = (sites.select(F.explode(words).alias("token"))
             .join(F.broadcast(sites.sparkSession.createDataFrame([(t,) for t in tokens], "token string")), "token")
             .groupBy("token").count().collect())
    return dict.fromkeys(tokens, 0) | {r["token"]: r["count"] for r in found}


@functools.cache
def _compiled(pattern: str) -> re.Pattern:
    """Compiled when a URL first needs it, then kept by the worker."""
    return re.compile(pattern)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule] = (*SITES, *HOST_WORDS),
                id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Allow or block every URL.

    Each rule is filed under that one of its tokens that the fewest of these
    URLs hold; a rule without tokens is tried on every URL.  A URL's words
    fetch the rules to try, and only those run their regular expressions.
    The longest site rule that fits decides; else the first other rule in
    the order given; else ``default``.

    A null or malformed URL has an empty host and path and gets ``default``
    unless a rule fits the empty text.  Repeated rows are judged alike.  Only
    the id and URL columns are read.  The rules, a list that its author
    keeps, are sent to every task; the URLs never leave theirs.

    Returns ``id_col``, host, path, rule (the site rule), verdict and
    pattern (the name of the other rule that decided).
    """
    sites = (pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
             .withColumn("_site", F.concat("host", "path")))
    tokens = sorted({t for r in rules for t in r.tokens})
    counts = token_counts(sites, "_site", tokens) if tokens else {}
    index = defaultdict(list)
    for order, rule in enumerate(rules):
        key = min(rule.tokens, key=lambda t: (counts[t], t)) if rule.tokens else None
        rank = (0, -len(rule.name), order) if rule.site else (1, 0, order)
        index[key].append((rank, rule.name, rule.verdict, rule.site, rule.pattern))
    index = dict(index)

    @F.pandas_udf("name string, verdict string, site boolean")
    def judge(values: pd.Series) -> pd.DataFrame:
        out = []
        for value in values:
            tried = [r for t in {None, *re.findall(TOKEN, value.lower())} for r in index.get(t, ())]
            fits = min((r for r in tried if _compiled(r[4]).search(value)), default=(None, None, default, False))
            out.append(fits[1:4])
        return pd.DataFrame(out, columns=["name", "verdict", "site"])

    return (sites.withColumn("_fit", judge("_site"))
            .select(F.col(id_col), "host", "path", F.when(F.col("_fit.site"), F.col("_fit.name")).alias("rule"),
                    F.col("_fit.verdict").alias("verdict"),
                    F.when(~F.col("_fit.site"), F.col("_fit.name")).alias("pattern")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(read_table(spark, folder, "pages"))
