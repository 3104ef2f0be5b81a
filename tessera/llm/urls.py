"""URL rules that follow pages across their aliases.

A rule names a host with its subdomains and the beginning of a path; the most
specific rule decides.  Pages without a rule of their own take part in the
decisions about their aliases: pages that redirect to each other, name each
other as canonical address, or differ only in parts of the address that do not
choose the page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import keep, read

#: Host, beginning of the path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
#: Query parameters that only say where a visitor came from.
_TRACKING = r"(?i)(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


def host_of(url: Column) -> Column:
    """Host of a URL: what follows the first ``://`` up to ``/ ? #``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL: what follows the host up to ``? #``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null."""
    ordered = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    fits = [
        (
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in ordered
    ]
    return F.coalesce(*[F.when(condition, value) for condition, value in fits])


def page_key(url: Column) -> Column:
    """What chooses a page: host without ``www.`` or ``m.``, path without a last slash or
    index file, and the query without tracking parameters.  Null without a host."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index\.html?|/)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^#?]*\?([^#]*)", 1), _TRACKING, "")
    query = F.regexp_replace(query, r"^&+|&+$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def page_links(pages: DataFrame) -> DataFrame:
    """``key, target``: where pages say that they are another page's alias, by redirect
    or canonical link.  Links within a site may leave out scheme and host."""
    url = F.col("url")
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    found = [F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)]
    links = pages.where(reduce(lambda a, b: a | b, [F.col("html").contains(s) for s in ("anonical", "ANONICAL", "efresh", "EFRESH")]))
    links = links.select("url", site.alias("site"), F.explode(F.array(*found)).alias("target")).where("target != ''")
    target = (
        F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat("site", "target"))
        .otherwise(F.col("target"))
    )
    return links.select(page_key(url).alias("key"), page_key(target).alias("target")).where("key != target")


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, aliases_blocked`` for every row with ``url, html``.

    A page's own rule decides first.  Pages without one are blocked if an alias
    is blocked by rule and no alias is allowed by rule; all others are allowed.
    ``redirects`` adds known redirects as ``url, target``.  A null URL, or one
    without ``://``, has empty host and path, no rule and no alias: allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = keep(
        pages.select(
            "page_id",
            host.alias("host"),
            path.alias("path"),
            matching_rule(host, path, rules).alias("match"),
            page_key(F.col("url")).alias("key"),
        ),
        "pages",
    )
    links = page_links(pages)
    if redirects is not None:
        known = redirects.select(page_key(F.col("url")).alias("key"), page_key(F.col("target")).alias("target"))
        links = links.unionByName(known)
    classes = connected_components(links.select(F.col("key").alias("a"), F.col("target").alias("b")))
    group = F.coalesce("component", "key")
    # One row per address first, so that a host with very many pages joins as few rows.
    decided = (
        ruled.where("key is not null and match is not null")
        .groupBy("key")
        .agg(F.max(F.col("match.verdict") == "allow").alias("allowed"), F.max(F.col("match.verdict") == "block").alias("blocked"))
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .groupBy(group.alias("alias_group"))
        .agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
        .where("blocked")
    )
    aliased = ruled.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("alias_group", group)
    inherited = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    return aliased.join(decided, "alias_group", "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", inherited).alias("verdict"),
        F.coalesce("blocked", F.lit(False)).alias("alias_blocked"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every row of ``pages`` by the rules above and its aliases."""
    return judge_pages(read(spark, folder, "pages"))
