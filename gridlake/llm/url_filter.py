"""URL verdicts from host and path rules, carried over to redirects and canonical links.

Pages that lead to one another are one site under several addresses.  A block
on one of them covers the others, unless a rule explicitly allows one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlake.llm.common import stored, table
from gridlake.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host and path prefix, and what the rule says.
DEFAULT_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The address all usual variants of a url redirect to.

    Scheme, fragment, a leading ``www.`` or ``m.``, campaign parameters
    (``utm_...``) and a trailing slash make no difference.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    return F.concat(host, F.regexp_replace(url_path(url), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                    .otherwise(""))


def page_links(pages: DataFrame) -> DataFrame:
    """``source_url, target_url`` of the canonical links and page redirects in the pages' HTML.

    Targets may be absolute or relative to the page's scheme (``//host/path``), site or folder;
    ``..`` is not resolved.  Fragments and other schemes such as ``mailto:`` lead to
    no page.  Pages without such a tag, or with null HTML or url, give no rows.
    """
    tag = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0)))
    tags = pages.select("url", tag.alias("tag")).where(
        F.col("tag").rlike(r"""(?i)\b(rel\s*=\s*["']?canonical\b|http-equiv\s*=\s*["']?refresh\b)"""))
    target = F.trim(F.regexp_extract("tag", r"""(?i)\b(?:href\s*=\s*["']?|url\s*=\s*'?)([^"'>\s]+)""", 1))
    site = F.regexp_extract("url", r"^([^:/?#]*://[^/?#]*)", 1)
    path = url_path(F.col("url"))
    folder = F.concat(site, F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", "")))
    full = (F.when(target.rlike("^[^:/?#]+://"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract("url", "^([^:/?#]*:)//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path, target))
            .when(~target.rlike("^(#|$|[A-Za-z][A-Za-z0-9+.-]*:)"), F.concat(folder, F.regexp_replace(target, r"^(\./)+", ""))))
    return tags.select(F.col("url").alias("source_url"), full.alias("target_url")).dropna()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``url``: ``url, rule, action``; urls without one are left out.

    A rule (``rule``, such as ``example.com/de/``, and ``action``) fits its host
    and all subdomains if the path starts with the rule's.  Rules are found by
    the host's suffixes, an equality join however many rules there are.
    """
    slash = F.instr("rule", "/")
    parts = rules.select("rule", "action", F.expr("substring_index(rule, '/', 1)").alias("suffix"),
                         F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("prefix"))
    labels = F.split(url_host(F.col("url")), r"\.")
    suffixes = urls.select("url", F.posexplode(labels).alias("place", "label"), labels.alias("labels")).select(
        "url", F.array_join(F.slice("labels", F.col("place") + 1, F.size("labels")), ".").alias("suffix"))
    fitting = suffixes.join(parts, "suffix").where(url_path(F.col("url")).startswith(F.col("prefix")))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "action")).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
               default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages`` (with ``url`` and ``html``); all rows stay.

    The verdict is that of the url's own rule.  Else it comes from the urls
    connected to it by url variants, ``redirects`` (``source_url,
    target_url``), canonical links and page redirects: ``allow`` if a rule
    allows one of them, otherwise ``block`` if a rule blocks one, otherwise
    ``default``.  Null urls have no rule and no connections.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source_url", "target_url").dropna())
    links = stored(links, "links")
    component = stored(connected_components(links.select(address(F.col("source_url")).alias("a"),
                                                         address(F.col("target_url")).alias("b"))), "aliases")
    known = (pages.select("url").union(links.select("source_url")).union(links.select("target_url"))
             .where(F.col("url").isNotNull()).distinct())
    ruled = stored(match_rules(known, rules), "ruled")
    decisions = (ruled.withColumn("node", address(F.col("url"))).join(component, "node", "left")
                 .groupBy(F.coalesce("component", "node").alias("group"))
                 .agg(F.min("action").alias("inherited")))  # "allow" sorts before "block"
    judged = (known.withColumn("node", address(F.col("url"))).join(component, "node", "left")
              .select("url", F.coalesce("component", "node").alias("group"))
              .join(decisions, "group", "left").join(ruled, "url", "left")
              .select(F.col("url").alias("_url"), F.col("rule").alias("_rule"),
                      F.coalesce("action", "inherited").alias("_verdict")))
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.join(judged, F.col("url") == F.col("_url"), "left")
            .select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("_rule").alias("rule"), F.coalesce("_verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the default rules and its links."""
    rules = spark.createDataFrame(list(DEFAULT_RULES.items()), "rule string, action string")
    return judge_urls(table(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
