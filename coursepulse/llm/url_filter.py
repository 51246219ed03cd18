"""Allow and block rules for URLs, carried over to their aliases.

A page's canonical link, its refresh target and the plain form most sites redirect
to are links between URLs.  All URLs joined by links are one page under several
names: a block on one name blocks the others, unless one of them is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TAG = r"(?i)<(?:link|meta)\b[^>]*>"
CANONICAL = r"""(?i)\brel\s*=\s*["']?\s*canonical\b"""
REFRESH = r"""(?i)\bhttp-equiv\s*=\s*["']?\s*refresh\b"""
HREF = r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)"""
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&#]*&?"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and all its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty for NULL and for URLs without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(name, verdict) of the longest rule that fits, or NULL; of equally long ones, an allowing one."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found.cast("struct<name:string,verdict:string>")


def redirect_form(url: Column) -> Column:
    """The form that sites usually redirect a URL to: https, no www or mobile host, no tracking, no fragment.

    A host such as ``m.com`` keeps its first label, which is its name.

    NULL where a URL has no host.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?(?:\.html?)?/*$", "")
    query = F.regexp_extract(url, r"(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path, query))


def _resolved(url: Column, target: Column) -> Column:
    """A link's absolute form on the page at ``url``; NULL if empty."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    return (
        F.when(target == "", None)
        .when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1), target))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` between URLs, from ``url, html`` rows; rows without url have none."""
    tags = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(TAG), F.lit(0))
    wanted = F.filter(tags, lambda t: t.rlike(CANONICAL) | t.rlike(REFRESH))
    targets = F.transform(wanted, lambda t: F.when(t.rlike(CANONICAL), F.regexp_extract(t, HREF, 1)).otherwise(F.regexp_extract(t, REFRESH_URL, 1)))
    linked = F.transform(targets, lambda t: _resolved(F.col("url"), t))
    to_targets = F.transform(linked, lambda t: F.struct(F.col("url").alias("a"), t.alias("b")))
    to_redirects = F.transform(F.concat(F.array("url"), linked), lambda u: F.struct(u.alias("a"), redirect_form(u).alias("b")))
    return pages.where("url IS NOT NULL").select(F.inline(F.concat(to_targets, to_redirects))).where("a IS NOT NULL AND b IS NOT NULL")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages`` (``page_id, url, html``).

    A URL's own rule decides.  Without one, an allowed alias allows it, else a blocked
    alias blocks it, else ``default`` holds.  NULL URLs have no aliases.
    """
    aliases = connected_components(alias_links(pages))
    own = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    shared = stored(aliases.withColumn("own", own), "url-aliases")
    decided = shared.where("own IS NOT NULL").groupBy("component").agg(F.min("own").alias("shared"))  # "allow" sorts before "block"
    carried = shared.where("own IS NULL").join(decided, "component").select(F.col("node").alias("url"), "shared")
    judged = pages.select("page_id", "url").join(carried, "url", "left")
    parts = judged.select("page_id", "shared", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_rule.verdict", "shared", F.lit(default))
    return ruled.select("page_id", "host", "path", F.col("_rule.name").alias("rule"), verdict.alias("verdict"))
