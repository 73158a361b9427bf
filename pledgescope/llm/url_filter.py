"""URL filter whose block decisions follow redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.components import connected_components
from pledgescope.llm.words import lower_ascii
from pledgescope.plans.common import publish


class Rule(NamedTuple):
    """A decision for ``host`` and its subdomains, below ``path``."""

    action: str  # "block" or "allow"
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``(text, action)``, or NULL; allow wins between equally long ones.

    Rules are a hand-kept list, checked in order of length inside the scan.
    """
    found = F.lit(None).cast("struct<text:string,action:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.action == "allow", r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("text"),
                                      F.lit(rule.action).alias("action"))).otherwise(found)
    return found


def page_identity(url: Column) -> Column:
    """One number per page address: host, path (``/`` if empty) and query, without scheme and fragment."""
    path = path_of(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.xxhash64(host_of(url), F.when(path == "", F.lit("/")).otherwise(path), query)


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``from_url`` and ``to_url`` of canonical links and refresh redirects that pages declare.

    Targets may be absolute or start with ``//`` or ``/``; others stand beside the page.
    """
    page, text = F.col(url), F.col(html)

    def attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(tag, rf"""(?is)\b{name}\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", 0)
        bare = F.regexp_replace(F.regexp_replace(value, r"(?s)^[^=]*=\s*", ""), "^[\"']|[\"']$", "")
        return F.replace(bare, F.lit("&amp;"), F.lit("&"))

    canonical = attribute(F.regexp_extract(
        text, r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*>", 0), "href")
    refresh = F.regexp_extract(attribute(F.regexp_extract(
        text, r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*>", 0), "content"),
        r"(?is)url\s*=\s*[\"']?([^\"'\s]+)", 1)
    target = F.explode(F.array_distinct(F.array(F.trim(canonical), F.trim(refresh))))
    scheme = F.regexp_extract(page, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    site = F.concat(scheme, F.lit("://"), host_of(page))
    folder = F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1)
    to = F.col("target")
    return (pages.select(page.alias("page_url"), target.alias("target"), scheme.alias("scheme"),
                         site.alias("site"), F.when(folder == "", "/").otherwise(folder).alias("folder"))
            .where("target != '' AND page_url IS NOT NULL")
            .select(F.col("page_url").alias("from_url"),
                    F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
                    .when(to.startswith("//"), F.concat("scheme", F.lit(":"), to))
                    .when(to.startswith("/"), F.concat("site", to))
                    .otherwise(F.concat("site", "folder", to)).alias("to_url")))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None,
                key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Allow or block every page, with decisions that follow the page's aliases.

    The longest rule that fits a page decides. A page without a rule shares the fate
    of its aliases, the pages that redirects and canonical links connect with it in
    any number of steps: it is blocked if one of them is blocked by a rule and none is
    allowed by one; an explicit allow takes precedence. All others are allowed.
    ``redirects`` adds links seen by the crawler (``from_url``, ``to_url``) to those
    that the pages declare.

    Returns one row per input row: ``key``, ``host``, ``path``, ``rule`` (or NULL) and
    ``verdict``. A NULL URL or one without ``://`` has an empty host and path, no
    aliases and is allowed.
    """
    links = declared_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))

    def end(column: str) -> Column:
        fits = matching_rule(host_of(F.col(column)), path_of(F.col(column)), rules)
        return F.struct(page_identity(F.col(column)).alias("id"), fits["action"].alias("action"))

    ends = publish(links.sparkSession, links.where("from_url LIKE '%://%' AND to_url LIKE '%://%'")
                   .select(end("from_url").alias("a"), end("to_url").alias("b")), "aliases", None)
    components = connected_components(ends.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    ruled = ends.select(F.explode(F.array("a", "b")).alias("end")).select("end.*").where("action IS NOT NULL").distinct()
    blocked = (ruled.join(components, ruled.id == components.node).groupBy("component")
               .agg(F.max(F.col("action") == "allow").alias("any_allowed")).where("NOT any_allowed"))
    inherited = components.join(blocked, "component", "left_semi").select("node", F.lit("block").alias("inherited"))
    judged = (pages.select(F.col(key), F.col(url).alias("url"))
              .select(F.col(key), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                      F.when(F.col("url").contains("://"), page_identity(F.col("url"))).alias("node"))
              .withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules)))
    return (judged.join(inherited, "node", "left")
            .select(key, "host", "path", F.col("fits.text").alias("rule"),
                    F.coalesce("fits.action", "inherited", F.lit("allow")).alias("verdict")))
