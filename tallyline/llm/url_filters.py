"""URL filtering that sees through redirects and canonical links.

Rules decide on the addresses that they fit. All addresses that redirects and
canonical links connect stand for one page, so a page that no rule fits is
blocked if a rule blocks any of its aliases. A rule that allows a page keeps it,
whatever its aliases.

Everything here is DataFrame functions, without Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.sinks.workdir import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*\bhref\s*=\s*["']?([^"'<>\s]+)"""
REFRESH = r"""(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*\burl\s*=\s*["']?([^"'<>\s]+)"""


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``; ``verdict`` is block or allow."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null. Of equally long ones, one that allows wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow", r.host)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _resolved(target: Column, base: Column) -> Column:
    """``target`` as a whole address, if it's given relative to the address ``base``."""
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    site, folder = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(path_of(base), r"(?s)^.*/", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, target))
        .when(F.startswith(target, F.lit("?")), F.concat(site, path_of(base), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def _address(url: Column) -> Column:
    """128 bits that identify an address: its scheme, host, path and query, but not its fragment."""
    start = F.translate(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), UPPER, LOWER)
    whole = F.concat(start, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))
    return F.when(start != "", F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b")))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The addresses (source, target) that a page's canonical link and its refresh tag connect."""
    targets = F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))).alias("target")
    named = pages.where(F.col(html).isNotNull() & F.contains(F.col(url), F.lit("://"))).select(F.col(url).alias("source"), targets)
    return named.where("target != ''").select("source", _resolved(F.col("target"), F.col("source")).alias("target"))


def connected(links: DataFrame) -> DataFrame:
    """The component (node, component) of every node that ``links`` (left, right) connect.

    In each turn every node is merged into one of its neighbours or itself,
    whichever a hash puts first, and links within a merged node go. What is left
    shrinks by a fixed share a turn, however long the chains. Then the merges
    are followed back.
    """
    merges = []
    links = stored(links.where("left != right").distinct(), "alias-links")
    while not links.isEmpty():
        drawn = lambda node: F.struct(F.xxhash64(F.lit(len(merges)), node).alias("draw"), F.col(node).alias("node"))
        both = links.union(links.select("right", "left"))
        least = both.groupBy("left").agg(F.least(F.min(drawn("right")), F.min(drawn("left"))).alias("least"))
        # Written first, so that the joins can split a node that a large part of all links share.
        merges.append(stored(least.select(F.col("left").alias("node"), F.col("least.node").alias("into")), "merged-nodes"))
        end = lambda side: merges[-1].select(F.col("node").alias(side), F.col("into").alias(f"new_{side}"))
        moved = links.join(end("left"), "left").join(end("right"), "right").where("new_left != new_right")
        links = stored(moved.select(F.col("new_left").alias("left"), F.col("new_right").alias("right")).distinct(), "alias-links")
    if not merges:
        return links.select(F.col("left").alias("node"), F.col("right").alias("component"))
    found = merges.pop().withColumnRenamed("into", "component")
    while merges:
        later = found.withColumnRenamed("node", "into")
        found = stored(merges.pop().join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component")), "components")
    return found


def _blocked_addresses(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """The addresses among ``links`` (source, target) of which an alias is blocked by a rule."""
    end = lambda side: F.struct(
        _address(F.col(side)).alias("node"),
        F.coalesce(fitting_rule(host_of(F.col(side)), path_of(F.col(side)), rules)["verdict"] == "block", F.lit(False)).alias("blocked"),
    )
    ends = stored(links.select(end("source").alias("left"), end("target").alias("right")).where("left.node IS NOT NULL AND right.node IS NOT NULL"), "alias-ends")
    found = stored(connected(ends.select(F.col("left.node").alias("left"), F.col("right.node").alias("right"))), "aliases")
    blocked = ends.select(F.explode(F.array("left", "right")).alias("end")).where("end.blocked").select("end.node").distinct()
    components = stored(found.join(blocked, "node").select("component").distinct(), "blocked-aliases")
    return stored(found.join(components, "component").select(F.col("node").alias("address")), "blocked-addresses")


def judge_urls(
    pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """The page id, host, path, rule and verdict (block or allow) of every page.

    The longest fitting rule decides. Where none fits, ``rule`` is null, and a
    page is blocked if a rule blocks one of its aliases, crawled or not, and
    allowed otherwise. ``redirects`` may add links (source, target) to those in
    the pages. An address that is null or has no ``://`` has neither host nor
    path nor aliases. Repeated rows give repeated results.
    """
    links = alias_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    blocked = _blocked_addresses(links, rules).withColumn("alias_blocked", F.lit(True))
    address = F.col(url)
    parts = pages.select(F.col(page_id), host_of(address).alias("host"), path_of(address).alias("path"), _address(address).alias("address"))
    judged = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).join(blocked, "address", "left")
    by_alias = F.when(F.col("alias_blocked"), "block").otherwise("allow")
    return judged.select(page_id, "host", "path", "found.rule", F.coalesce("found.verdict", by_alias).alias("verdict"))
