"""URL filters: given rules first, learned path templates for the rest.

Path-template tree: each host's paths form a tree of segments.  Level by level,
segments that are too rare to be sections of the site (page numbers, titles)
become the wildcard ``*``.  Sections whose labelled shares of bad pages do not
differ significantly from that of all their labelled siblings are merged into the
wildcard branch as well.  A template is blocked when its smoothed share of bad
labels is high.

Labels come from two places: a rule labels the urls that it covers, and a caller may
label other pages by their content, as ``mostly_symbols`` does.  A rule says nothing about
the sections beside its own: rare sections that rules cover share a wildcard ``#`` of
their own, and partly covered ones stay literal.  Only single pages inherit the labels of
the pages beside them.  Hosts and sections without labels get no learned verdict.

Defined cases: a NULL url or one without ``://`` has an empty host and path; a
template without labels is allowed; repeated rows count as often as they occur.
Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import stored
from stacksmith.operators.link import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.lit(2**31 - 1))).otherwise("")


def url_host(url: Column) -> Column:
    rest = F.coalesce(_after_scheme(url), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    rest = F.coalesce(_after_scheme(url), F.lit(""))
    return F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def mostly_symbols(html: Column, min_share: float = 0.1) -> Column:
    """Whether a page's visible text has a symbol for every ``1 / min_share`` words; NULL without words."""
    hidden = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>|&#?[a-z0-9]+;"
    text = F.regexp_replace(html, hidden, " ")
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return F.try_divide(symbols, F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))) >= min_share


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or NULL."""

    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    def chosen(rule: Rule) -> Column:
        return F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))

    ordered = sorted(rules, key=lambda r: len(r.host + r.path))  # the longest ends up outermost
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda rest, rule: F.when(fits(rule), chosen(rule)).otherwise(rest), ordered, none)


def _sections(pages: DataFrame, min_pages: int, min_share: float, z: float) -> DataFrame:
    """What stands for the (node, segment) pairs that the wildcard ``*`` does not.

    Segments stay literal if they are frequent, and unlike their siblings or unlabelled.
    Where rules cover only some pages of a node, its other sections with such pages are kept
    apart: as ``#``, which no path holds, if wholly covered, else literally.  The latter are those that a rule's
    path leads through, so at most one per rule.
    """
    branches = stored(pages.filter("segment IS NOT NULL").groupBy("node", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count("bad").alias("labelled"), F.sum(F.col("bad").cast("int")).alias("n_bad"),
        F.count_if("by_rule").alias("ruled"), F.max("inner").alias("is_section"),
    ), "url-branches")
    # Stored and broadcast, so that the many segments of one host stay spread over tasks.
    nodes = stored(branches.groupBy("node").agg(
        F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("n_bad").alias("all_bad"),
        F.sum("ruled").alias("all_ruled"),
    ), "url-nodes")
    rate = F.try_divide("n_bad", "labelled")
    pooled = F.try_divide("all_bad", "all_labelled")
    margin = z * F.sqrt(F.try_divide(pooled * (1 - pooled), F.col("labelled")))
    similar = F.coalesce(F.abs(rate - pooled) < margin, F.lit(False))
    frequent = (F.col("n") >= min_pages) & (F.col("n") >= min_share * F.col("all_n"))
    apart = F.col("is_section") & (F.col("ruled") > 0) & (F.col("all_ruled") < F.col("all_n"))
    section = F.when(frequent & ~similar, F.col("segment")).when(
        apart, F.when(F.col("ruled") == F.col("n"), F.lit("#")).otherwise(F.col("segment"))
    )
    return branches.join(bounded_broadcast(nodes), "node").select("node", "segment", section.alias("section")).filter("section IS NOT NULL")


def page_templates(
    pages: DataFrame,
    depth: int = 3,
    min_pages: int = 5,
    min_share: float = 0.02,
    z: float = 1.96,
) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path``, ``bad`` (true, false, or NULL if unlabelled) and ``by_rule``.

    Segments below ``depth`` share one wildcard, so templates stay few however
    deep the paths are.
    """
    segments = F.array_remove(F.split(F.col("path"), "/"), "")
    tree = pages.withColumn("segments", segments).withColumn("node", F.col("host"))
    for level in range(depth):
        inner = (F.size("segments") > level + 1) | F.endswith("path", F.lit("/"))
        tree = tree.withColumn("segment", F.get("segments", F.lit(level))).withColumn("inner", inner)
        kept = stored(_sections(tree, min_pages, min_share, z), "url-sections")
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("section", F.lit("*"))))
        tree = (
            tree.join(bounded_broadcast(kept), ["node", "segment"], "left")
            .withColumn("node", F.concat("node", step))
            .drop("segment", "section", "inner")
        )
    deeper = F.when(F.size("segments") > depth, "/**").otherwise("")
    return tree.withColumn("template", F.concat("node", deeper)).drop("node", "segments")


def blocked_templates(templated: DataFrame, min_purity: float = 0.8, smoothing: float = 1.0) -> DataFrame:
    """Templates whose share of bad labels, smoothed towards one half, reaches ``min_purity``."""
    counts = templated.filter("bad IS NOT NULL").groupBy("template").agg(
        F.count(F.lit(1)).alias("labelled"), F.sum(F.col("bad").cast("int")).alias("n_bad")
    )
    purity = (F.col("n_bad") + smoothing) / (F.col("labelled") + 2 * smoothing)
    return counts.withColumn("purity", purity).filter(F.col("purity") >= min_purity)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], page: str = "page_id", url: str = "url", bad: Column | None = None
) -> DataFrame:
    """Verdict for every url: its longest rule's, else its template's.

    Templates learn from the urls that a rule covers and, where ``bad`` is given, from what
    it says of the other pages; a page for which it is NULL has no label.
    """
    parsed = pages.select(
        F.col(page).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
        (F.lit(None).cast("boolean") if bad is None else bad).alias("content"),
    )
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("given"), "content"
    )
    # Every level of the tree reads these rows; stored, they are parsed once.
    labelled = stored(ruled, "url-labels").withColumn("by_rule", F.col("given").isNotNull()).withColumn(
        "bad", F.coalesce(F.col("given") == "block", "content")
    )
    templated = page_templates(labelled)
    blocked = stored(blocked_templates(templated).select("template", F.lit("block").alias("learned")), "url-blocked")
    return templated.join(bounded_broadcast(blocked), "template", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "learned", F.lit("allow")).alias("verdict"), "template"
    )
