"""Judge URLs by rules, and the rest by what the rules say of pages like them.

The paths of each host form a tree of templates. Where a branch has many
different names for few pages each (numbers, ids, slugs), the names are
generalised to a wildcard. At every depth, branches whose share of blocked pages
doesn't differ more than chance allows from that of their siblings are merged; a
branch without judged pages differs from none. A URL without a rule is blocked
when most of the judged pages of its merged branch are, smoothed so that a few pages
prove little; where neither a branch nor its siblings have any, the branch above
decides. Only DataFrame operations are used. One
host may hold much of a crawl: its pages are dealt to several tasks wherever they are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import join_spread, lower_ascii
from ledgerspark.session import materialize

#: A branch is generalised when it has over this many names, with fewer than this many pages each.
MANY_NAMES, FEW_PAGES = 20, 5
#: Levels of the tree. What follows in a longer path is one name, slashes included.
DEPTH = 16
#: Standard errors by which a branch must differ from its siblings to stay apart.
DIFFERENT = 2.0
#: Share of blocked pages assumed before any is seen, the pages that this counts for, and the share from which a template is rejected.
PRIOR, PRIOR_PAGES, REJECT = 0.2, 2.0, 0.8


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def apply_rules(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does.

    Of rules equally long the greatest by text wins, and of equal ones the last."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def find_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (distinct ``host, path``, with ``pages``, their number) with ``template``: the
    names of the path, each after a slash, and ``*`` for names that are generalised.

    Goes down the tree level by level, so names are compared under one template.
    """
    names = F.filter(F.split("path", "/"), lambda s: s != "")
    rest = F.array_join(F.slice(names, DEPTH, F.greatest(F.size(names), F.lit(1))), "/")
    names = F.when(F.size(names) <= DEPTH, names).otherwise(F.concat(F.slice(names, 1, DEPTH - 1), F.array(rest)))
    rows = materialize(paths.select("*", names.alias("names"), F.lit("").alias("template")), "paths")
    for level in range(rows.agg(F.max(F.size("names"))).first()[0] or 0):
        name = F.get("names", F.lit(level))
        children = rows.where(name.isNotNull()).groupBy("host", "template", name.alias("name")).agg(F.sum("pages").alias("pages"))
        wide = (
            children.groupBy("host", "template")
            .agg(F.count("*").alias("n"), F.sum("pages").alias("pages"))
            .where((F.col("n") > MANY_NAMES) & (F.col("pages") < FEW_PAGES * F.col("n")))
            .select("host", "template", F.lit("*").alias("any_name"))
        )
        longer = F.concat("template", F.lit("/"), F.coalesce("any_name", name))
        rows = join_spread(rows, wide, ["host", "template"], "left").withColumn("template", F.when(name.isNull(), F.col("template")).otherwise(longer))
        rows = materialize(rows.drop("any_name"), "templates")
    return rows.drop("names")


def template_purity(templates: DataFrame) -> DataFrame:
    """``host, template, purity`` for each row of ``templates`` (distinct ``host, template``, with
    the numbers of ``judged`` and ``blocked`` pages).

    ``purity`` is the smoothed share of blocked pages in the template's branch, once similar
    siblings are merged, taken at the deepest level where the branch or a sibling has judged
    pages. It is ``PRIOR`` where the host has none, or where the siblings that have some all
    differ from each other.
    """
    names = F.split("template", "/")  # the first is empty and stands for the host itself
    branch = lambda size: F.array_join(F.slice(names, 1, size), "/")
    nodes = F.transform(F.sequence(F.lit(1), F.size(names)), lambda d: F.struct(d.alias("depth"), branch(d).alias("node"), F.when(d > 1, branch(d - 1)).otherwise("-").alias("parent")))
    placed = templates.select("*", F.inline(nodes))
    sums = lambda rows, *keys: rows.groupBy("host", *keys).agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
    own = sums(placed, "parent", "node")
    family = sums(own, "parent").withColumnsRenamed({"judged": "all_judged", "blocked": "all_blocked"})
    others, share = F.col("all_judged") - F.col("judged"), F.col("all_blocked") / F.col("all_judged")
    gap = F.abs(F.col("blocked") / F.col("judged") - (F.col("all_blocked") - F.col("blocked")) / others)
    apart = F.when((F.col("judged") > 0) & (others > 0), gap > DIFFERENT * F.sqrt(share * (1 - share) * (1 / F.col("judged") + 1 / others))).otherwise(False)
    own = join_spread(own, family, ["host", "parent"]).withColumn("group", F.when(apart, F.col("node")))
    merged = sums(own.where("all_judged > 0"), "parent", "group")
    smooth = (F.col("blocked") + PRIOR * PRIOR_PAGES) / (F.col("judged") + PRIOR_PAGES)
    # Branches that stay apart are groups of their own; a missing name is the group of all others.
    merged = merged.select("host", "parent", F.coalesce("group", F.lit("-")).alias("group"), smooth.alias("purity"))
    of_node = join_spread(own.select("host", "parent", "node", F.coalesce("group", F.lit("-")).alias("group")), merged, ["host", "parent", "group"])
    found = join_spread(placed.select("host", "template", "depth", "node"), of_node.select("host", "node", "purity"), ["host", "node"], "left")
    deepest = F.max_by("purity", F.when(F.col("purity").isNotNull(), F.col("depth")))
    return found.groupBy("host", "template").agg(F.coalesce(deepest, F.lit(PRIOR)).alias("purity"))


def judge_templates(urls: DataFrame) -> DataFrame:
    """``host, path, template, purity`` for the distinct pairs of ``urls``
    (columns ``host, path, verdict``; the verdict is null where nothing is known)."""
    known = urls.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    placed = find_templates(known)
    purity = template_purity(placed.groupBy("host", "template").agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")))
    return join_spread(placed, purity, ["host", "template"]).select("host", "path", "template", "purity")


def judge(pages: DataFrame, rules: tuple[UrlRule, ...], id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict,
    template, purity``.

    Null URLs and URLs without ``://`` have an empty host and path and are judged
    as one template. Repeated rows get equal results. Other columns are not
    kept.
    """
    host, path = split_url(F.col(url))
    split = pages.select(F.col(id).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    ruled = split.select("*", rule.alias("rule"), verdict.alias("verdict"))
    judged = join_spread(ruled, judge_templates(ruled), ["host", "path"], "left")
    own = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "template", "purity")
