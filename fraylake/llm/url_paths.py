"""URL filter: domain rules first, then a tree of path templates per host.

Each path is a way down its host's tree, one segment per level. A segment with
digits is a variable part and becomes a wildcard at once. Going down level by
level, a branch becomes a wildcard too if its node has so many different
children that they name single pages, or if its labels do not differ
significantly from those of its siblings together. What remains are templates
like ``/de/*``. The pages that a rule decides are the labels: a template is
rejected when its smoothed share of blocked labels is high. Little-known
templates lean on the same template of other hosts, and that on all pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.llm.text import lower_ascii
from fraylake.session import Intermediates

#: Domain and path prefix with its verdict; the longest rule that fits wins.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: A node with more children than this, most of them for single pages, lists pages.
MANY = 20
#: Standard errors by which a branch must differ from its siblings to stay apart.
DIFFERENT = 3.0
#: Labels that a template's prior counts as, and the blocked share that rejects.
PRIOR_LABELS, REJECT = 5.0, 0.5


def host(url: Column) -> Column:
    """After the first ``://``, lower-case A to Z; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1)
    return lower_ascii(found)


def path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)


def _rule(rules: Sequence[tuple[str, str]], value) -> Column:
    """``value(verdict, rule)`` of the longest rule that fits ``host`` and ``path``."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit(slash + prefix))
        found.append(F.when(fits, F.lit(value(verdict, rule))))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _merge_level(shapes: DataFrame, level: int) -> DataFrame:
    """Turn the branches of one level into wildcards where they do not matter."""
    above, here = F.slice("names", 1, level).alias("above"), F.coalesce(F.get("names", F.lit(level)), F.lit("")).alias("here")
    placed = shapes.select("*", above, here)  # the end of a path is a branch without a name
    branches = placed.groupBy("host", "above", "here").agg(*[F.sum(c).alias(c) for c in ("pages", "labels", "blocked")])
    nodes = branches.groupBy("host", "above").agg(F.count("*").alias("children"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "labels", "blocked")])
    others = F.col("all_labels") - F.col("labels")
    share = (F.col("all_blocked") + 1) / (F.col("all_labels") + 2)
    error = F.sqrt(share * (1 - share) * (1 / F.greatest("labels", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    gap = F.abs(F.col("blocked") / F.greatest("labels", F.lit(1)) - (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1)))
    apart = (F.col("labels") > 0) & (others > 0) & (gap > DIFFERENT * error)
    lists_pages = (F.col("children") > MANY) & (F.col("all_pages") < 2 * F.col("children"))
    # Without any labels to compare, a branch keeps its name and can lean on other hosts.
    merged = (F.col("here") != "") & (lists_pages | ((F.col("all_labels") > 0) & (others > 0) & (F.col("labels") > 0) & ~apart))
    wild = branches.join(nodes, ["host", "above"]).where(merged).select("host", "above", "here", F.lit(True).alias("wild"))
    renamed = F.transform("names", lambda name, i: F.when((i == level) & F.col("wild"), "*").otherwise(name))
    return placed.join(wild, ["host", "above", "here"], "left").withColumn("names", renamed).select(shapes.columns)


def _branching_levels(shapes: DataFrame) -> int:
    """Levels down to the last one where a path parts from another; below it nothing can merge."""
    above = F.transform("names", lambda _, i: F.xxhash64(F.slice("names", F.lit(1), i)))
    ways = shapes.select("host", "names", F.posexplode(above).alias("level", "above"))
    here = F.get("names", F.col("level"))
    nodes = ways.groupBy("host", "level", "above").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    deepest = nodes.where("first != last").agg(F.max("level")).first()[0]
    return 0 if deepest is None else deepest + 1


def judge(pages: DataFrame, tmp: Intermediates, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every page by its url.

    Returns one row per input row: page_id, host, path, rule (the one that decided,
    else null), verdict, template and blocked_share (of the template). Urls that
    are null or have no ``://`` have an empty host and path and share a template.
    Repeated rows get equal results. ``tmp`` holds tables that the result reads.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = parts.withColumns({"rule": _rule(rules, lambda v, r: r), "ruling": _rule(rules, lambda v, r: v)})
    general = lambda s: F.when(F.regexp_like(s, F.lit("[0-9]")), "*").otherwise(s)
    ruled = ruled.withColumn("names", F.transform(F.split(F.regexp_replace("path", "^/", ""), "/"), general))
    original = ["host", "names"]

    shapes = ruled.groupBy(*original).agg(
        F.count("*").alias("pages"), F.count("ruling").alias("labels"), F.count_if(F.col("ruling") == "block").alias("blocked")
    )
    tree = tmp.store(shapes.withColumn("shape", F.struct(*original)), "path-shapes")
    for level in range(_branching_levels(tree)):
        tree = tmp.store(_merge_level(tree, level), "path-templates")
    tree = tree.withColumn("template", F.concat(F.lit("/"), F.array_join(F.array_remove("names", ""), "/")))

    counts = [F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked")]
    per_host = tree.groupBy("host", "template").agg(*counts)
    anywhere = per_host.groupBy("template").agg(*counts)
    overall = per_host.agg(*counts).select(((F.coalesce("blocked", F.lit(0)) + 1) / (F.coalesce("labels", F.lit(0)) + 2)).alias("prior"))
    smooth = lambda prior: (F.col("blocked") + PRIOR_LABELS * prior) / (F.col("labels") + PRIOR_LABELS)
    anywhere = anywhere.join(F.broadcast(overall)).select("template", smooth(F.col("prior")).alias("prior"))
    judged = per_host.join(anywhere, "template").select("host", "template", smooth(F.col("prior")).alias("blocked_share"))
    by_shape = tree.select("shape", "host", "template").join(judged, ["host", "template"]).select("shape.*", "template", "blocked_share")
    return ruled.join(by_shape, original).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruling", F.when(F.col("blocked_share") > REJECT, "block").otherwise("allow")).alias("verdict"),
        "template",
        "blocked_share",
    )
