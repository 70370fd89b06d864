"""URL filtering by rules and by path templates learnt from labelled URLs.

For each host the paths form a tree of segments. Level by level, a segment that hardly any URL has is variable
and becomes the wildcard ``*``; sibling branches whose labels differ no more than chance
allows become one. A template whose labelled URLs are mostly bad, after smoothing towards the rate of all
labels, rejects every URL that it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import drop_clashing
from affinity.session import written

#: Wildcards that end a template are left out after so many segments, so that deep paths of all lengths share one.
WILDCARD_DEPTH = 4
MIN_URLS = 5
SAME_BRANCH_Z = 2.0
PRIOR_WEIGHT = 10.0
MIN_PURITY = 0.5
WILDCARD = "*"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``domain/path prefix``) that covers the URL: its domain, or a subdomain of it; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """All segments of a path; numbers in them become ``0``.

    Segments that differ only in a number are the same kind of segment, whatever the host.
    """
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "0"), "/")


def _spread(good: Column, labelled: Column) -> Column:
    share = (good + 1) / (labelled + 2)
    return share * (1 - share) / (labelled + 2)


def learn_templates(urls: DataFrame, min_urls: int = MIN_URLS) -> DataFrame:
    """The template of every distinct path shape: ``host``, ``segments``, ``template``, and its ``good`` and ``labelled`` URLs.

    ``urls`` has ``host``, ``segments`` (from :func:`path_segments`) and ``good`` (true, false or null without a
    label). A segment stays in its template if at least ``min_urls`` URLs have it and their labels differ from
    its siblings' beyond chance, however small a part of the host they are.
    """
    shapes = written(urls.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("urls"), F.count("good").alias("labelled"),
        F.count_if(F.col("good")).alias("good")).withColumn("template", F.array().cast("array<string>"))
        .withColumn("last_literal", F.lit(0)), "shapes")
    totals = ("urls", "labelled", "good")
    of_parent = (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template"))
    settled: list[DataFrame] = []
    level = 0
    while True:
        # Only where a template still has both good and bad URLs that go on can the next segment tell them apart.
        parents = written(shapes.filter(F.size("segments") > level).groupBy(F.col("host").alias("_host"), F.col("template").alias("_template")).agg(
            *(F.sum(c).alias(f"all_{c}") for c in totals)).filter(
                (F.col("all_good") > 0) & (F.col("all_good") < F.col("all_labelled")) & (F.col("all_urls") >= min_urls)), "parents")
        if parents.isEmpty():
            break
        settled.append(shapes.join(parents, of_parent, "left_anti"))
        shapes = shapes.join(parents, of_parent, "left_semi")
        segment = F.get("segments", F.lit(level))
        branches = shapes.filter(F.size("segments") > level).groupBy("host", "template", segment.alias("segment")).agg(
            *(F.sum(c).alias(c) for c in totals))
        # A branch is merged with its siblings unless its share of good labels is clearly another one.
        rest_labelled, rest_good = F.col("all_labelled") - F.col("labelled"), F.col("all_good") - F.col("good")
        gap = F.abs((F.col("good") + 1) / (F.col("labelled") + 2) - (rest_good + 1) / (rest_labelled + 2))
        alike = gap <= SAME_BRANCH_Z * F.sqrt(_spread(F.col("good"), F.col("labelled")) + _spread(rest_good, rest_labelled))
        literal = branches.join(parents, of_parent).filter((F.col("urls") >= min_urls) & ~alike).select(
            "_host", "_template", F.col("segment").alias("_segment"))
        found = shapes.join(literal, of_parent & (segment == F.col("_segment")), "left")
        longer = F.concat("template", F.array(F.coalesce("_segment", F.lit(WILDCARD))))
        shapes = written(found.withColumn("template", F.when(F.size("segments") > level, longer).otherwise(F.col("template")))
                         .withColumn("last_literal", F.when(F.col("_segment").isNotNull(), level + 1).otherwise(F.col("last_literal")))
                         .drop("_host", "_template", "_segment"), "shapes")
        level += 1
    for part in settled:
        shapes = shapes.unionByName(part)
    whole = F.concat("template", F.array_repeat(F.lit(WILDCARD), F.size("segments") - F.size("template")))
    shapes = shapes.withColumn("template", F.slice(whole, F.lit(1), F.greatest("last_literal", F.lit(WILDCARD_DEPTH))))
    per_template = shapes.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    return shapes.select("host", "segments", "template").join(per_template, ["host", "template"])


def judge_urls(df: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url", good: str | None = None,
               prior_weight: float = PRIOR_WEIGHT, min_purity: float = MIN_PURITY) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest rule that covers a URL decides; without one its template does. A template is blocked if its
    share of good labels, with ``prior_weight`` labels at the average rate added, is below ``min_purity``; without
    any label at all everything is allowed. ``good`` names a boolean column of labels (null: none). A null URL, or
    one without ``://``, has an empty host and path and is judged like the others of that host. Columns named like
    an output are replaced; repeated rows count one by one; an empty table gives an empty table.
    """
    label = F.col(good) if good else F.lit(None).cast("boolean")
    rows = drop_clashing(df.withColumn("_good", label), ["host", "path", "rule", "verdict"])
    rows = rows.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    rows = rows.withColumn("_segments", path_segments(F.col("path")))
    templates = learn_templates(rows.select("host", F.col("_segments").alias("segments"), F.col("_good").alias("good")))
    every = rows.agg(F.count_if("_good").alias("good"), F.count("_good").alias("labelled")).first()
    average = (every["good"] + 1) / (every["labelled"] + 1)
    purity = (F.col("good") + prior_weight * average) / (F.col("labelled") + prior_weight)
    rejected = templates.filter(purity < min_purity).select(
        F.col("host").alias("_host"), F.col("segments").alias("_shape"), F.lit(True).alias("_rejected"))
    judged = rows.join(rejected, (F.col("host") == F.col("_host")) & (F.col("_segments") == F.col("_shape")), "left")
    by_template = F.when(F.col("_rejected"), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isin(list(block)), "block").otherwise(by_template)
    return judged.withColumn("verdict", verdict).drop("_good", "_segments", "_host", "_shape", "_rejected")
