"""Web addresses allowed or blocked by rules, and otherwise by how good labelled pages of the same kind are."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import saved

LEVELS = 3            # path segments that templates tell apart; the last takes the rest of the path
SMALLEST_BRANCH = 10  # pages that a segment needs to be kept as it is
SMALLEST_SHARE = 0.05  # and their share of the pages that reach it
PRIOR_PAGES = 10      # labelled pages that the branch above counts as
APART = 2.0           # standard errors between branches that are not merged
LEAST_PURITY = 0.5


class Rule(NamedTuple):
    verdict: str
    host: str  # also fits its subdomains
    path: str  # a path begins with it


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of an address; both empty without `://`."""
    url = F.coalesce(url, F.lit(""))
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, found, 1), string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(url, found, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """(text, verdict) of the longest rule that fits, else null."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("text"), F.lit(r.verdict).alias("verdict"))) for r in longest_first], F.lit(None))


def smoothed(good: Column, labelled: Column, prior: Column) -> Column:
    """The share of good pages, drawn towards prior where few are labelled."""
    return (good + PRIOR_PAGES * prior) / (labelled + PRIOR_PAGES)


def walked(pages: DataFrame, tree: list[DataFrame], overall: float) -> DataFrame:
    """Pages (host, path, ..) with the branch of their host's tree that they reach, its purity and what that was drawn towards."""
    pages = pages.withColumns({"branch": F.lit(""), "prior": F.lit(overall), "purity": F.lit(overall)})
    for depth, level in enumerate(tree, 1):
        node = F.coalesce(F.col("_next")[segment(depth)], F.col("_rest"))
        pages = pages.join(level, ["host", "branch"], "left").withColumn("_node", node)
        pages = pages.withColumns({c: F.coalesce(f"_node.{c}", c) for c in ("branch", "prior", "purity")}).drop("_next", "_rest", "_node")
    return pages


def segment(depth: int) -> Column:
    """The path's segment at a depth, empty beyond its end."""
    return F.coalesce(F.get(F.split("path", "/", LEVELS + 1), F.lit(depth)), F.lit(""))


def learn_level(pages: DataFrame, depth: int) -> DataFrame:
    """The branches that leave each branch: host, branch, _next (by segment) and _rest (all other segments).

    A segment that few pages share is variable and becomes a wildcard.  Branches
    whose shares of good pages do not differ beyond chance are merged into one.
    A branch's purity is drawn towards that of its neighbours, so that no label
    counts twice.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "good", "labelled")] + [F.max("prior").alias("prior")]
    branch = ["host", "branch"]
    counted = pages.withColumn("segment", segment(depth)).groupBy(*branch, "segment").agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good"), F.count("good").alias("labelled"), F.max("prior").alias("prior"))
    # Variable segments are nearly as many as pages, so they are added up before branches are compared.
    common = counted.withColumn("segment", F.when(F.col("n") >= SMALLEST_BRANCH, F.col("segment"))).groupBy(*branch, "segment").agg(*sums)
    reached = common.groupBy(*branch).agg(F.sum("n").alias("all_pages"))
    kept = F.when(F.col("n") >= SMALLEST_SHARE * F.col("all_pages"), F.col("segment"))
    branches = common.join(reached, branch).withColumn("segment", kept).groupBy(*branch, "segment").agg(*sums)

    # At most 1 / SMALLEST_SHARE segments and a wildcard leave a branch.
    together = Window.partitionBy(*branch)
    in_order = together.orderBy("rate", F.col("segment").asc_nulls_first())
    totals = branches.withColumns({f"all_{c}": F.sum(c).over(together) for c in ("good", "labelled")})
    common_rate = smoothed(F.col("all_good"), F.col("all_labelled"), F.col("prior"))
    rated = totals.withColumn("rate", smoothed(F.col("good"), F.col("labelled"), common_rate))
    rated = rated.withColumn("variance", F.col("rate") * (1 - F.col("rate")) / (F.col("labelled") + PRIOR_PAGES))
    gap = F.col("rate") - F.lag("rate").over(in_order)
    noise = F.sqrt(F.col("variance") + F.lag("variance").over(in_order))
    grouped = rated.withColumn("starts", F.coalesce((gap > APART * noise).cast("int"), F.lit(0))).withColumn("merged", F.sum("starts").over(in_order))
    shown = F.coalesce(F.regexp_replace("segment", r"[*{|}]", "_"), F.lit("*"))
    merged = grouped.groupBy(*branch, "merged").agg(
        *sums, F.max("all_good").alias("all_good"), F.max("all_labelled").alias("all_labelled"), F.array_sort(F.collect_list(shown)).alias("names"), F.collect_list("segment").alias("segments"), F.max(F.col("segment").isNull()).alias("open"))
    name = F.when(F.size("names") == 1, F.element_at("names", 1)).otherwise(F.concat(F.lit("{"), F.array_join("names", "|"), F.lit("}")))
    neighbours = smoothed(F.col("all_good") - F.col("good"), F.col("all_labelled") - F.col("labelled"), F.col("prior"))
    node = F.struct(F.concat("branch", F.lit("/"), name).alias("branch"), neighbours.alias("prior"), smoothed(F.col("good"), F.col("labelled"), neighbours).alias("purity"))
    entries = F.transform("segments", lambda s: F.struct(s.alias("key"), F.col("node").alias("value")))
    return merged.withColumn("node", node).withColumn("entries", entries).groupBy(*branch).agg(
        F.map_from_entries(F.flatten(F.collect_list("entries"))).alias("_next"), F.max(F.when(F.col("open"), F.col("node"))).alias("_rest"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of pages (page_id, url, good).

    good tells whether a page is known to be good, null where nobody judged it.
    The longest fitting rule decides.  Other pages are blocked where fewer than half
    of their template's labelled pages are good; a template with few labels is
    drawn towards its neighbours, its host and all pages.  A null address or
    one without `://` has an empty host and path.  Repeated rows are judged each,
    other columns ignored, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("good").cast("boolean"))
    found = saved(found, "addresses")
    overall = found.agg(F.avg(F.col("good").cast("int"))).first()[0]
    overall = 1.0 if overall is None else overall
    tree = []
    for depth in range(1, LEVELS + 1):
        tree.append(saved(learn_level(walked(found, tree, overall), depth), "templates"))
    judged = walked(found, tree, overall).withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.text").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), F.col("branch").alias("template"), "purity")


def with_document_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """page_id, url and good: the label of the document whose doc_id ends the page's path, null without one.

    Good documents have quality 1 and are not toxic.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = labels.groupBy(F.col("doc_id").alias("_number")).agg(F.min(good).alias("good")).where("_number IS NOT NULL AND good IS NOT NULL")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], "([0-9]{1,18})[^0-9]*$", 1).try_cast("bigint")
    return pages.select("page_id", "url", number.alias("_number")).join(known, "_number", "left").drop("_number")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(with_document_labels(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels")))
