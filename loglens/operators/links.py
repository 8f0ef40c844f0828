"""Pages ranked by the links between them (PageRank), as referrers show them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.output import written

FOLLOWED = 0.85  # the chance that a visitor follows a link
_STEPS = 8  # between two looks at the change


def site_links(parsed: DataFrame, site: str) -> DataFrame:
    """``source, target`` of each different link between pages of ``site``, from Combined Log Format records."""
    page = F.expr(f"substring(referrer, {len(site) + 1})")
    return (
        parsed.where(F.col("referrer").startswith(site + "/")).select(page.alias("source"), F.col("endpoint").alias("target")).distinct()
    )


def page_importance(links: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``endpoint, links_in, rank`` of every page with a link from or to it; ranks add up to 1.

    A visitor follows one of a page's links, or goes to any page: with a chance of
    0.15, and always from a page without links. Going to any page adds the same to
    all ranks. So these are in proportion to 1 plus what links bring in, which is
    summed up until it changes by less than ``tolerance`` in eight steps.
    """
    links = written(links, "links")
    pages = links.select(F.col("source").alias("endpoint"), F.lit(0).alias("n")).unionByName(links.select(F.col("target").alias("endpoint"), F.lit(1).alias("n")))
    pages = written(pages.groupBy("endpoint").agg(F.sum("n").alias("links_in"), F.lit(1.0).alias("weight")), "pages")
    out = links.groupBy("source").agg((FOLLOWED / F.count(F.lit(1))).alias("part"))
    parts = written(links.join(out, "source"), "link-parts")
    while True:
        weights = pages.select("endpoint", "weight")
        for _ in range(_STEPS):
            brought = parts.join(weights, parts["source"] == weights["endpoint"]).groupBy("target").agg(F.sum(F.col("weight") * F.col("part")).alias("sum"))
            weights = pages.select("endpoint").join(brought, F.col("endpoint") == F.col("target"), "left").select("endpoint", (1 + F.coalesce("sum", F.lit(0.0))).alias("weight"))
        changed = pages.withColumnRenamed("weight", "before").join(weights, "endpoint")
        pages = written(changed, "pages")
        total, change = pages.agg(F.sum("weight"), F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()
        pages = pages.drop("before")
        if (change or 0.0) < tolerance:
            return pages.select("endpoint", "links_in", (F.col("weight") / F.lit(total)).alias("rank"))
