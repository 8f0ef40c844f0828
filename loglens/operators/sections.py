"""Sections of the site with much traffic of their own, at whatever depth they lie.

A section can only be busy if enough requests lie in it at all, and then enough lie
in the sections around it too. So sections are counted depth by depth, and only
requests in sections that still have enough go on to the next. At each depth few
can be left (100 for a share of 1%); which of them are busy is decided on the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.output import written


def own_requests(counts: list[dict[str, int]], least: int) -> dict[str, int]:
    """The busy ones of the sections at each depth, with their own requests.

    A busy section keeps its requests; others pass theirs on to the section around them.
    """
    busy: dict[str, int] = {}
    left: dict[str, int] = {}
    for depth in range(len(counts) - 1, -1, -1):
        inner, outer = left, {}
        own = dict(counts[depth])
        for section, n in inner.items():
            around = section[: section[:-1].rfind("/") + 1]
            own[around] -= n
        for section, n in own.items():
            if n >= least:
                busy[section] = n
                outer[section] = counts[depth][section]
            else:
                outer[section] = counts[depth][section] - n
        left = outer
    return busy


def busy_sections(records: DataFrame, share: float = 0.01) -> DataFrame:
    """``section, requests, own_requests`` of each section with ``share`` of all requests of its own.

    A request lies in every beginning of its path (the endpoint up to '?') that ends
    in '/', and in the path itself. A section's own requests are those that lie in no
    longer busy section. Text is compared exactly.
    """
    spark = records.sparkSession
    path = F.substring_index("endpoint", "?", 1)
    paths = written(records.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("n")), "requested-paths")
    total = paths.agg(F.sum("n")).first()[0] or 0
    least = max(1, math.ceil(Fraction(str(share)) * total))
    slashes = F.length("path") - F.length(F.replace("path", F.lit("/")))
    counts: list[dict[str, int]] = []
    while True:
        depth = len(counts) + 1
        section = F.when(slashes >= depth, F.concat(F.substring_index("path", "/", depth), F.lit("/"))).when(
            (slashes == depth - 1) & ~F.col("path").endswith("/"), F.col("path")
        )
        inside = paths.withColumn("section", section).where("section IS NOT NULL")
        found = inside.groupBy("section").agg(F.sum("n").alias("requests")).where(F.col("requests") >= least)
        counts.append({r["section"]: r["requests"] for r in found.collect()})
        if not counts[-1]:
            break
        # No more sections than 1 / share, each with enough requests.
        kept = spark.createDataFrame([(s,) for s in counts[-1]], "section string")
        paths = written(inside.join(F.broadcast(kept), "section", "left_semi").select("path", "n"), "requested-paths")
    requests = {section: n for at_depth in counts for section, n in at_depth.items()}
    rows = [(section, requests[section], own) for section, own in own_requests(counts, least).items()]
    return spark.createDataFrame(rows, "section string, requests bigint, own_requests bigint")
