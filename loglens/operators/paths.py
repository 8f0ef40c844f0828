"""Paths that visitors often take through the site.

Frequent paths are found length by length: a path can only be frequent if it is a
frequent path with one more page at its end, and that end is frequent too. So each
step joins the places of frequent paths with their right neighbours, and only
those that stay frequent go on. There is no greatest length.

A proxy's visit may last for weeks. Its page views are therefore numbered minute by
minute, and a place is a row of its own; no task sees a whole visit.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sessions import GAP_SECONDS, chunk_of, visit_segments
from loglens.operators.traffic import OK
from loglens.sources.output import written

# Parts of pages, which no one visits for themselves.
PAGE_PARTS = r"(?i)\.(jpg|png|css|js|ico)\z"


def page_views(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``host, visit, place, endpoint``: the pages of each visit in order, places numbered from 1.

    A visit is a series of one host's requests, in order of time, file and line,
    each less than ``gap_seconds`` after the one before.
    """
    requests = written(records.select("host", "ts", "log_file", "line_no", "response_code", "endpoint"), "requests")
    visits = visit_segments(requests, gap_seconds * 1_000_000 - 1).select("host", "_chunk", "_start", "_end", F.col("_session").alias("visit"))
    page = F.substring_index("endpoint", "?", 1)
    views = requests.where((F.col("response_code") == OK) & ~page.rlike(PAGE_PARTS))
    views = views.withColumn("us", F.unix_micros("ts")).withColumn("_chunk", chunk_of(F.col("us")))
    # An hour has few visits of one host.
    views = views.join(visits, ["host", "_chunk"]).where("us BETWEEN _start AND _end")
    views = written(views.select("host", "visit", F.floor(F.col("us") / 60_000_000).alias("minute"), "us", "log_file", "line_no", "endpoint"), "page-views")

    minutes = views.groupBy("host", "visit", "minute").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("host", "visit").orderBy("minute")) - F.col("n")
    in_minute = F.row_number().over(Window.partitionBy("host", "visit", "minute").orderBy("us", "log_file", "line_no"))
    numbered = views.withColumn("_row", in_minute).join(minutes.select("host", "visit", "minute", before.alias("_before")), ["host", "visit", "minute"])
    return written(numbered.select("host", "visit", (F.col("_before") + F.col("_row")).alias("place"), "endpoint"), "page-views")


def navigation_paths(records: DataFrame, least_visits: int = 2, least_share: float = 0.001) -> DataFrame:
    """``path, pages, visits`` of every path in at least so many visits and such a share of those with page views.

    A path is two or more page views that follow on one another in a visit, whatever
    else was requested in between; it is written as its endpoints, joined by spaces.
    """
    views = page_views(records)
    total = views.select("host", "visit").distinct().count()
    least = max(least_visits, math.ceil(round(total * least_share, 6)))

    def frequent(places: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The frequent paths among those at ``places``, and the places that hold them."""
        visits = places.groupBy("path", "host", "visit").agg(F.lit(1).alias("_one")).groupBy("path").agg(F.count(F.lit(1)).alias("visits"))
        found = written(visits.where(F.col("visits") >= least), "paths")
        return found, written(places.join(found.select("path"), "path", "left_semi"), "path-places")

    _, places = frequent(views.select("host", "visit", "place", F.col("endpoint").alias("path"), F.col("endpoint").alias("last")))
    results: list[DataFrame] = []
    while not places.isEmpty():
        following = places.select("host", "visit", (F.col("place") - 1).alias("place"), F.col("last").alias("next"))
        longer = places.join(following, ["host", "visit", "place"])
        longer = written(longer.select("host", "visit", "place", F.concat_ws(" ", "path", "next").alias("path"), F.col("next").alias("last")), "path-places")
        found, places = frequent(longer)
        results.append(found.select("path", F.lit(len(results) + 2).alias("pages"), "visits"))
    if not results:
        return views.select(F.col("endpoint").alias("path"), F.lit(0).alias("pages"), F.lit(0).cast("long").alias("visits")).limit(0)
    return reduce(DataFrame.unionByName, results)
