"""The formats behind lines: templates whose tokens are constant or differ (``<*>``).

Lines with equally many tokens are compared place by place. Tokens that several
lines share at a place outline their format. The commonest outlines that are
unlike one another become leaders, at most twenty for each number of tokens, and
every line joins the leader it agrees with most. A template is then what all lines
of a leader really have in common. Only counts decide, so the order of the lines
and their division into tasks don't matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.output import written

MOST_TEMPLATES = 20  # for each number of tokens
COMMON_TOKENS = 100  # looked at for each place
COMMON_OUTLINES = 1000  # from which leaders are chosen, for each number of tokens

ANY = "<*>"


def choose_leaders(outlines: list[list[str | None]], most: int, complete: bool) -> list[list[str | None]]:
    """Outlines that share less than half of their tokens with every earlier one.

    If there are more than ``most``, or the outlines aren't ``complete``, the last one
    is open to any line.
    """
    leaders: list[list[str | None]] = []
    for outline in outlines:
        known = sum(a is not None for a in outline)
        if not any(sum(a is not None and a == b for a, b in zip(outline, leader)) * 2 >= known for leader in leaders):
            leaders.append(outline)
            if len(leaders) > most:
                break
    if len(leaders) > most or not complete:
        leaders = [*leaders[: most - 1], [None] * len(outlines[0])]
    return leaders


def _best_leader(tokens: Column, leaders: Column) -> Column:
    """The number (from 1) of the leader that has most tokens in common with the line.

    Leaders come first of whose tokens the line has half.
    """

    def agreement(leader: Column) -> Column:
        same = F.size(F.filter(F.zip_with(tokens, leader, lambda a, b: a == b), lambda equal: equal))
        wanted = F.size(F.filter(leader, lambda token: token.isNotNull()))
        return F.when(same * 2 >= wanted, same).otherwise(same - F.size(tokens) - 1)

    scores = F.transform(leaders, agreement)
    return F.array_position(scores, F.array_max(scores))


def line_templates(lines: DataFrame, most: int = MOST_TEMPLATES) -> DataFrame:
    """One row per template: ``template, lines, example``.

    ``lines`` has a column ``line``; NULLs are left out, repeats count. Tokens are
    the parts between single spaces. Each line belongs to one template, and at most
    ``most`` templates have the same number of tokens.
    """
    split = lines.where(F.col("line").isNotNull()).select("line", F.split("line", " ").alias("tokens"))
    split = written(split.withColumn("size", F.size("tokens")), "failed-lines")

    # Tokens that several lines share at a place, the commonest ones only.
    shared = split.select("size", F.posexplode("tokens").alias("place", "token")).groupBy("size", "place", "token").count().where("count > 1")
    rank = F.row_number().over(Window.partitionBy("size", "place").orderBy(F.desc("count"), "token"))
    shared = shared.withColumn("rank", rank).where(F.col("rank") <= COMMON_TOKENS)
    shared = shared.groupBy("size", "place").agg(F.collect_set("token").alias("common"))
    shared = shared.groupBy("size").agg(F.map_from_entries(F.collect_list(F.struct("place", "common"))).alias("shared"))

    outline = F.transform("tokens", lambda token, place: F.when(F.array_contains(F.col("shared")[place], token), token))
    outlines = split.join(shared, "size", "left").select("size", outline.alias("outline"), "tokens")
    # A line that shares nothing stands for itself.
    alone = ~F.exists("outline", lambda token: token.isNotNull())
    outlines = outlines.select("size", F.when(alone, F.col("tokens")).otherwise(F.col("outline")).alias("outline")).groupBy("size", "outline").count()
    rank = F.row_number().over(Window.partitionBy("size").orderBy(F.desc("count"), "outline"))
    outlines = outlines.withColumn("rank", rank).where(F.col("rank") <= COMMON_OUTLINES + 1)

    def lead(group: pd.DataFrame) -> pd.DataFrame:
        found = [list(outline) for outline in group.sort_values("rank")["outline"][:COMMON_OUTLINES]]
        return pd.DataFrame({"size": group["size"][:1], "leaders": [choose_leaders(found, most, len(group) <= COMMON_OUTLINES)]})

    leaders = written(outlines.groupBy("size").applyInPandas(lead, "size int, leaders array<array<string>>"), "template-leaders")
    led = written(split.join(leaders, "size").select("size", _best_leader(F.col("tokens"), F.col("leaders")).alias("leader"), "tokens", "line"), "led-lines")

    places = led.select("size", "leader", F.posexplode("tokens").alias("place", "token")).groupBy("size", "leader", "place")
    places = places.agg(F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(ANY).alias("token"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "token")))
    named = places.groupBy("size", "leader").agg(F.array_join(F.transform(ordered, lambda t: t["token"]), " ").alias("template"))
    counted = led.groupBy("size", "leader").agg(F.count(F.lit(1)).alias("lines"), F.min("line").alias("example"))
    # Leaders whose lines turn out to have the same in common are one template.
    return counted.join(named, ["size", "leader"]).groupBy("template").agg(F.sum("lines").alias("lines"), F.min("example").alias("example"))
