"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it. Of all rates
whose tokens add up to the sources' targets, entropy balancing picks those that
stay closest to taking each token once. They are exponentials of the solution of
a convex dual, which Newton's method finds. No document counts for two sources,
so the dual falls apart by source and each one is solved in a task of its own,
from the number of documents of each size. Rates then become whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import SPACED_WORD

_PIECES = 256


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a capped source can't take is shared again among the others by weight.
    """
    caps, targets = sizes * most, np.zeros(len(sizes))
    capped = np.zeros(len(sizes), bool)
    while not capped.all():
        left = sizes.sum() - caps[capped].sum()
        targets = np.where(capped, caps, left * weights / weights[~capped].sum())
        over = ~capped & (targets > caps)
        if not over.any():
            break
        capped |= over
    return np.where(capped, caps, targets)


def balanced_rate(sizes: np.ndarray, target: float) -> float:
    """The rate exp(x) at which documents of these sizes add up to ``target``.

    x minimises the dual ``sum(sizes) * exp(x) - target * x``; Newton's method
    starts at x = 0, where every document is taken once.
    """
    total, x = float(sizes.sum()), 0.0
    if not total or not target:
        return 0.0 if total else 1.0
    for _ in range(100):
        gradient, curvature = total * math.exp(x) - target, total * math.exp(x)
        step = max(-1.0, min(1.0, gradient / curvature))
        x -= step
        if abs(step) < 1e-14:
            break
    return round(math.exp(x), 12)


def whole_copies(sizes: np.ndarray, documents: np.ndarray, rate: float) -> np.ndarray:
    """Copies to take of all documents of each size, largest size first.

    Each document gets the whole number below or above the rate; what rounding
    leaves over or lacks is carried on to the smaller sizes.
    """
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    low, high = math.floor(rate), math.ceil(rate)
    for i, (size, n) in enumerate(zip(sizes.tolist(), documents.tolist())):
        wanted = n * rate + (owed / size if size else 0.0)
        copies[i] = min(n * high, max(n * low, math.floor(wanted + 0.5)))
        owed += (n * rate - float(copies[i])) * size
    return copies


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Sources in code point order, a missing one last, weigh ``weights`` in turn
    and share the size of all documents (in words) by weight; no source gets
    more than ``most`` (a whole number) times its size. Documents taken ``copies`` times, 0 included, bring
    each source within about its smallest documents' size of its target. Which
    documents of one size get the extra copy follows a hash of id and size.
    Columns of ``docs`` with the four names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    names = docs.columns
    rows = docs.select(
        "*",
        word_count(docs[text_column]).alias("size"),
        F.coalesce(F.concat(F.lit("="), docs[source_column].cast("string")), F.lit("")).alias("__source"),
        F.pmod(F.xxhash64(docs[id_column], F.lit("mix")), F.lit(_PIECES)).alias("__piece"),
    )
    pieces = rows.groupBy("__source", "size", "__piece").agg(F.count("*").alias("n"))

    def share(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("__source", key=lambda s: s.where(s != "", "\U0010ffff"), ignore_index=True)
        cycle = np.resize(np.asarray(weights, float), len(sources))
        return sources.assign(target=source_targets(sources["source_size"].to_numpy(float), cycle, most))

    totals = pieces.groupBy("__source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = totals.groupBy().applyInPandas(share, "__source string, source_size bigint, target double")

    def balance(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("size", ascending=False, ignore_index=True)
        size, n = sizes["size"].to_numpy(), sizes["n"].to_numpy()
        copies = whole_copies(size, n, balanced_rate(size * n, float(sizes["target"].iloc[0])))
        return sizes.assign(each=copies // n, extra=copies % n).drop(columns="n")

    by_size = pieces.groupBy("__source", "size").agg(F.sum("n").alias("n")).join(targets, "__source")
    rates = by_size.groupBy("__source").applyInPandas(
        balance, "__source string, size bigint, source_size bigint, target double, each bigint, extra bigint"
    )
    earlier = Window.partitionBy("__source", "size").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.select("__source", "size", "__piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__source", "size", "__piece").orderBy(id_column))
    return (
        rows.join(before.join(rates, ["__source", "size"]), ["__source", "size", "__piece"])
        .withColumn("copies", F.col("each") + (F.col("__before") + place <= F.col("extra")).cast("long"))
        .select(*[rows[c] for c in names], "size", "source_size", "target", "copies")
    )


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` as often as its ``copies`` say, without the columns of the mix."""
    return (
        mixed.where("copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .drop("__copy", "size", "source_size", "target", "copies")
    )
