"""Spread records over weighted shards by rendezvous hashing.

Each shard draws a pseudo-random score for each record key, and the record goes
to the shard with the highest score. A new shard only takes the records it wins;
no record moves between the old ones. All work is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import order_id

#: Records of a shard are numbered in this many independent pieces.
_PIECES = 256


def _score(key: Column, shard: Column, weight: Column) -> Column:
    """Weighted rendezvous score -w / ln(u), u uniform in (0, 1) by key and shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -weight / F.ln(uniform)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, that wins ``key`` among shards of these weights."""
    scores = F.transform(
        F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)]),
        lambda s: F.struct(_score(key, s["shard"], s["weight"]).alias("score"), s["shard"].alias("shard")),
    )
    return F.array_max(scores)["shard"]


def shard_key(docs: DataFrame, column: str) -> Column:
    """The column as a key that is never null, so that all rows without one share a key."""
    return order_id(column) if dict(docs.dtypes)[column] == "bigint" else F.coalesce(F.col(column).cast("string"), F.lit(""))


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the record's gapless position in its shard.

    ``shard`` depends on the key and the weights alone; rows with equal keys
    share a shard, and rows without a key are treated as one more key. Columns
    of ``docs`` named ``shard`` or ``slot`` are replaced. Slots follow a hash of
    the key: every shard is numbered in 256 pieces whose sizes are counted
    first, so no task has to sort a whole shard. The counts (at most 256 per
    shard) are small enough to broadcast at any input size.
    """
    docs = docs.drop("shard", "slot")
    piece, before = "__shard_piece", "__shard_before"
    keyed = shard_key(docs, key)
    place = [shard_of(keyed, weights).alias("shard"), F.pmod(F.xxhash64(keyed, F.lit("slot")), F.lit(_PIECES)).alias(piece)]
    counts = docs.select(*place).groupBy("shard", piece).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", piece, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    position = F.row_number().over(Window.partitionBy("shard", piece).orderBy(key)) - 1
    return (
        docs.select("*", *place)
        .join(F.broadcast(offsets), ["shard", piece])
        .withColumn("slot", F.col(before) + position)
        .select(*[docs[c] for c in docs.columns], "shard", "slot")
    )
