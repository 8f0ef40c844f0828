"""Exact deduplication by sorting the contents.

Spark samples splitters and range-partitions by them; each partition then sorts
its texts (spilling to disk when needed), so equal texts become neighbours, and
one pass over the sorted rows compares each text in full with the one before it.
Splitters hold the start of a text and its hash, so samples stay small however
long the texts are. All work is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import LAST_ID, id_and_text
from loglens.sources.output import written

#: A text held by more than one row in this many is sorted in as many runs.
_RUNS = 1000
#: Characters of a text by which partitions are told apart before its hash.
_START = 16


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest (or, with ``keep="largest"``, the largest) id of
    the documents with the same text, ``group_size`` their number, and ``kept``
    marks the one row that stays. Documents without a text count as empty ones.
    A row without an id stays only if no row of its group has one; of repeated
    rows one stays.

    A text that more than a thousandth of all rows hold (at most a thousand
    texts, found by counting hashes) is dealt into runs by id, so it spreads over
    many partitions; the winners of its runs are compared afterwards.
    """
    largest = keep == "largest"
    no_id = -LAST_ID if largest else LAST_ID
    best = F.max if largest else F.min
    rows = id_and_text(docs, id_column, text_column).select(
        F.coalesce("doc_id", F.lit(no_id)).alias("id"), "text", F.xxhash64("text").alias("hash")
    )
    many = max(_RUNS, rows.count() // _RUNS)
    common = rows.groupBy("hash").count().where(F.col("count") > many).select("hash", F.lit(True).alias("common"))
    dealt = rows.join(F.broadcast(common), "hash", "left").select(
        "id",
        "text",
        "hash",
        F.substring("text", 1, _START).alias("start"),
        F.col("common").isNotNull().alias("common"),
        F.when(F.col("common"), F.pmod(F.xxhash64("id"), F.lit(_RUNS))).otherwise(F.lit(0)).alias("run"),
    )
    run = Window.partitionBy("start", "hash", "run", "text")
    order = F.col("id").desc() if largest else F.col("id")
    compared = written(
        dealt.repartitionByRange("start", "hash", "run").select(
            "id",
            "common",
            F.sha2("text", 256).alias("text_sha256"),
            F.row_number().over(run.orderBy(order)).alias("place"),
            best("id").over(run).alias("run_best"),
            F.count("*").over(run).alias("run_size"),
        ),
        "content-sort",
    )
    merged = (
        compared.where("common").groupBy("text_sha256").agg(best("run_best").alias("best"), F.count("*").alias("size"))
    )
    keep_id = F.coalesce("best", "run_best")
    return compared.join(F.broadcast(merged), "text_sha256", "left").select(
        F.nullif("id", F.lit(no_id)).alias("doc_id"),
        F.nullif(keep_id, F.lit(no_id)).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & (F.col("id") == keep_id)).alias("kept"),
        "text_sha256",
    )
