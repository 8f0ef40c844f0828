"""Turn raw documents into sharded training data.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and, but
for the last, returns documents with the columns it was given. ``run`` applies
them to the documents table of a folder and writes every step's result to the
shared folder, so a lost executor never costs more than the step at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, mixing, sharding, simhash, toxicity
from loglens.llm.common import read_documents
from loglens.sources.output import written

SHARDS = 40
READ = ("doc_id", "text", "source")


def set_aside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` keeps or repeats, with the columns of ``docs``.

    Columns that no step reads travel in one struct, so the columns that a step
    adds for itself never meet them, whatever they are called.
    """
    others = [c for c in docs.columns if c not in READ]
    if not others:
        return step(docs).select(*docs.columns)
    packed = docs.select(*[c for c in docs.columns if c in READ], F.struct(*[F.col(f"`{c}`") for c in others]).alias("__others"))
    columns = [F.col("__others").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns]
    return step(packed).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds not toxic."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return set_aside(docs, lambda rows: toxicity.score_toxicity(rows, model).where("toxicity < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return set_aside(docs, lambda rows: decontamination.benchmark_hits(rows, benchmark).where(~decontamination.contaminated()))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights."""
    return set_aside(docs, lambda rows: mixing.repeat_by_copies(mixing.mix_sources(rows)))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and their position in it."""
    return sharding.assign_shards(docs, [1] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
