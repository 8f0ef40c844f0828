"""The corpus operators applied to the documents of a data folder.

Each function takes (spark, data_dir), reads ``documents.parquet`` there (and
``labels`` or ``benchmark`` where needed) and returns one row per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import (
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    manifest,
    mixing,
    passage_dedup,
    phrases,
    quality,
    sharding,
    simhash,
    toxicity,
)
from loglens.llm.common import read_documents

SHARDS = 40


def held_out(doc_id: Column, of: int, remainder: int) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % of == remainder


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and a digest of each text without 50-byte passages that an earlier document holds."""
    cut = passage_dedup.repeated_passages(read_documents(spark, data_dir), length=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def _joined(labels: Column) -> Column:
    """Distinct labels in order, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices per document, with their places and labels."""
    found = licenses.find_licenses(read_documents(spark, data_dir))
    places, named = F.col("phrases")["word"], F.col("phrases")["label"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _joined(named).alias("base_labels"),
        _joined(F.concat(named, F.col("notices")["label"])).alias("labels"),
        "score",
        "notices",
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of each text without lines that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place among 40 equal shards, and its shard if there were one more."""
    docs = read_documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(records, [1] * SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(sharding.shard_key(records, "doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from each document."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each text; a seventh of the ids is kept out of training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", (~held_out(F.col("doc_id"), 7, 2)).alias("training"))
    model = language_model.train(docs.where("training"))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), *scored.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and groups of documents whose fingerprints are linked."""
    groups = simhash.near_duplicates(read_documents(spark, data_dir), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity per document; a fifth of the ids is kept out of training."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train_on(docs, labels, lambda doc_id: ~held_out(doc_id, 5, 0))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_words",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per document; a fifth of the ids is kept out of training. Doubtful documents count as good."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    ranking = quality.train_on(docs, labels, lambda doc_id: ~held_out(doc_id, 5, 0))
    return quality.score_quality(docs.select("doc_id", "text"), ranking).select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document that lie in 13-word windows of benchmark items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def dataset_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, and whether each is still found as it was.

    A fifth of the texts, by the CRC-32 of the id, is found in lower case (A-Z only).
    """
    docs = read_documents(spark, data_dir)
    capitals = string.ascii_uppercase
    found = F.when(held_out(docs["doc_id"], 5, 0), F.translate(docs["text"], capitals, capitals.lower())).otherwise(docs["text"])
    proved = manifest.dataset_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": found})
    siblings = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    return proved.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stick together most."""
    found = phrases.collocations(read_documents(spark, data_dir).select("text", "lang"), least=100, longest=5)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where("rank <= 2000")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
