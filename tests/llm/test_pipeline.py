"""Every stage of the corpus pipeline on small made-up tables."""

from collections import Counter

import corpus_pipeline
import pytest

STAGES = dict(corpus_pipeline.STAGES)
# Columns named like those that the stages add for themselves.
SCHEMA = (
    "doc_id bigint, text string, source string, size string, source_size int, target string, copies int, "
    "toxicity string, toxic_words int, n_words int, hit_spans string"
)


def made_up(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "web", f"s{i}", i, "t", -i, "x", i, 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def kept(stage, spark, docs, data_dir):
    """The ids that a stage returns, after checking that their rows are unchanged."""
    after = STAGES[stage](spark, docs, data_dir)
    assert after.schema.names == docs.schema.names
    before, rows = set(docs.collect()), after.collect()
    assert before.issuperset(rows)
    return Counter(r.doc_id for r in rows)


def test_toxic_documents_go(spark, tmp_path):
    # Invented insults stand for toxic words.
    texts = [f"the garden has {i} green trees" + (" you zorgling fool" if i % 4 == 0 else " and a pond") for i in range(80)]
    docs = made_up(spark, [*texts, None, ""])
    labels = [(i, int(i % 4 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept("toxicity", spark, docs, str(tmp_path)) == Counter(i for i in range(82) if i % 4 or i >= 80)


def test_one_near_duplicate_stays(spark):
    long = " ".join(f"w{i * i % 97}" for i in range(400))
    docs = made_up(spark, ["one two three four", long, "One  two three FOUR", long + " ", "something else entirely here", None, ""])
    assert kept("near duplicates", spark, docs, "") == Counter([0, 1, 4, 5])


def test_documents_full_of_benchmark_passages_go(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(15))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = made_up(spark, [item, f"so {item.upper()}!", item + " filler" * 300, item[:20], None, ""])
    assert kept("benchmark decontamination", spark, docs, str(tmp_path)) == Counter([2, 3, 4, 5])


def test_sources_meet_their_weights(spark):
    texts, sources = ["a b c d"] * 90, [("a", "b", None)[i % 3] for i in range(90)]
    taken = kept("mixing", spark, made_up(spark, texts, sources), "")
    by_source = Counter()
    for i, n in taken.items():
        by_source[sources[i]] += 4 * n
    assert max(taken.values()) <= 3
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        assert by_source[source] == pytest.approx(360 * weight / 8, abs=4)


def test_all_documents_get_a_shard(spark):
    rows = STAGES["sharding"](spark, made_up(spark, ["x"] * 500), "").collect()
    assert sorted(r.doc_id for r in rows) == list(range(500))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(corpus_pipeline.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
