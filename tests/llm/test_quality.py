"""The quality ranking on held-out documents and on odd ones."""

import os

import numpy as np

from loglens.llm import quality, queries

DATA = os.environ["TEST_DATA_DIR"]


def test_held_out_documents(spark):
    found = queries.quality_scores(spark, f"{DATA}/sf0.1").where("held_out")
    rows = found.join(spark.read.parquet(f"{DATA}/sf0.1/labels.parquet"), "doc_id").where("quality IS NOT NULL").collect()
    good, bad = ([r["predicted"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert len(good) > 500 and len(bad) > 80
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.05


def test_preferences_decide(spark):
    """A measure that good documents have more of raises the score; the threshold follows the share of bad ones."""
    draw = np.random.default_rng(1)
    good, bad = draw.normal(1, 1, (500, 2)), draw.normal([-1, 1], 1, (500, 2))
    ranking = quality.train(good, bad, 0.2)
    assert ranking.weights[0] > 5 * abs(ranking.weights[1])
    below = 0.8 * (ranking.chances(good) < 0.5).mean() + 0.2 * (ranking.chances(bad) < 0.5).mean()
    assert abs(below - 0.2) < 0.01


def test_odd_texts_and_labels(spark):
    """Made-up rows: empty, missing and very long texts, and labels of one kind only."""
    rows = [(1, "A fine text."), (1, "A fine text."), (2, None), (3, ""), (None, "# # # #"), (4, "word " * 200_000)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id bigint, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id bigint, quality int")
    found = quality.score_quality(docs, quality.train_on(docs, labels)).collect()
    assert len(found) == 6 and all(r["quality"] == 0.5 for r in found)
    ranking = quality.train(*(np.array([quality.measures(t)] * 2) for t in ("A fine text.", "# # # #")), 0.5)
    scores = {r["text"]: r["quality"] for r in quality.score_quality(docs, ranking).collect()}
    assert 0 <= min(scores.values()) and scores["A fine text."] > 0.5 > scores["# # # #"] and scores[None] == scores[""]
    assert quality.score_quality(docs.limit(0), ranking).isEmpty()


def test_every_labelled_document_counts(spark):
    """Made-up texts: the rare kind of bad document is learned from, among more good ones than fit a small selection."""
    docs = spark.range(24_000).selectExpr("id AS doc_id", "CASE WHEN id % 2400 = 7 THEN '# # # #' ELSE concat('Fine text ', id % 9) END AS text")
    labels = docs.selectExpr("doc_id", "int(text NOT LIKE '#%') AS quality")
    ranking = quality.train_on(docs, labels)
    texts = docs.toPandas()["text"]
    every = np.array([quality.measures(t) for t in texts])
    bad = texts.str.startswith("#").to_numpy()
    same = quality.train(every[~bad], every[bad], bad.mean())
    assert np.allclose(ranking.weights, same.weights, atol=1e-6) and abs(ranking.threshold - same.threshold) < 0.01
    assert (ranking.chances(every[bad]) < 0.5).all() and (ranking.chances(every[~bad]) > 0.5).all()


def test_all_preferences_are_weighed():
    """The weights minimise the loss over all pairs of a good and a bad document."""
    draw = np.random.default_rng(2)
    good, bad = draw.normal(0.5, 1, (300, 2)), draw.normal(0, 1, (200, 2))
    ahead = (good[:, None] - bad[None]).reshape(-1, 2)

    def loss(weights):
        return np.log1p(np.exp(-ahead @ weights)).mean() + 5e-4 * (weights**2).sum()

    found = quality.train(good, bad, 0.4).weights
    assert all(loss(found) < loss(found + np.array(d)) for d in ((0.05, 0), (-0.05, 0), (0, 0.05), (0, -0.05)))
