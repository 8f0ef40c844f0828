"""Score documents for quality with a Bradley-Terry model learned from preferences.

Labels say which documents are good. Each pair of a good and a bad one is a
preference, which the model explains by the difference of their scores: the chance
that the first one wins is the logistic function of that difference. A score is a
weighted sum of plain measures of the text, such as its share of symbols or of
repeated words. The share of bad documents sets the threshold, as a quantile of
the scores.

All labelled documents are learned from, and each is compared with every one of the
other kind. So that this takes one pass over the documents per step, those with
nearly the same score are summed up, and the groups are compared by their means.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import id_and_text
from loglens.sources.output import written

_PENALTY = 1e-3
_GROUPS = 256  # groups of documents with nearly the same score, for each of the two labels
_WIDTH = 0.25  # of a group; scores further out share the first or last one

_CAPITALS = bytes(range(0x41, 0x5B))
_LETTERS = _CAPITALS + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_DIGITS = b"0123456789"
_STOPS = b".,;:!?'\"()-"
_SYMBOLS = bytes(c for c in range(0x21, 0x7F) if c not in _LETTERS + _DIGITS + _STOPS)


def measures(text: str | None) -> list[float]:
    """What the score reads from a text. Counts that say little in short texts start low there."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    size, n = len(data) + 1, len(words) + 10
    lines = data.split(b"\n")

    def share(of: bytes, whole: int) -> float:
        return (len(data) - len(data.translate(None, of))) / whole

    return [
        share(_SYMBOLS, size),
        share(_STOPS, size),
        share(b"!?", size),
        share(_DIGITS, size),
        share(_LETTERS, size),
        share(_CAPITALS, size),
        (len(words) - len(set(words))) / n,
        max(Counter(words).values(), default=0) / n,
        (len(words) - len(set(zip(words, words[1:])))) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        (len(lines) - len(set(lines))) / (len(lines) + 5),
        np.log1p(len(words)),
        np.log1p(size / len(lines)),
        min(20.0, size / (len(words) + 1)),
        float(not words),
    ]


@dataclass
class QualityRanking:
    """Weights of the measures and the score that parts good documents from bad ones."""

    weights: np.ndarray
    threshold: float = 0.0

    def scores(self, measured: np.ndarray) -> np.ndarray:
        return measured @ self.weights

    def chances(self, measured: np.ndarray) -> np.ndarray:
        """The chance to win against a document at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.scores(measured) - self.threshold, -50, 50)))


@dataclass
class _Scaling:
    """Measures are shifted and scaled to weigh alike."""

    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, measured: np.ndarray) -> np.ndarray:
        return (measured - self.mean) / self.spread


def _group_sums(scaled: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """By label and group: the number of documents, the sums of their measures and of the products of these."""
    n, width = scaled.shape
    sums = np.zeros((2 * _GROUPS, 1 + width + width * width))
    at = np.clip(np.floor(scaled @ weights / _WIDTH) + _GROUPS // 2, 0, _GROUPS - 1).astype(int) + _GROUPS * good.astype(int)
    order = np.argsort(at, kind="stable")
    for part in np.array_split(order, n // 10_000 + 1) if n else ():
        x = scaled[part]
        rows = np.concatenate([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)], axis=1)
        groups, starts = np.unique(at[part], return_index=True)
        sums[groups] += np.add.reduceat(rows, starts)
    return sums.reshape(2, _GROUPS, -1)


def _fit(summed: Callable[[_Scaling, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Weights of the ``width`` measures, from passes over the documents that give the group sums.

    Newton's method on the mean logistic loss of all preferences. Without both kinds, all weights are 0.
    """
    weights = np.zeros(width)
    sums = summed(_Scaling(np.zeros(width), np.ones(width)), weights).sum(axis=1)
    if not sums[:, 0].all():
        return weights
    total = sums.sum(axis=0) / sums[:, 0].sum()
    mean = total[1 : width + 1]
    scaling = _Scaling(mean, np.sqrt(np.maximum(np.diag(total[width + 1 :].reshape(width, width)) - mean**2, 0)) + 1e-6)
    for _ in range(30):
        bad, good = (s[s[:, 0] > 0] for s in summed(scaling, weights))
        (n_bad, x_bad), (n_good, x_good) = ((s[:, 0], s[:, 1 : width + 1]) for s in (bad, good))
        ahead = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
        wrong = 1 / (1 + np.exp(np.clip(ahead, -50, 50)))
        doubt = wrong * (1 - wrong)
        pairs = n_good.sum() * n_bad.sum()
        slope = _PENALTY * weights - ((wrong @ n_bad) @ x_good - (n_good @ wrong) @ x_bad) / pairs
        alone = (doubt @ n_bad) @ good[:, width + 1 :] + (n_good @ doubt) @ bad[:, width + 1 :]
        across = x_good.T @ doubt @ x_bad
        bend = (alone.reshape(width, width) - across - across.T) / pairs + _PENALTY * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1.0, 2.0 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights / scaling.spread


def train(good: np.ndarray, bad: np.ndarray, bad_share: float) -> QualityRanking:
    """A ranking from the measures of good and bad documents. Without both kinds, all scores are 0.

    ``bad_share`` of all documents are to score below the threshold, whatever the
    share of ``bad`` here.
    """
    if not len(good) or not len(bad):
        return QualityRanking(np.zeros(len(measures(""))))
    measured, is_good = np.concatenate([good, bad]), np.arange(len(good) + len(bad)) < len(good)
    ranking = QualityRanking(_fit(lambda scaling, weights: _group_sums(scaling(measured), is_good, weights), measured.shape[1]))
    # The two kinds may stand for different numbers of documents.
    scores, mass = ranking.scores(measured), np.where(is_good, (1 - bad_share) / len(good), bad_share / len(bad))
    order = np.argsort(scores)
    ranking.threshold = float(np.interp(bad_share, np.cumsum(mass[order]) - mass[order] / 2, scores[order]))
    return ranking


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def train_on(docs: DataFrame, labels: DataFrame, usable: Callable[[Column], Column] | None = None) -> QualityRanking:
    """A ranking from all documents that ``labels`` (doc_id, quality) covers and whose id is ``usable``.

    An id that is labelled both ways counts as bad. The texts are read once; what
    is measured of them is kept as a table, which every step of the training reads.
    """
    known = labels.where(labels["quality"].isin(0, 1) & labels["doc_id"].isNotNull())
    known = known.where(usable(F.col("doc_id"))) if usable else known
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))

    @F.pandas_udf("array<double>")
    def measured(texts):
        return texts.map(measures)

    # Measured before the join, so that no text is shuffled.
    texts = id_and_text(docs)
    texts = texts.where(usable(F.col("doc_id"))) if usable else texts
    rows = written(texts.select("doc_id", measured("text").alias("measured")).join(known, "doc_id").select("quality", "measured"), "measured-texts")
    width = len(measures(""))

    def summed(scaling: _Scaling, weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, _GROUPS, 1 + width + width * width))
            for b in batches:
                if b.num_rows:
                    sums += _group_sums(scaling(_matrix(b.column("measured"))), b.column("quality").to_numpy() == 1, weights)
            yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

        parts = rows.mapInArrow(add, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
        return parts.treeAggregate(np.zeros(2 * _GROUPS * (1 + width + width * width)), np.add, np.add).reshape(2, _GROUPS, -1)

    ranking = QualityRanking(_fit(summed, width))
    if not ranking.weights.any():
        return ranking

    @F.pandas_udf("double")
    def score(found):
        import pandas as pd

        return pd.Series(ranking.scores(np.stack(found.to_numpy())) if len(found) else [], dtype="float64")

    # All measures are bounded, so scores of three decimals have few values, however many documents there are.
    counts = rows.groupBy(F.round(score("measured"), 3).alias("score")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 0).alias("bad"))
    scores, n, bad = np.array(counts.orderBy("score").collect(), dtype=float).T
    last = np.cumsum(n) - 0.5
    ranking.threshold = float(np.interp(bad.sum(), np.stack([last - n + 1, last], axis=1).ravel(), np.repeat(scores, 2)))
    return ranking


def score_quality(docs: DataFrame, ranking: QualityRanking, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the chance (0 to 1) to be preferred to a document at the threshold.

    An existing column with this name is replaced. Good documents have 0.5 or more.
    A missing text is scored like an empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranking)

    @F.pandas_udf("double")
    def judged(texts):
        import pandas as pd

        return pd.Series(sent.value.chances(np.array([measures(t) for t in texts]).reshape(len(texts), -1)))

    return docs.withColumn("quality", judged(F.col(text_column).cast("string")))
