"""Score documents for toxicity with a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words and word beginnings
that are far more frequent in documents labelled toxic mark the toxic words of
those documents; on these labelled words the field is trained. It reads a text
as a chain of words that are toxic or not. Forward-backward gives each word's
probability of being toxic; their sums decide on the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import id_and_text, words

#: Labelled documents to learn from at most; longer texts are left to the scoring.
SAMPLE = 4000
SAMPLE_CHARACTERS = 50_000

_BEGINNINGS = range(4, 9)
_SPAN = 32  # words of a training chain
_CHAINS = 8000  # training chains at most, taken evenly from the sample
_FAR = 64  # after so many neutral words the chain has forgotten what came before


def features(word: bytes) -> list[str]:
    """The word itself and its beginnings of 4 to 8 characters."""
    text = word.decode("utf-8", "replace")
    return [f"={text}", *(text[:n] for n in _BEGINNINGS if n <= len(text))]


def telling_features(toxic: list[set[bytes]], clean: list[set[bytes]], surprise: float = 9.0) -> list[str]:
    """Features that are too frequent in the toxic documents to be there by chance.

    Compares the number of toxic documents that hold a feature with the number to
    expect at its rate in clean ones, as the log-likelihood ratio of two Poisson
    rates. Rates below 20 times the clean one never count.
    """
    counts = Counter(chain.from_iterable({f for w in d for f in features(w)} for d in toxic))
    counts = {f: n for f, n in counts.items() if n > 1}
    told = {w: [f for f in features(w) if f in counts] for w in set().union(*clean)}
    others = Counter(f for d in clean for f in set(chain.from_iterable(told[w] for w in d)))
    rate = len(toxic) / (len(clean) + 1)
    expected = {f: (others[f] + 1) * rate for f in counts}
    likelihood = {f: n * math.log(n / expected[f]) - n + expected[f] for f, n in counts.items()}
    return sorted(f for f, n in counts.items() if likelihood[f] > surprise and n >= 20 * others[f] * rate and n > expected[f])


@dataclass
class ToxicWords:
    """A two-state chain over words: state 1 is toxic.

    ``weights`` holds the evidence of each telling feature for state 1, ``bias``
    that of any word, ``moves`` the score of each pair of neighbouring states.
    ``judge`` turns the sum and the maximum of the words' probabilities into the
    document's score.
    """

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    judge: tuple[float, float, float] = (-4.0, 4.0, 4.0)
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        step = np.exp(self.moves + np.array([0.0, self.bias]))
        self.steps = [np.eye(2)]
        for _ in range(_FAR):
            power = self.steps[-1] @ step
            self.steps.append(power / power.sum())

    def evidence(self, word: bytes) -> float:
        """The summed weights of the word's features; 0 for most words."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def toxic_words(self, text: list[bytes]) -> list[tuple[int, float]]:
        """(position, probability of being toxic) of all words with evidence.

        Words without evidence all move the chain alike, so a run of them is one
        power of the same matrix.
        """
        evidence = self.evidence
        at = [i for i, w in enumerate(text) if evidence(w)]
        if not at:
            return []
        gain = [np.array([1.0, math.exp(min(50.0, evidence(text[i])))]) for i in at]
        gaps = [b - a for a, b in zip([-1, *at], [*at, len(text)])]
        forward, state = [], np.array([1.0, 0.0])
        for gap, g in zip(gaps, gain):
            state = state @ self.steps[min(gap, _FAR)] * g
            state = state / state.sum()
            forward.append(state)
        found, state = [], self.steps[min(gaps[-1] - 1, _FAR)] @ np.ones(2)
        for i in range(len(at) - 1, -1, -1):
            both = forward[i] * state
            found.append((at[i], float(both[1] / both.sum())))
            state = self.steps[min(gaps[i], _FAR)] @ (gain[i] * state)
            state = state / state.sum()
        return found[::-1]

    def score(self, toxic: list[tuple[int, float]]) -> float:
        """The document's score, from 0 to 1."""
        base, total, most = self.judge
        z = base + total * math.log1p(sum(p for _, p in toxic)) + most * max((p for _, p in toxic), default=0.0)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))


def _train_chain(chains: np.ndarray, labels: np.ndarray, n_features: int, rounds: int = 60) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and moves that make the labels of the chains most likely (Adam, L2 penalty).

    ``chains`` holds feature numbers by chain, word and slot, 0 for none.
    """
    n, length = labels.shape
    values = np.zeros(n_features + 1 + 1 + 4)
    values[n_features + 1] = -3.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, rounds + 1):
        weights, bias, moves = values[: n_features + 1], values[n_features + 1], values[n_features + 2 :].reshape(2, 2)
        score = np.stack([np.zeros((n, length)), weights[chains].sum(axis=2) + bias], axis=2)
        forward, backward = np.empty_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for i in range(1, length):
            forward[:, i] = np.logaddexp.reduce(forward[:, i - 1, :, None] + moves, axis=1) + score[:, i]
            j = length - 1 - i
            backward[:, j] = np.logaddexp.reduce(moves + (score[:, j + 1] + backward[:, j + 1])[:, None, :], axis=2)
        norm = np.logaddexp.reduce(forward[:, -1], axis=1)
        toxic = np.exp(forward[..., 1] + backward[..., 1] - norm[:, None])
        pairs = np.exp(
            forward[:, :-1, :, None] + moves + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        ).sum(axis=(0, 1))
        real = np.bincount((labels[:, :-1] * 2 + labels[:, 1:]).ravel(), minlength=4).reshape(2, 2)
        off = toxic - labels
        by_feature = np.bincount(chains.ravel(), np.repeat(off.ravel(), chains.shape[2]), n_features + 1)
        slope = np.concatenate([by_feature, [off.sum()], (pairs - real).ravel()]) / n + 1e-4 * values
        slope[0] = 0.0
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values -= 0.3 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return values[: n_features + 1], float(values[n_features + 1]), values[n_features + 2 :].reshape(2, 2)


def _train_judge(found: list[list[tuple[int, float]]], toxic: np.ndarray) -> tuple[float, float, float]:
    """A logistic regression of the documents' labels on what the chain finds in them."""
    chances = [[p for _, p in f] for f in found]
    x = np.array([[1.0, math.log1p(sum(p)), max(p, default=0.0)] for p in chances])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - toxic) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(w.tolist())


def train(labelled: Iterable[tuple[str, int]]) -> ToxicWords:
    """A model from (text, 1 for toxic or 0) pairs. Without any toxic text it finds nothing."""
    numbers: dict[bytes, int] = {}
    texts, toxic = [], []
    for text, label in labelled:
        texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words(text)], np.int32))
        toxic.append(label)
    known = list(numbers)
    sets = [{known[i] for i in np.unique(t).tolist()} for t in texts]
    telling = telling_features([s for s, y in zip(sets, toxic) if y], [s for s, y in zip(sets, toxic) if not y])
    if not telling:
        return ToxicWords()
    places = {f: i for i, f in enumerate(telling, 1)}
    table = np.zeros((len(known) + 1, len(_BEGINNINGS) + 1), np.int32)  # the last row fills up short chains
    for i, word in enumerate(known):
        for slot, feature in enumerate(features(word)):
            table[i, slot] = places.get(feature, 0)
    chains, labels = [], []
    for text, label in zip(texts, toxic):
        parts = np.pad(text, (0, -len(text) % _SPAN), constant_values=len(known)).reshape(-1, _SPAN)
        found = table[parts]
        told = found.any(axis=2)
        used = told.any(axis=1)
        used[:1] = True
        chains.append(found[used])
        labels.append((told & bool(label))[used])
    chains, labels = np.concatenate(chains), np.concatenate(labels).astype(np.int64)
    every = -(-len(chains) // _CHAINS)
    weights, bias, moves = _train_chain(chains[::every], labels[::every], len(telling))
    model = ToxicWords({f: float(weights[i]) for f, i in places.items()}, bias, moves)
    model.judge = _train_judge([model.toxic_words([known[i] for i in t.tolist()]) for t in texts], np.array(toxic))
    return model


def train_on(docs: DataFrame, labels: DataFrame, usable: Callable[[Column], Column] | None = None, sample: int = SAMPLE) -> ToxicWords:
    """A model from the documents that ``labels`` (doc_id, toxic) covers.

    Learns from at most ``sample`` documents, picked by a hash of their ids among
    those whose id is ``usable`` and whose text has at most 50,000 characters. An
    id that is labelled both ways counts as toxic.
    """
    known = labels.where(labels["toxic"].isin(0, 1) & labels["doc_id"].isNotNull())
    known = known.where(usable(F.col("doc_id"))) if usable else known
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(sample)
    texts = id_and_text(docs).where(F.length("text") <= SAMPLE_CHARACTERS).join(F.broadcast(picked), "doc_id")
    rows = texts.orderBy("doc_id", "text").limit(sample).select("text", "toxic").toLocalIterator()
    return train((r["text"], r["toxic"]) for r in rows)


def score_toxicity(docs: DataFrame, model: ToxicWords, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_words``, the positions of words more likely toxic than not.

    Existing columns with these names are replaced. Missing and empty texts have no toxic words.
    """
    docs = docs.drop("toxicity", "toxic_words")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<toxicity:double,toxic_words:array<int>>")
    def judged(texts):
        import pandas as pd

        found = [sent.value.toxic_words(words(t or "")) for t in texts]
        return pd.DataFrame({"toxicity": [sent.value.score(f) for f in found], "toxic_words": [[i for i, p in f if p > 0.5] for f in found]})

    return docs.withColumn("__judged", judged(F.col(text_column).cast("string"))).select(*[docs[c] for c in docs.columns], "__judged.*")
