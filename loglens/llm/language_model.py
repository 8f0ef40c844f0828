"""Log-probabilities of texts from a log-bilinear language model.

The model predicts a word from the two before it: their vectors, each multiplied
by its place's matrix, add up to a predicted vector, and the words' own vectors
are compared with it. It knows the most frequent words of the corpus, more of
them the larger the corpus is; all others count as one word and divide its share
by their smoothed frequency. Words of like frequency form a group. The model
predicts first the group, then the word in it, which keeps normalised scores
cheap. Noise-contrastive estimation trains both steps: what the corpus holds is
told apart from what is drawn by frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import blocks
from loglens.llm.common import LAST_ID
from loglens.sources.output import written

LEAST_WORDS = 254  # that the model knows, if the corpus has them
BLOCK_BYTES = 8 * 2**20

_END = b"\n"  # no word holds white space
_VECTOR = 24
_NOISE = 8  # for each example, of groups and of words
_TEAM = 32  # examples that share their noise, at most
_BATCH = 4096
_LEAST_STEPS = 25  # in each pass, for each chunk of texts
_CHUNK = 2**23
_PART = 2**17  # tokens scored at once
_CACHED = 2**11  # of them, those whose scores the processor's cache holds
_SLICE = 2**15  # parameters of the tasks' models that are averaged together


def _hashes(words: Iterable[bytes | str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens' hashes, each token's place among them, and the texts' numbers of tokens.

    Tokens are the words between ASCII white space with A-Z lower-cased, then the end.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    found, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    # White space at either end of a text leaves an empty word.
    full = pc.greater(pc.binary_length(found), 0)
    words = found.filter(full).dictionary_encode()
    sizes = np.bincount(text[full.to_numpy(zero_copy_only=False)], minlength=len(texts)) + 1
    place = np.zeros(sizes.sum(), np.int64)
    inner = np.ones(len(place), bool)
    inner[np.cumsum(sizes) - 1] = False
    place[inner] = words.indices.to_numpy() + 1
    return np.concatenate([_hashes([_END]), _hashes(words.dictionary.to_numpy(zero_copy_only=False))]), place, sizes


@dataclass
class LogBilinear:
    """Word 0 stands for all unknown words and is a group of its own.

    ``known`` holds the ascending hashes of the others and ``numbers`` their words,
    which are numbered by falling frequency.
    """

    known: np.ndarray
    numbers: np.ndarray
    inputs: np.ndarray
    places: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, hashes: np.ndarray) -> LogBilinear:
        """An untrained model of the words with these hashes, the most frequent first."""
        draw, n, order = np.random.default_rng(0), len(hashes) + 1, np.argsort(hashes)
        n_groups = 1 + math.ceil(len(hashes) / cls._group_size(n))

        def vectors(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.1, shape).astype(np.float32)

        places = np.stack([np.eye(_VECTOR, dtype=np.float32)] * 2)
        biases = np.zeros(n_groups, np.float32), np.zeros(n, np.float32)
        return cls(hashes[order], order + 1, vectors(n, _VECTOR), places, vectors(n_groups, _VECTOR), biases[0], vectors(n, _VECTOR), biases[1])

    @staticmethod
    def _group_size(n: int) -> int:
        return math.isqrt(n - 1) + 1

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.places, self.groups, self.group_bias, self.outputs, self.bias]

    def words(self, hashes: np.ndarray) -> np.ndarray:
        return blocks.looked_up(hashes, self.known, self.numbers)

    def group(self, words: np.ndarray) -> np.ndarray:
        return (words + self._group_size(len(self.bias)) - 1) // self._group_size(len(self.bias))

    def contexts(self, words: np.ndarray) -> np.ndarray:
        """For each token, the number of the two words before it; texts begin after two ends."""
        end = int(self.words(_hashes([_END]))[0])
        near = np.concatenate([[end], words[:-1]])[: len(words)]
        far = np.where(near == end, end, np.concatenate([[end], near[:-1]])[: len(words)])
        return far * len(self.bias) + near

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        far, near = np.divmod(contexts, len(self.bias))
        return self.inputs.take(far, 0) @ self.places[0] + self.inputs.take(near, 0) @ self.places[1]

    def log10(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Normalised log10 probabilities of the words, each in its context."""
        found, size = np.zeros(len(words)), self._group_size(len(self.bias))
        inputs = [self.inputs @ place for place in self.places]
        for a in range(0, len(words), _PART):
            word, far, near = words[a : a + _PART], *np.divmod(contexts[a : a + _PART], len(self.bias))
            vector = inputs[0].take(far, 0) + inputs[1].take(near, 0)
            group = self.group(word)
            shares = _log_shares(vector, self.groups, self.group_bias, group)
            order = np.argsort(group, kind="stable")
            ends = np.cumsum(np.bincount(group, minlength=len(self.groups)))
            for g in range(1, len(self.groups)):
                own, first = order[ends[g - 1] : ends[g]], 1 + (g - 1) * size
                if len(own):
                    rows = slice(first, first + size)
                    shares[own] += _log_shares(vector[own], self.outputs[rows], self.bias[rows], word[own] - first)
            found[a : a + _PART] = shares
        return found / np.log(10)

    def learn(self, words: np.ndarray, rate: float, seed: int, passes: int = 1) -> None:
        """Noise-contrastive estimation on tokens drawn from a sequence of texts.

        All ``passes`` together draw as many tokens as there are, or more.
        """
        draw, contexts = np.random.default_rng(seed), self.contexts(words)
        counts = np.bincount(words, minlength=len(self.bias)) + 1.0
        group_of = self.group(np.arange(len(counts)))
        in_group = np.bincount(group_of, counts)
        ends, group_ends = np.cumsum(counts), np.cumsum(in_group)
        last = np.cumsum(np.bincount(group_of)) - 1
        share, group_share = np.log(counts / in_group[group_of]), np.log(in_group / in_group.sum())
        if not self.group_bias.any():
            self.bias += share.astype(np.float32)
            self.group_bias += group_share.astype(np.float32)
        noise, group_noise = ((np.log(_NOISE) + s).astype(np.float32) for s in (share, group_share))
        squares = [np.full_like(p, 1e-6) for p in self.parameters]
        for _ in range(max(_LEAST_STEPS, math.ceil(len(words) / (_BATCH * passes)))):
            at = draw.integers(0, len(words), _BATCH)
            at = at[np.argsort(group_of[words[at]])]
            word, far, near = words[at], *np.divmod(contexts[at], len(self.bias))
            vector, group = self.predicted(contexts[at]), group_of[word]
            team, seat = _teams(np.zeros_like(group))
            false = np.searchsorted(group_ends, draw.random((team[-1] + 1, _NOISE)) * group_ends[-1], "right")
            false = np.minimum(false, len(in_group) - 1)
            slope = _contrasted(vector, group, team, seat, false, self.groups, self.group_bias, group_noise, squares[2:4], rate)
            inner = np.searchsorted(group, 1)
            if inner < len(group):
                team, seat = _teams(group[inner:])
                own = group[inner:][seat == 0, None]
                false = np.searchsorted(ends, group_ends[own] - draw.random((len(own), _NOISE)) * in_group[own], "right")
                false = np.minimum(false, last[own])
                slope[inner:] += _contrasted(vector[inner:], word[inner:], team, seat, false, self.outputs, self.bias, noise, squares[4:], rate)
            places = np.stack([self.inputs.take(far, 0).T @ slope, self.inputs.take(near, 0).T @ slope]) / _BATCH
            inputs = np.concatenate([slope @ self.places[0].T, slope @ self.places[1].T])
            _descend([self.inputs], squares[:1], np.concatenate([far, near]), [inputs], rate)
            squares[1] += places**2
            self.places -= rate * places / np.sqrt(squares[1])


def _log_shares(vectors: np.ndarray, outputs: np.ndarray, bias: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The logarithm of the right output's share among all, for each vector."""
    shares = np.empty(len(right))
    for a in range(0, len(right), _CACHED):
        # One column per vector, as sums over columns are the faster ones.
        scores = outputs @ vectors[a : a + _CACHED].T + bias[:, None]
        scores -= scores.max(axis=0)
        own = scores[right[a : a + _CACHED], np.arange(scores.shape[1])].astype(np.float64)
        shares[a : a + _CACHED] = own - np.log(np.exp(scores, out=scores).sum(axis=0))
    return shares


def _teams(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Examples in order of group, dealt into teams of one group each: their teams and seats."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups)))
    seat = place % _TEAM
    return np.cumsum(seat == 0) - 1, seat


def _contrasted(
    vector: np.ndarray, right: np.ndarray, team: np.ndarray, seat: np.ndarray, false: np.ndarray,
    outputs: np.ndarray, bias: np.ndarray, log_noise: np.ndarray, squares: list[np.ndarray], rate: float,
) -> np.ndarray:
    """Tell each example's right output from the noise of its team; returns the slope for the vectors.

    A team shares its noise, so matrix products do the work of many look-ups.
    """
    seats = np.zeros((len(false), _TEAM, vector.shape[1]), np.float32)
    seats[team, seat] = vector
    taken = np.zeros((len(false), _TEAM, 1), np.float32)
    taken[team, seat] = 1
    offset, noise, own = bias - log_noise, outputs.take(false, 0), outputs.take(right, 0)
    off = taken / (1 + np.exp(-(seats @ noise.transpose(0, 2, 1) + offset[false][:, None])))
    miss = (1 / (1 + np.exp(-(np.einsum("ij,ij->i", own, vector) + offset[right]))) - 1)[:, None]
    slope = (off @ noise)[team, seat] + miss * own
    rows = np.concatenate([right, false.ravel()])
    pulls = np.concatenate([miss * vector, (off.transpose(0, 2, 1) @ seats).reshape(-1, vector.shape[1])])
    shifts = np.concatenate([miss, off.sum(axis=1).reshape(-1, 1)])
    _descend([outputs, bias[:, None]], [squares[0], squares[1][:, None]], rows, [pulls, shifts], rate)
    return slope


def _descend(tables: list[np.ndarray], squares: list[np.ndarray], rows: np.ndarray, slopes: list[np.ndarray], rate: float) -> None:
    """One step of adaptive gradient descent for the rows that have slopes, in each table."""
    order = np.argsort(rows)
    ranked, new = rows.take(order), np.ones(len(rows), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    touched, place = ranked[new], np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    for table, square, slope in zip(tables, squares, slopes):
        width = table.shape[1]
        cells = (place[:, None] * width + np.arange(width)).ravel()
        step = (np.bincount(cells, slope.ravel()) / _BATCH).astype(np.float32).reshape(-1, width)
        total = square.take(touched, 0) + step * step
        square[touched] = total
        table[touched] = table.take(touched, 0) - np.float32(rate) * step / np.sqrt(total)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Texts in arrays of a few megabytes."""
    texts, size = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for part in blocks.slices(sizes, _CHUNK):
            texts.append(batch["text"][part])
            size += sizes[part].sum()
            if size > _CHUNK // 2:
                yield pa.concat_arrays(texts)
                texts, size = [], 0
    if texts:
        yield pa.concat_arrays(texts)


def _frequent_words(texts: DataFrame, most: int | None) -> np.ndarray:
    """Hashes of the end and of the ``most`` frequent words, the most frequent first.

    By default, these are as many as the square root of the number of tokens.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunks(batches):
            hashes, place, _ = _encoded(texts)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.bincount(place))], names=["word", "n"])

    end = _hashes([_END])
    counts = texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts.where(F.col("word") != int(end.view(np.int64)[0])), "word-counts")
    least, found = 1, 0
    sizes = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    most = most or max(LEAST_WORDS, math.isqrt(sum(n * words for n, words in sizes)))
    for least, words in sizes:
        found += words
        if found >= most:
            break
    top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()
    return np.concatenate([end, top["word"].to_numpy().astype(np.int64).view(np.uint64)])


def _averaged(parts: pa.Table) -> pa.Table:
    """One slice of the tasks' models, averaged by their numbers of tokens."""
    weights = parts["weight"].to_numpy()
    total = sum(w * np.frombuffer(data.as_buffer(), np.float32).astype(np.float64) for w, data in zip(weights, parts["data"]))
    return pa.table([parts["slice"][:1], pa.array([(total / weights.sum()).astype(np.float32).tobytes()], pa.binary())], names=["slice", "data"])


def train(docs: DataFrame, frequent_words: int | None = None, passes: int = 4, text_column: str = "text") -> LogBilinear:
    """A model of all texts in ``docs``.

    The tasks number the words of their texts. In each pass they train copies of
    the model on them, whose average, weighted by tokens, starts the next pass.
    """
    texts = docs.select(F.coalesce(docs[text_column], F.lit("")).alias("text"))
    spark = docs.sparkSession
    model = LogBilinear.new(_frequent_words(texts, frequent_words))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunks(batches):
            hashes, place, _ = _encoded(texts)
            numbered = pa.array(sent.value.words(hashes)[place].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(numbered)], numbered)], names=["words"])

    sent = spark.sparkContext.broadcast(model)
    numbered = written(texts.mapInArrow(number, "words array<int>"), "numbered-words")
    for step in range(passes):
        sent = spark.sparkContext.broadcast(model)

        def learn(batches: Iterable[pa.RecordBatch], sent=sent, step=step) -> Iterator[pa.RecordBatch]:
            total, weight = 0.0, 0
            for words in (row.values.to_numpy().astype(np.int64) for batch in batches for row in batch["words"]):
                start = sent.value
                own = LogBilinear(start.known, start.numbers, *(p.copy() for p in start.parameters))
                own.learn(words, 0.15 / (1 + step), step, passes)
                total = total + np.concatenate([p.ravel() for p in own.parameters]).astype(np.float64) * len(words)
                weight += len(words)
            if weight:
                mean = (total / weight).astype(np.float32)
                data = [mean[a : a + _SLICE].tobytes() for a in range(0, len(mean), _SLICE)]
                columns = [pa.array(range(len(data)), pa.int64()), pa.array([weight] * len(data), pa.int64()), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "weight", "data"])

        learnt = numbered.mapInArrow(learn, "slice bigint, weight bigint, data binary")
        slices = learnt.groupBy("slice").applyInArrow(_averaged, "slice bigint, data binary").collect()
        if not slices:
            break
        mean = np.frombuffer(b"".join(r["data"] for r in sorted(slices, key=lambda r: r["slice"])), np.float32)
        parts = np.split(mean, np.cumsum([p.size for p in model.parameters])[:-1])
        model = LogBilinear(model.known, model.numbers, *(v.reshape(p.shape) for v, p in zip(parts, model.parameters)))
    return model


def score_texts(
    docs: DataFrame, model: LogBilinear, training: str = "training", block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over a text's tokens, where
    c is the token's count in the documents whose column ``training`` is true, N
    the sum and V the number of all counts. ``score`` is the model's log10
    probability of the text; unknown words divide the share of word 0 in the
    same way. A missing text is an empty one and has one token, its end.
    """
    flagged = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), docs[training].alias("training"))
    rows, n_blocks = blocks.in_blocks(flagged, block_bytes, "doc_id", "text", "training")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def count(block: pa.Table) -> pa.Table:
        hashes, place, sizes = _encoded(block["text"].combine_chunks())
        used = np.repeat(block["training"].to_numpy(), sizes)
        counts = np.bincount(place[used], minlength=len(hashes))
        order = np.argsort(hashes)
        return blocks.summary(block["block"][0].as_py(), hashes[order], counts[order], n_blocks)

    def total(sent_keys: pa.Table) -> pa.Table:
        keys, totals, _ = blocks.summed(sent_keys)
        known, other = totals > 0, sent.value.words(keys) == 0
        figures = [totals.sum(), known.sum(), totals[other].sum(), (known & other).sum()]
        return pa.table([pa.array([int(f)]) for f in figures], names=["n", "v", "n_other", "v_other"])

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        hashes, place, sizes = _encoded(block["text"].combine_chunks())
        counts = blocks.looked_up(hashes, *blocks.received(answered))
        known = sent.value.words(hashes)[place]
        share, text = np.log10(counts + 1.0), np.repeat(np.arange(len(sizes)), sizes)
        by_word = sent.value.log10(sent.value.contexts(known), known)
        added = partial(np.bincount, text, minlength=len(sizes))
        other = known == 0
        columns = [block["id"], sizes, added(weights=(counts > 0)[place]).astype(np.int64), added(weights=share[place]), added(weights=by_word + share[place] * other), added(weights=other)]
        return pa.table(columns, names=["id", "n_tokens", "n_known", "shares", "by_word", "others"])

    summaries = rows.groupBy("block").applyInArrow(count, blocks.SUMMARY)
    totals = summaries.groupBy("bucket").applyInArrow(total, "n bigint, v bigint, n_other bigint, v_other bigint")
    totals = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals.columns])
    scored = rows.groupBy("block").cogroup(blocks.answers(summaries).groupBy("block")).applyInArrow(
        score, "id bigint, n_tokens bigint, n_known bigint, shares double, by_word double, others double"
    )
    return scored.crossJoin(F.broadcast(totals)).select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        F.col("n").alias("train_tokens"),
        (F.col("shares") - F.col("n_tokens") * F.log10(F.col("n") + F.col("v") + 1)).alias("base_score"),
        (F.col("by_word") - F.col("others") * F.log10(F.col("n_other") + F.col("v_other") + 1)).alias("score"),
    )
