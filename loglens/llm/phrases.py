"""Find the phrases of a corpus that occur more often than their parts suggest.

Phrases are counted by Toivonen's method. A part of the documents proposes
frequent phrases. One pass over all documents then counts these proposals exactly,
and with them their negative border: phrases that were not proposed though all
shorter phrases in them were. If some of the border turn out to be frequent,
longer ones around them may be too. All pairs of frequent words have been counted
by then, so one more pass over the phrases made of frequent pairs leaves none out.

The border is large and hardly ever frequent, so its phrases are counted under
short keys; those that reach the limit are counted again by name. Tasks know the
proposals as a Bloom filter of bounded size. What keys or filter confuse is
merely counted once more; only exact counts decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.line_dedup import BloomFilter
from loglens.sources.output import written

#: One document in so many proposes phrases. They need this part of the count that
#: a frequent phrase has in such a sample, so that few frequent ones are missed.
SAMPLE_EVERY = 8
SAMPLE_CAUTION = 0.3

#: Bits of the filter for each phrase of one length that can be frequent, and at most.
BITS_PER_PHRASE = 16
MOST_BITS = 2**28

_CHUNK = 2**20  # bytes of text whose words are numbered together
_SEGMENT = 2**18  # bytes of the filter
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, key bigint, n bigint"

_BREAK = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")

#: Maps bytes of UTF-8 text so that blanks part words and line feeds part pieces.
_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else 0x0A if c in b".,;:!?\n\x0b\x0c\r" else 0x20 if c == 0x09 else c for c in range(256)
)


def tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of the piece that each lies in."""
    data = b"\n".join(texts).translate(_BYTES)
    raw = np.frombuffer(data, np.uint8)
    blank = (raw == 0x0A) | (raw == 0x20)
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return pa.array([], pa.string()), starts
    whole = pa.array([data.strip(b" \n")], pa.binary()).cast(pa.string())
    return pc.ascii_split_whitespace(whole).flatten(), np.searchsorted(np.flatnonzero(raw == 0x0A), starts).astype(np.int32)


def cut(text: bytes, most: int) -> Iterator[bytes]:
    """A long text in parts of about ``most`` bytes, cut where pieces end."""
    start = 0
    while len(text) - start > most:
        end = _BREAK.search(text, start + most)
        if not end:
            break
        yield text[start : end.start()]
        start = end.end()
    yield text[start:]


def _keys(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """48-bit keys of phrases, from the hashes of their first words, their second ones and so on.

    Short keys make small shuffles; what they confuse is counted by name later.
    """
    key = np.full(len(words[0]), xxhash.xxh64_intdigest(lang), np.uint64)
    for hashes in words:
        key = (key ^ (key >> np.uint64(29))) * _FACTOR + hashes
    return key >> np.uint64(16)


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


@dataclass
class Pass:
    """What a pass over texts counts: phrases of ``shortest`` to ``longest`` words.

    All phrases of up to ``judged`` words in them have to be ``known``, but those of
    the ``border``, in which only the shorter ones are. All are counted by key, or if
    ``named``, known ones by name. An earlier pass with a border has named the phrases
    that are ``counted``, and judged all phrases around them.
    """

    known: BloomFilter
    judged: int
    longest: int
    shortest: int = 2
    named: bool = True
    border: bool = False
    counted: BloomFilter | None = None

    def counts(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """The phrases of each length, with their counts."""
        words, pieces = tokens(texts)
        coded = words.dictionary_encode()
        ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        hashes = _hashes(coded.dictionary)
        keys = _keys(lang, [hashes])
        fit = self.known.known(keys)[ids]
        old = self.counted.known(keys)[ids] if self.counted else np.zeros(len(ids), bool)
        codes = ids
        for size in range(2, self.longest + 1):
            at = np.flatnonzero(fit[:-1] & fit[1:] & (pieces[: 1 - size] == pieces[size - 1 :])) if len(ids) >= size else ()
            if not len(at):
                return
            _, first, inverse, n = np.unique(
                codes[at] * len(hashes) + ids[at + size - 1], return_index=True, return_inverse=True, return_counts=True
            )
            first = at[first]
            keys = _keys(lang, [hashes[ids[first + i]] for i in range(size)])
            settled = old[first] & old[first + 1]
            known = self.known.known(keys) | (~settled & (size > self.judged))
            before = settled & self.counted.known(keys) if self.counted else settled
            if size >= self.shortest:
                named = known & ~before if self.named else np.zeros(len(keys), bool)
                if named.any():
                    phrases = [words.take(pa.array(first[named] + i)) for i in range(size)]
                    yield _rows(lang, pc.binary_join_element_wise(*phrases, " "), keys[named], n[named])
                others = ~known if self.named else known
                if others.any() and (self.border or not self.named):
                    yield _rows(None, pa.nulls(int(others.sum())), keys[others], n[others])
            codes, fit, old = np.zeros(len(fit) - 1, np.int64), np.zeros(len(fit) - 1, bool), np.zeros(len(fit) - 1, bool)
            codes[at], fit[at], old[at] = inverse, known[inverse], before[inverse]


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, texts) of bounded size."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            part, size = [], 0
            for at in np.flatnonzero(langs.indices.to_numpy() == number).tolist():
                for text in cut(batch["text"][at].as_buffer().to_pybytes(), _CHUNK):
                    part.append(text)
                    size += len(text)
                    if size >= _CHUNK:
                        yield lang, part
                        part, size = [], 0
            if part:
                yield lang, part


def _rows(lang: str | None, phrases: pa.Array, keys: np.ndarray | None, n: Iterable[int]) -> pa.RecordBatch:
    keys = pa.nulls(len(phrases), pa.int64()) if keys is None else pa.array(keys.view(np.int64))
    columns = [pa.array([lang] * len(phrases), pa.string()), phrases.cast(pa.string()), keys, pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "key", "n"])


def _summed(counts: DataFrame, least: int) -> DataFrame:
    """Counts of all tasks added up, without phrases below ``least``."""
    summed = counts.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
    return written(summed.where((F.col("n") >= least) | (F.col("phrase").isNull() & F.col("key").isNull())), "phrases")


def word_counts(texts: DataFrame, least: int) -> DataFrame:
    """All words found ``least`` times; a row without phrase and key counts all words of a language."""

    def with_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                rows = batch.filter(pc.and_(pc.equal(batch["lang"], lang), pc.is_valid(batch["phrase"])))
                yield _rows(lang, rows["phrase"], _keys(lang, [_hashes(rows["phrase"])]), rows["n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _by_language(batches):
            found = tokens(part)[0].value_counts()
            words, n = found.field("values"), found.field("counts")
            yield _rows(lang, words, None, n)
            yield _rows(lang, pa.nulls(1), None, [pc.sum(n).as_py() or 0])

    found = _summed(texts.mapInArrow(count, _COUNTS), least)
    # As a table, so that no later task needs two Python workers at once.
    return written(found.where("phrase IS NULL").unionByName(found.mapInArrow(with_keys, _COUNTS)), "phrases")


def _filter_of(phrases: DataFrame, bits: int, others: BloomFilter | None = None) -> BloomFilter:
    """A filter that knows the phrases and what ``others`` knows, merged from those of all tasks."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BloomFilter(bits)
        for batch in batches:
            found.add(batch["key"].to_numpy(zero_copy_only=False).view(np.uint64))
        parts = {at: found.data[at : at + _SEGMENT] for at in range(0, bits // 8, _SEGMENT)}
        parts = {at: part.tobytes() for at, part in parts.items() if part.any()}
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(parts.values(), pa.binary())], names=["at", "data"])

    def merge(key: tuple[pa.Scalar], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.uint8(0)
        for part in parts:
            for value in part["data"]:
                merged = merged | np.frombuffer(value.as_buffer(), np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([merged.tobytes()], pa.binary())], names=["at", "data"])

    whole = others.data.copy() if others else np.zeros(bits // 8, np.uint8)
    filled = phrases.where("key IS NOT NULL").select("key").mapInArrow(fill, "at bigint, data binary")
    for row in filled.groupBy("at").applyInArrow(merge, "at bigint, data binary").toLocalIterator():
        whole[row["at"] : row["at"] + len(row["data"])] |= np.frombuffer(row["data"], np.uint8)
    return BloomFilter(bits, whole.tobytes())


def frequent_phrases(texts: DataFrame, least: int = 100, longest: int = 5, sample_every: int = SAMPLE_EVERY) -> DataFrame:
    """``lang, phrase, n``: every phrase of up to ``longest`` words that occurs ``least`` times in a language.

    ``texts`` has the columns ``lang`` and ``text``, neither of them null. The
    phrase NULL counts all words of a language.
    """

    def counts(rows: DataFrame, least: int, phrases: Pass) -> DataFrame:
        sent = texts.sparkSession.sparkContext.broadcast(phrases)

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, part in _by_language(batches):
                yield from sent.value.counts(lang, part)

        return _summed(rows.mapInArrow(count, _COUNTS), least)

    words = word_counts(texts, least)
    total = words.where("key IS NULL").agg(F.sum("n")).first()[0] or 0
    # No more phrases of one length than this can be frequent.
    most = total // least + 1
    bits = min(MOST_BITS, 1 << max(16, int(most * BITS_PER_PHRASE - 1).bit_length()))
    known = _filter_of(words, bits)

    sample = texts.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(sample_every)) == 0)
    enough = max(2, round(SAMPLE_CAUTION * least / sample_every))
    known = _filter_of(counts(sample, enough, Pass(known, 1, 2, named=False)), bits, known)
    known = _filter_of(counts(sample, enough, Pass(known, 2, longest, 3, named=False)), bits, known)

    counted = counts(texts, least, Pass(known, longest, longest, border=True))
    found = words.unionByName(counted.where("phrase IS NOT NULL"))
    missed = counted.where("phrase IS NULL")
    if not missed.isEmpty():
        found = found.unionByName(counts(texts, least, Pass(_filter_of(missed, bits, known), 2, longest, counted=known)))
    return found.select("lang", "phrase", "n")


def _parts(words: Column, shortest: int) -> Column:
    """All phrases inside a longer one, given as words."""
    starts = F.sequence(F.lit(1), F.size(words))
    sizes = F.sequence(F.lit(shortest), F.size(words) - 1)
    inside = F.transform(starts, lambda i: F.transform(
        F.filter(sizes, lambda n: i + n - 1 <= F.size(words)), lambda n: F.array_join(F.slice(words, i, n), " ")
    ))
    return F.array_distinct(F.flatten(inside))


def cohesion(a: str, n: str, l: str, r: str) -> Column:
    """1000 * a * n / (l * r), rounded down. The products outgrow 64 bits, so they are decimals of 38 digits."""
    a, n, l, r = (f"CAST({c} AS DECIMAL(18, 0))" for c in (a, n, l, r))
    return F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, inside_share: int = 100, text_column: str = "text",
    lang_column: str = "lang", sample_every: int = SAMPLE_EVERY,
) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases that stick together.

    Texts are lower-cased (A-Z only) and cut into pieces at ``.,;:!?`` and line
    breaks; blanks and tabs part words. A phrase has 2 to ``longest`` words of one
    piece and occurs ``least`` times in its language (a missing one is ``und``).
    ``a`` is its count, ``n`` that of all words. It is cut in two where 1000 * a * n /
    (l * r), rounded down, is least, with ``l`` and ``r`` the counts of the two parts;
    of equal cuts, the first counts. A phrase is left out if a longer frequent one
    around it has ``inside_share`` percent of its occurrences. Missing and empty
    texts have no words; copies of a text all count; no documents give no rows.
    """
    texts = docs.select(
        F.coalesce(docs[lang_column].cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"),
    )
    counts = frequent_phrases(texts, least, longest, sample_every)
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    counts = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(_parts(F.col("words"), 2)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.expr(f"around IS NULL OR 100 * around < {int(inside_share)} * a"))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", cohesion("a", "total", "l", "r"))
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", F.col("total").alias("n"))).alias("cut"))
    return best.select("lang", "phrase", *[F.col("cut")[c].alias(c) for c in ("a", "l", "r", "n", "score")])
