"""Phrases and their counts against a plain Python count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loglens.llm import phrases, queries

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, least, longest):
    """(lang, phrase) -> a, l, r, n, score."""
    counts, totals, found = defaultdict(Counter), Counter(), {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], a)
        for p, a in often.items():
            if around[p] < a:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found[lang, " ".join(p)] = (a, count[p[:k]], count[p[k:]], totals[lang], score)
    return found


@pytest.fixture(scope="module")
def rows():
    """Invented texts with odd characters, missing languages, and phrases that a single document repeats."""
    draw = random.Random(4)
    words = ["a", "b", "C", "dé", "é漢", "\x1c", "\x00z", "e-f"]
    parts = [" ", " ", " ", "  ", "\t", ". ", "\n"]
    texts = ["".join(draw.choice(words) + draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    odd = [("en", None), ("en", ""), (None, None), ("de", "q r s t u v " * 50), ("fr", "x " * 50_000)]
    return [(draw.choice(["en", "de", None, "und"]), t) for t in texts] + odd


@pytest.mark.parametrize("least, sample_every, bits", [(5, 8, 2**28), (20, 8, 2**28), (20, 10**6, 2**28), (20, 8, 2**9)])
def test_collocations(spark, rows, least, sample_every, bits, monkeypatch):
    """Also without any sampled document, when the border alone has to lead to all phrases, and with far too small a filter."""
    monkeypatch.setattr(phrases, "MOST_BITS", bits)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = phrases.collocations(docs, least, 5, sample_every=sample_every)
    assert {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found.collect()} == plain_collocations(rows, least, 5)


def test_long_texts_are_cut_where_pieces_end():
    text = b"a b. c d e f g h, i;j k"
    assert list(phrases.cut(text, 6)) == [b"a b. c d e f g h", b" i;j k"]
    assert list(phrases.cut(text, 100)) == [text] and list(phrases.cut(b"a b c d", 2)) == [b"a b c d"]


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_products_beyond_64_bits(spark):
    """Made-up counts of a huge corpus."""
    a, n, left, right = 3 * 10**12, 9 * 10**14, 4 * 10**12, 5 * 10**12
    row = spark.createDataFrame([(a, n, left, right)], "a bigint, n bigint, l bigint, r bigint").select(phrases.cohesion("a", "n", "l", "r"))
    assert row.first()[0] == 1000 * a * n // (left * right)


def test_ranks(spark, rows, tmp_path):
    texts = [(i, *r) for i, r in enumerate(rows * 8)]
    spark.createDataFrame(texts, "doc_id bigint, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.phrase_collocations(spark, str(tmp_path)).collect()
    plain = defaultdict(list)
    for (lang, phrase), (a, left, right, n, score) in plain_collocations(rows * 8, 100, 5).items():
        plain[lang].append((-score, -a, phrase.encode(), left, right, n))
    wanted = {(lang, i): row for lang, ranked in plain.items() for i, row in enumerate(sorted(ranked)[:2000], 1)}
    assert {(r["lang"], r["rank"]): (-r["score"], -r["a"], r["phrase"].encode(), r["l"], r["r"], r["n"]) for r in found} == wanted
