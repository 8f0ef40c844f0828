"""Scans, models, mixing and sharding against plain Python versions or stated properties."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import frame
from loglens.llm import decontamination, language_model, licenses, mixing, sharding, toxicity

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_words(text):
    return WORDS.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("text, end", [
    ("Licensed under the Apache License, Version 2.0.", 8), ("licensed under the apache license", 0),
    ("licensed under the apache licence", 0), ("licensed under an apache license", 0),
    ("licensed under the apache license version 2", 0), ("", 0),
    ("Licensed under the Apache License, Version 1.1", 0),
])
def test_templates_want_their_mandatory_wording(text, end):
    words = [w.encode() for w in plain_words(text)]
    assert licenses.Automaton(licenses.TEMPLATES["apache-2.0"]).match(words, 0)[0] == end


def test_replaceable_wording():
    automaton = licenses.Automaton("copyright <<holder:3>> all [[rights ]]reserved")

    def reads(text):
        return automaton.match(text.encode().split(), 0)[0] > 0

    assert reads("copyright a all reserved") and reads("copyright a b c all rights reserved")
    assert not reads("copyright all reserved") and not reads("copyright a b c d all reserved")


GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
CC = "This work is licensed under a Creative Commons Attribution 4.0 International License."


@pytest.mark.parametrize("text, label, old, new", [
    (GPL, "gpl-3.0-header", "version 3", "version 2"), (GPL, "gpl-3.0-header", "WITHOUT ANY", "WITH A"),
    (GPL.replace("version 3", "version 2"), "gpl-2.0-header", "version 2", "version 3"),
    (MIT, "mit-text", "sublicense, and/or sell", "and sublicense"), (MIT, "mit-text", "OTHER DEALINGS IN THE SOFTWARE", "SALE"),
    (CC, "cc-notice", "Attribution", "Contribution"), (CC, "cc-notice", "4.0", "9.0"),
    (CC.replace("Attribution", "Attribution-NonCommercial-ShareAlike"), "cc-notice", "NonCommercial", "Military"),
])
def test_published_notices_match_and_altered_ones_do_not(text, label, old, new):
    automaton = licenses.Automaton(licenses.TEMPLATES[label])

    def matches(text):
        words = [w.encode() for w in plain_words(text)]
        return any(automaton.match(words, at)[0] for at in range(len(words)))

    assert matches(text) and not matches(text.replace(old, new))


def test_licenses(spark):
    texts = ["Released under the MIT License. See MIT license", None, "", "mit  LICENSE's", "x " * 50_000 + "General Public\nLicense", "the mit"]
    got = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[(p.label, p.word) for p in r.phrases] for r in got] == [[("mit", 3), ("mit", 6)], [], [], [("mit", 0)], [("gpl", 50_000)], []]
    assert [n.label for n in got[0].notices] == ["mit-notice"] and got[0].score == 1.0 and got[1].score == 0.0
    assert [r.n_words for r in got] == [len(plain_words(t)) for t in texts]


@pytest.mark.parametrize("part_bytes", [2**20, 40])
def test_benchmark_hits(spark, docs, texts, ids, part_bytes):
    items = [(1, " ".join(plain_words(texts[40])[:25])), (10, "A"), (2, texts[50]), (2, texts[50]), (3, ""), (None, texts[60]), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = Counter()
    for i, text in zip(ids, texts):
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            known = plain_words(passage)
            size = min(5, len(known))
            windows = {tuple(known[a : a + size]) for a in range(len(known) - size + 1)} if size else set()
            for at in range(len(words) - size + 1 if size else 0):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add("" if item is None else str(item))
        want[i, len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)] += 1
    hits = decontamination.benchmark_hits(docs, benchmark, 5, part_bytes)
    got = hits.select("doc_id", "n_words", decontamination.hit_words(), "hit_items", decontamination.contaminated()).collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got) == want


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(3)).collect())
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    total = sum(len([w for w in re.split(r"[ \t-\r]+", t or "") if w]) for t in texts)
    assert sum(r["size"] for r in rows) == total
    assert abs(sum(s[0].target for s in sources.values()) - total) < 1e-6 * total
    for s in sources.values():
        assert s[0].target <= 3 * s[0].source_size + 1e-6 and all(0 <= r.copies <= 3 for r in s)
        smallest = min(r["size"] for r in s if r["size"])
        assert abs(sum(r.copies * r["size"] for r in s) - s[0].target) <= max(20, 2 * smallest)
    assert mixing.repeat_by_copies(mixing.mix_sources(docs)).count() == sum(r.copies for r in rows)


def test_targets_stop_at_their_caps():
    targets = mixing.source_targets(np.array([10.0, 100.0, 0.0, 1000.0]), np.array([5.0, 2.0, 1.0, 5.0]), 3)
    assert targets[0] == 30 and targets[2] == 0 and targets[1] == 300 and abs(targets.sum() - 1110) < 1e-9


def test_new_shards_only_take(docs):
    one = sharding.assign_shards(docs, [1, 1, 1]).select("doc_id", "shard", "slot").collect()
    more = dict(sharding.assign_shards(docs, [1, 1, 1, 1]).select("doc_id", "shard").collect())
    assert all(more[r.doc_id] in (r.shard, 3) for r in one) and 3 in more.values()
    for shard in range(3):
        slots = sorted(r.slot for r in one if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_follow_their_weights(spark):
    rows = spark.range(20_000).select(sharding.shard_of(F.col("id"), [1, 3]).alias("shard")).groupBy("shard").count()
    assert abs(dict(rows.collect())[1] - 15_000) < 300


def test_toxicity_of_held_out_documents(spark):
    """Made-up insults in made-up texts."""
    draw = np.random.default_rng(0)
    plain, bad = [f"word{i:03}" for i in range(400)], ["zorkish", "zorkling", "blarg"]
    texts, labels = [None, ""], [0, 0]
    for i in range(900):
        words, toxic = list(draw.choice(plain, 60)), int(i % 6 == 0)
        for _ in range(3 * toxic):
            words[draw.integers(60)] = str(draw.choice(bad))
        texts.append(" ".join(words))
        labels.append(toxic)
    docs = frame(spark, texts)
    known = spark.createDataFrame([*enumerate(labels), (5, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train_on(docs, known, lambda i: i % 2 == 0)
    scored = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [int(r.toxicity >= 0.5) for r in scored] == labels
    assert all(texts[7].split()[i] in bad for i in scored[7].toxic_words)


def test_language_model(spark, docs, texts):
    flagged = docs.withColumn("training", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)))
    model = language_model.train(flagged.where("training"), frequent_words=20, passes=2)
    rows = language_model.score_texts(flagged, model, block_bytes=3000).collect()

    def split(text):
        return [*(text or "").encode().lower().split(), b"\n"]

    read = flagged.select("doc_id", "text", "training").collect()
    counts = Counter(w for r in read if r.training for w in split(r.text))
    below = np.log10(sum(counts.values()) + len(counts) + 1)
    want = Counter((r.doc_id, len(split(r.text)), round(sum(np.log10(counts[w] + 1) - below for w in split(r.text)), 6)) for r in read)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in rows) == want
    assert {r.train_tokens for r in rows} == {sum(counts.values())}
    contexts = np.arange(len(model.bias) ** 2)
    whole = sum(10 ** model.log10(contexts, np.full(len(contexts), c)) for c in range(len(model.bias)))
    assert np.allclose(whole, 1, atol=1e-4)


def test_the_language_model_knows_more_words_of_a_larger_corpus(spark):
    texts = [" ".join(f"w{(i * k) % 600}" for i in range(6000)) for k in (1, 7, 11, 13) * 20]
    model = language_model.train(frame(spark, texts), passes=1)
    assert (model.words(language_model._hashes(b"w%d" % i for i in range(600))) > 0).all()


def test_training_draws_as_many_tokens_as_a_long_text_has():
    drawn = []

    class Counting(language_model.LogBilinear):
        def predicted(self, contexts):
            drawn.append(len(contexts))
            return super().predicted(contexts)

    words = np.random.default_rng(1).integers(0, 11, 500_000)
    Counting.new(language_model._hashes([b"\n", *(b"%d" % i for i in range(9))])).learn(words, 0.05, 0)
    assert sum(drawn) >= len(words)


def test_empty_tables(spark, no_docs):
    nothing = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string, toxic int")
    model = toxicity.train_on(no_docs, nothing)
    for result in (
        licenses.find_licenses(no_docs), decontamination.benchmark_hits(no_docs, nothing), mixing.mix_sources(no_docs),
        sharding.assign_shards(no_docs, [1, 1]), toxicity.score_toxicity(no_docs, model),
        language_model.score_texts(no_docs.withColumn("training", F.lit(True)), language_model.train(no_docs)),
    ):
        assert result.count() == 0
