"""Deduplication operators against plain Python versions of what they promise."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from conftest import frame, made_up_texts
from loglens.llm import exact_dedup, line_dedup, passage_dedup, simhash

LAST = 2**63 - 1


def order(i):
    return LAST if i is None else i


def passages_removed(pairs, length):
    first = {}
    for i, text in pairs:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            first[window] = min(first.get(window, LAST), order(i))
    for i, text in pairs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < order(i):
                gone[at : at + length] = True
        turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        yield i, len(data), tuple(zip(turns[::2], turns[1::2])), bytes(np.frombuffer(data, np.uint8)[~gone])


@pytest.mark.parametrize("length, common, block_bytes", [(50, 10_000, 2000), (50, 2, 2000), (12, 3, 10**6), (33, 1, 700)])
def test_repeated_passages(docs, texts, ids, length, common, block_bytes):
    found = passage_dedup.repeated_passages(docs, length, block_bytes, common).collect()
    got = Counter((r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.removed), bytes(r.kept)) for r in found)
    assert got == Counter(passages_removed(list(zip(ids, texts)), length))


def test_repeated_lines(docs, texts, ids):
    lower = {c: c + 32 for c in range(65, 91)}

    def keys(text):
        return [line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in (text or "").split("\n")]

    holders = defaultdict(set)
    for i, text in zip(ids, texts):
        for key in keys(text):
            holders[key].add(order(i))
    want = []
    for i, text in zip(ids, texts):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text)) if len(key) < 10 or min(holders[key]) == order(i)]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_dedup.drop_repeated_lines(docs)
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_more_lines_than_the_filter_can_tell_apart(docs, monkeypatch):
    whole = Counter(map(tuple, line_dedup.drop_repeated_lines(docs).collect()))
    monkeypatch.setattr(line_dedup, "MOST_BITS", 64)
    assert Counter(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == whole


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("runs", [1000, 2])
def test_exact_duplicates(docs, texts, ids, keep, runs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_RUNS", runs)
    groups = defaultdict(list)
    for i, text in zip(ids, texts):
        groups[text or ""].append(i)
    best = {t: (min if keep == "smallest" else max)((i for i in g if i is not None), default=None) for t, g in groups.items()}
    got = exact_dedup.exact_duplicates(docs, keep).collect()
    want = Counter((i, best[t or ""], len(groups[t or ""])) for i, t in zip(ids, texts))
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def plain_fingerprint(text, n):
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = group[a], group[b]
                group.update({p: new for p, g in group.items() if g == old})
    return group


@pytest.mark.parametrize("shingle, radius", [(3, 2), (1, 5)])
def test_near_duplicates(docs, texts, ids, shingle, radius):
    prints = [plain_fingerprint(t or "", shingle) for t in texts]
    group = components(set(prints), radius)
    first = defaultdict(lambda: LAST)
    for i, p in zip(ids, prints):
        first[group[p]] = min(first[group[p]], order(i))
    got = simhash.near_duplicates(docs, shingle, radius).collect()
    want = Counter((i, p, first[group[p]]) for i, p in zip(ids, prints))
    assert Counter((r.doc_id, r.fingerprint % 2**64, order(r.component_id)) for r in got) == want


def test_links_of_crowded_fingerprints():
    """Thousands of fingerprints a few bits apart are searched in smaller trees, without losing a link."""
    draw = random.Random(1)
    values = sorted({draw.getrandbits(64) for _ in range(50)} | {(1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ 12345 for _ in range(900)})
    found = {tuple(sorted(p)) for p in simhash._links(values, list(range(64)), 2)}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}


def test_empty_tables(no_docs):
    for operator in (passage_dedup.repeated_passages, line_dedup.drop_repeated_lines, exact_dedup.exact_duplicates, simhash.near_duplicates):
        assert operator(no_docs).count() == 0


def test_very_long_text(spark):
    text = " ".join(map(str, range(300_000)))
    docs = frame(spark, [text, "0 " + text, *made_up_texts(n=20)])
    removed = {r.doc_id: [tuple(s) for s in r.removed] for r in passage_dedup.repeated_passages(docs).collect()}
    assert removed[0] == [] and removed[1] == [(2, len(text) + 2)]
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs.where("doc_id < 2")).collect()} == {0}
    assert len({r.component_id for r in simhash.near_duplicates(docs.where("doc_id < 2")).collect()}) == 1
