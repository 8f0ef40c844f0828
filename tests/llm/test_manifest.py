"""Merkle proofs against a plain Python tree."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm import manifest, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
LOWER = {c: c + 32 for c in range(65, 91)}


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proofs(rows):
    """doc_id -> leaf, subroot, root, digest of the siblings, root with the changed leaf, whether that is the root."""
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[3]].append(row)
    trees = {s: levels_above([leaf_of(r, r[1]) for r in g]) for s, g in groups.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    top = levels_above([trees[s][-1][0] for s in order])
    found = {}
    for group, source in enumerate(order):
        for place, row in enumerate(groups[source]):
            changed = row[1].translate(LOWER) if row[1] and zlib.crc32(str(row[0]).encode()) % 5 == 0 else row[1]
            node, siblings = leaf_of(row, changed), []
            for levels, at in ((trees[source], place), (top, group)):
                for below in levels[:-1]:
                    start = at - at % 16
                    left, right = below[start:at], below[at + 1 : start + 16]
                    siblings += left + right
                    node = digest(*left, node, *right)
                    at //= 16
            found[row[0]] = (trees[source][0][place], trees[source][-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0])
    return found


@pytest.fixture(scope="module")
def rows():
    """Invented documents: one source with a third of the rows, many small ones, odd names and missing fields."""
    draw = random.Random(1)
    texts = [None, "", "Ab é", "xyz", "A" * 5, "Long " * 20_000]
    sources = [None, "", "é", "Z", *["a"] * 8, *(f"s{i}" for i in range(20))]
    ids = draw.sample(range(-50, 9000), 1500)
    rows = [(i, draw.choice(texts[:5]), draw.choice([None, "en"]), draw.choice(sources), draw.choice([None, 3])) for i in ids]
    return [*rows, (10**6, texts[5], "en", "lone", 4)]


@pytest.mark.parametrize("part", [slice(None), slice(1), slice(0)])
def test_proofs(spark, rows, part, tmp_path):
    rows = rows[part]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_proofs(spark, str(tmp_path)).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == (plain_proofs(rows) if rows else {})


def test_a_version_copies_only_the_way_to_the_root():
    leaves = [str(i) for i in range(40)]
    tree = manifest.Tree(leaves, 2)
    copied = manifest.version("new", tree.path(21))
    other = manifest.Tree([*leaves[:21], "new", *leaves[22:]], 2)
    assert copied == [other.nodes[0][21], other.nodes[1][1], other.nodes[2][0]]
    assert [a for a, b in zip(tree.nodes[1], other.nodes[1]) if a != b] == [tree.nodes[1][1]]


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns(
        {c: F.lit("mine") for c in ("tree", "place", "size", "node", "path", "root", "block", "leaf")}
    )
    found = manifest.dataset_manifest(docs, ["doc_id", "text", "size"], {}).collect()
    assert len(found) == 4 and all(r["folded_root"] == r["root"] and r["changed_leaf"] == r["leaf"] for r in found)
