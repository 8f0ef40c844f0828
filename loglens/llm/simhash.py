"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` of 64 bits are linked. With the
bits cut into ``radius + 2`` bands, two linked fingerprints agree in at least two
bands, so fingerprints are dealt into shards by every pair of bands. Each shard
is searched through a BK-tree, whose children are keyed by their distance to the
parent; a search only follows edges within the radius. The trees stay where
their shards are: all trees together grow with the corpus and can't be sent to
every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import LAST_ID
from loglens.sources.output import written

#: A shard with more fingerprints is cut by pairs of bands of its remaining bits.
_TREE_SIZE = 256


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words lie between ASCII white space, with A-Z lower-cased. A bit is set if
    it is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 65536):
        hashes = [digest(joined[a:b], 42) for a, b in zip(first[at : at + 65536], last[at : at + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last), bitorder="little").tobytes(), "little")


class BKTree:
    """Integers under Hamming distance; children are keyed by distance to their parent."""

    def __init__(self, root: int) -> None:
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if not distance:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        todo = [self.root]
        while todo:
            found, children = todo.pop()
            distance = (found ^ value).bit_count()
            if distance <= radius:
                yield found
            todo += [child for d, child in children.items() if distance - radius <= d <= distance + radius]


def _bands(bits: list[int], radius: int) -> list[int]:
    """Masks of every pair of the ``radius + 2`` bands of these bits."""
    masks = [sum(1 << b for b in band.tolist()) for band in np.array_split(np.array(bits), radius + 2)]
    return [a | b for a, b in combinations(masks, 2)]


def _links(values: list[int], bits: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links (each at least once) between distinct fingerprints that agree outside ``bits``."""
    if len(values) <= _TREE_SIZE or len(bits) < 2 * (radius + 2):
        tree = BKTree(values[0])
        for value in values[1:]:
            for other in tree.within(value, radius):
                yield value, other
            tree.add(value)
        return
    for mask in _bands(bits, radius):
        shards: dict[int, list[int]] = {}
        for value in values:
            shards.setdefault(value & mask, []).append(value)
        left = [b for b in bits if not mask >> b & 1]
        for shard in shards.values():
            if len(shard) > 1:
                yield from _links(shard, left, radius)


def _tree_links(values: list[int], bits: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all links do, one less than joined ones at most."""
    parent = {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for a, b in _links(values, bits, radius):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            yield max(a, b), min(a, b)


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a > b`` of distinct ``fingerprint`` values that connect all linked ones."""
    masks = _bands(list(range(64)), radius)
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    shards = fingerprints.select(
        "fingerprint", F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])).alias("shard")
    ).select("fingerprint", "shard.*")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shards() -> Iterator[tuple[int, np.ndarray]]:
            kept: list[np.ndarray] = []
            last = None
            for batch in batches:
                value, pair, bits = (batch[c].to_numpy() for c in ("fingerprint", "pair", "bits"))
                cuts = np.flatnonzero((pair[1:] != pair[:-1]) | (bits[1:] != bits[:-1])) + 1
                for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(value)]):
                    if end > start:
                        if last != (pair[start], bits[start]):
                            if sum(map(len, kept)) > 1:
                                yield int(last[0]), np.concatenate(kept)
                            kept, last = [], (pair[start], bits[start])
                        kept.append(value[start:end])
            if sum(map(len, kept)) > 1:
                yield int(last[0]), np.concatenate(kept)

        for pair, values in shards():
            left = [b for b in range(64) if not masks[pair] >> b & 1]
            found = np.array(list(_tree_links(values.view(np.uint64).tolist(), left, radius)), np.uint64).reshape(-1, 2)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in found.T], names=["a", "b"])

    found = shards.repartition("pair", "bits").sortWithinPartitions("pair", "bits").mapInArrow(search, "a bigint, b bigint")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` (``a > b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest one it knows. Both only
    need the smallest neighbour of a node, so a node with many links is summed
    up in the tasks that hold them.
    """
    links = written(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = written(smaller.select("link.*").where("a != b").distinct(), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``id, version`` and ``fingerprint`` of each document, with ``first``, the smallest (id, version) of its group.

    ``version`` is a hash of the text, which tells apart rows that share an id.
    """

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], pa.array(found.view(np.int64))], names=["id", "version", "fingerprint"]
            )

    rows = written(docs.mapInArrow(prints, "id bigint, version bigint, fingerprint bigint"), "simhash")
    distinct = written(rows.groupBy("fingerprint").agg(F.min(F.struct("id", "version")).alias("first")), "simhash-distinct")
    roots = distinct.join(connected(linked_fingerprints(distinct, radius)), F.col("fingerprint") == F.col("node"), "left")
    roots = written(roots.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots")
    groups = roots.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(roots.drop("first").join(groups, "root").drop("root"), "fingerprint")


def _keys(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    return [F.coalesce(docs[id_column].cast("long"), F.lit(LAST_ID)), F.xxhash64(text), text]


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included; it is null only if no document of the group has an
    id. Equal fingerprints are linked, those of texts without words (0) too.
    """
    named = zip(_keys(docs, id_column, text_column), ("id", "version", "text"))
    return _grouped(docs.select(*[c.alias(n) for c, n in named]), shingle, radius).select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"),
        "fingerprint",
        F.nullif(F.col("first.id"), F.lit(LAST_ID)).alias("component_id"),
    )


def one_of_each_group(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id."""
    named = [c.alias(n) for c, n in zip(_keys(docs, id_column, text_column), ("id", "version", "text"))]
    first = _grouped(docs.select(*named), shingle, radius).select("first.*").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("document"), *named[:2])
    return keyed.join(first, ["id", "version"]).dropDuplicates(["id", "version"]).select("document.*")
