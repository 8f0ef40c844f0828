"""Drop lines that an earlier document already holds.

One pass over the lines fills two Bloom filters: the first takes every hash that
is seen, the second those seen before. Only lines that the second one knows can
be repeats, so only those are compared to confirm them and to find their first
document. A join then brings each text and its repeated lines together, which
shuffles every text once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import LAST_ID, SPACES, id_and_text
from loglens.sources.output import written

#: Bits of a filter for each line, and at most. With more lines than the largest
#: filter can tell apart, more lines are shuffled; the result stays the same.
BITS_PER_LINE = 16
MOST_BITS = 2**29
_PROBES = 3
_SEGMENT = 2**20  # bytes

_STRIPPED = SPACES.encode()


def line_keys(text: str, shortest: int) -> Iterator[tuple[int, bytes]]:
    """(line number, key) of the lines whose keys have at least ``shortest`` characters.

    A key is the line without white space at its ends, with A-Z lower-cased.
    """
    for number, line in enumerate(text.encode("utf-8", "surrogatepass").lower().split(b"\n")):
        key = line.strip(_STRIPPED)
        if len(key) >= 4 * shortest or len(key.decode("utf-8", "surrogatepass")) >= shortest:
            yield number, key


class BloomFilter:
    """A Bloom filter over 64-bit hashes; its size in bits is a power of two."""

    def __init__(self, bits: int, data: bytes | None = None) -> None:
        self.data = np.frombuffer(data, np.uint8) if data else np.zeros(bits // 8, np.uint8)
        self.mask = np.uint64(bits - 1)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return (hashes + np.arange(_PROBES, dtype=np.uint64)[:, None] * step) & self.mask

    def add(self, hashes: np.ndarray) -> None:
        places = self._places(hashes).ravel()
        bits = np.left_shift(np.uint8(1), (places & np.uint64(7)).astype(np.uint8))
        np.bitwise_or.at(self.data, (places >> np.uint64(3)).astype(np.int64), bits)

    def __contains__(self, value: int) -> bool:
        return bool(self.known(np.array([value], np.uint64))[0])

    def known(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        bits = self.data[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)
        return (bits & 1).all(axis=0)


def _seen_twice(rows: DataFrame, shortest: int, bits: int) -> bytes:
    """The filter of hashes that at least two documents hold, merged from those of all tasks.

    What two tasks have each seen once is in both of their first filters, so the
    bits that these share belong to the merged second filter.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = BloomFilter(bits), BloomFilter(bits)
        for batch in batches:
            for text in batch["text"]:
                keys = {xxhash.xxh64_intdigest(key) for _, key in line_keys(text.as_py(), shortest)}
                if keys:
                    hashes = np.fromiter(keys, np.uint64, len(keys))
                    twice.add(hashes[once.known(hashes)])
                    once.add(hashes)
        for at in range(0, bits // 8, _SEGMENT):
            part = [[at], [once.data[at : at + _SEGMENT].tobytes()], [twice.data[at : at + _SEGMENT].tobytes()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(part, (pa.int64(), pa.binary(), pa.binary()))], names=["at", "once", "twice"]
            )

    def merge(key: tuple[pa.Scalar], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = np.uint8(0)
        for part in parts:
            for a, b in zip(part["once"], part["twice"]):
                new = np.frombuffer(a.as_buffer(), np.uint8)
                twice = twice | (once & new) | np.frombuffer(b.as_buffer(), np.uint8)
                once = once | new
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([twice.tobytes()], pa.binary())], names=["at", "twice"])

    filled = rows.select("text").mapInArrow(fill, "at bigint, once binary, twice binary")
    merged = filled.groupBy("at").applyInArrow(merge, "at bigint, twice binary").collect()
    return b"".join(part["twice"] for part in sorted(merged)) or bytes(bits // 8)


def drop_repeated_lines(
    docs: DataFrame, shortest: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_dropped, text`` without repeated lines.

    Lines are compared by key (see ``line_keys``). A key that several documents
    hold keeps its lines in the document with the smallest id only, all of them
    there. Shorter keys stay everywhere. Rows that share an id count as one
    document, and so do rows without one, which come last. A missing or empty
    text has one empty line.
    """
    rows = id_and_text(docs, id_column, text_column).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("version")
    )
    lines = rows.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = min(MOST_BITS, 1 << max(13, int(lines * BITS_PER_LINE - 1).bit_length()))
    twice = docs.sparkSession.sparkContext.broadcast(_seen_twice(rows, shortest, bits))

    def suspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = BloomFilter(bits, twice.value)
        for batch in batches:
            out: list[tuple] = []
            for doc, version, text in zip(batch["id"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
                keys = list(line_keys(text.as_py(), shortest))
                hashes = np.fromiter((xxhash.xxh64_intdigest(key) for _, key in keys), np.uint64, len(keys))
                found: dict[bytes, list[int]] = {}
                for i in np.flatnonzero(seen.known(hashes)):
                    found.setdefault(hashlib.sha256(keys[i][1]).digest(), []).append(keys[i][0])
                out += [(key, doc, version, numbers) for key, numbers in found.items()]
            types = (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            columns = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "id", "version", "lines"])

    suspects = written(
        rows.select("id", "version", "text").mapInArrow(suspect, "key binary, id bigint, version bigint, lines array<int>"),
        "repeated-lines",
    )
    first = suspects.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # As a table of its own, so that Spark can split the join's partition of a very common line.
    first = written(first.select("key", "first"), "first-lines")
    dropped = (
        suspects.join(first, "key")
        .where("id > first")
        .groupBy("id", "version")
        .agg(F.flatten(F.collect_set("lines")).alias("dropped"))
    )

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, numbers in zip(batch["text"], batch["dropped"]):
                split, drop = text.as_py().split("\n"), set(numbers.as_py() or ())
                counts.append(len(split))
                gone.append(len(drop))
                texts.append("\n".join(line for i, line in enumerate(split) if i not in drop) if drop else text.as_py())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "text"])

    return (
        rows.join(dropped, ["id", "version"], "left")
        .select("doc_id", "text", "dropped")
        .mapInArrow(rebuild, "doc_id bigint, n_lines bigint, n_dropped bigint, text string")
    )
