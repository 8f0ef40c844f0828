"""Find and remove benchmark passages in training documents.

The benchmark's word n-grams form a hash set that is broadcast to every task.
Each task numbers the words of its documents by the benchmark's vocabulary,
hashes the windows that consist of such words only, looks the hashes up and
compares every hit word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import words
from loglens.sources.output import written

#: A larger benchmark is broadcast in parts of about this many bytes, one after the other.
PART_BYTES = 32 * 2**20

_SPANS = "array<struct<start:bigint,end:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Windows:
    """The distinct word windows of benchmark items, by length, with the items that hold them."""

    def __init__(self, items: Iterable[tuple[str, str]], length: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            size = min(length, len(numbers))
            for at in range(len(numbers) - size + 1 if size else 0):
                self.items[size][tuple(numbers[at : at + size])].add(item)
        self.items = {size: dict(found) for size, found in self.items.items()}
        self.hashes = {size: np.unique(self._hash(np.array(list(w)))) for size, w in self.items.items()}

    @staticmethod
    def _hash(windows: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            hashes = (hashes ^ (column.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        return hashes

    def find(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of every window that occurs in ``text``."""
        numbers = np.fromiter(map(self.vocabulary.get, text, repeat(-1)), np.int64, len(text))
        known = np.concatenate([[0], np.cumsum(numbers >= 0)])
        for size, windows in self.items.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size) if len(text) >= size else []
            for block in range(0, len(starts), 65536):
                at = starts[block : block + 65536]
                found = np.lib.stride_tricks.sliding_window_view(numbers, size)[at]
                for i in np.flatnonzero(np.isin(self._hash(found), self.hashes[size])):
                    if items := windows.get(tuple(found[i].tolist())):
                        yield int(at[i]), int(at[i]) + size, items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, length: int = 13, part_bytes: int = PART_BYTES, text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word positions) and ``hit_items``.

    A window is ``length`` consecutive words of a benchmark item; an item with
    fewer words is one window, an item without words none. ``hit_items`` holds
    the ids, as strings, of items with a window in the document. Columns of
    ``docs`` with these three names are replaced. Missing texts have no words;
    items without an id share the empty one. A benchmark above ``part_bytes`` is
    split by item, and the documents are scanned once for each part, so no task
    ever holds more than one part.
    """
    items = benchmark.select(
        F.coalesce(benchmark["item_id"].cast("string"), F.lit("")).alias("item"),
        F.coalesce(benchmark["text"], F.lit("")).alias("text"),
    ).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    found = docs.drop("n_words", "hit_spans", "hit_items").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(_SPANS).alias("hit_spans"),
        F.lit(None).cast("array<string>").alias("hit_items"),
    )
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in rows], length))

        def scan(batches: Iterable[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, names = [], [], []
                before = zip(batch["hit_spans"].to_pylist(), batch["hit_items"].to_pylist())
                for text, (old_spans, old_items) in zip(batch[text_column], before):
                    found = words(text.as_py() or "")
                    hits = list(windows.value.find(found))
                    counts.append(len(found))
                    old = [(s["start"], s["end"]) for s in old_spans or ()]
                    merged = merge_spans([*old, *((start, end) for start, end, _ in hits)])
                    spans.append([{"start": start, "end": end} for start, end in merged])
                    names.append(sorted(set(old_items or ()).union(*(items for _, _, items in hits))))
                new = [pa.array(counts, pa.int64()), pa.array(spans, _ARROW_SPANS), pa.array(names, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], names=batch.schema.names)

        found = (written(found, "decontamination") if part else found).mapInArrow(scan, found.schema)
    return found


def hit_words() -> Column:
    """The number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share``, and any at all, lies in a benchmark window."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))
