"""Compare keys across a corpus without shuffling one row per key.

Documents are dealt into blocks of a bounded size. A block sums up its own keys
and sends them, packed into arrays, to the buckets they belong to; a bucket adds
up what all blocks sent and answers each of them. A key that occurs everywhere
costs one entry per block, however many documents hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import LAST_ID

SUMMARY = "block bigint, bucket bigint, keys binary, counts binary"


def in_blocks(
    docs: DataFrame, block_bytes: int, id_column: str, text_column: str, *others: str
) -> tuple[DataFrame, int]:
    """``block, id, version, text`` and other columns of all documents, and the number of blocks.

    A missing id becomes the largest one. ``version`` tells apart the texts of
    rows that share an id, so (id, version) orders a block's rows the same way
    every time; rows alike in both are the same.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    ids = F.coalesce(docs[id_column].cast("long"), F.lit(LAST_ID))
    rows = docs.select(ids.alias("id"), F.xxhash64(text).alias("version"), text.alias("text"), *others)
    return rows.select(F.pmod(F.xxhash64("id", "version"), F.lit(blocks)).alias("block"), "*"), blocks


def ordered(block: pa.Table) -> pa.Table:
    """The block's documents by id and version."""
    return block.sort_by([("id", "ascending"), ("version", "ascending")]).combine_chunks()


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as bytes, the highest bytes first; sorted ones compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[::-1]).tobytes()


def unpack(data: pa.Scalar | bytes) -> np.ndarray:
    """The unsigned integers that ``pack`` was given."""
    planes = np.frombuffer(data.as_buffer() if isinstance(data, pa.Scalar) else data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes[::-1].T).view("<u8").ravel()


def summary(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """The block's distinct, ascending keys and their counts, packed for each bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, counts, bucket = keys[order], counts[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = [*cuts[1:].tolist(), len(keys)]
    parts = [(int(bucket[a]), pack(keys[a:b]), pack(counts[a:b])) for a, b in zip(cuts.tolist(), ends)]
    columns = [[block] * len(parts), *([p[i] for p in parts] for i in range(3))]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["block", "bucket", "keys", "counts"])


def summed(sent: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All keys of a bucket, their total counts, and for each row the places of its keys among them."""
    sets = [unpack(k) for k in sent["keys"]]
    keys, places = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.concatenate([unpack(c) for c in sent["counts"]])
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, places, counts.astype(np.int64))
    return keys, totals, np.split(places, np.cumsum([len(s) for s in sets])[:-1])


def answers(summaries: DataFrame, least: int = 1) -> DataFrame:
    """For each block, its keys whose counts over all blocks add up to ``least``, with these totals."""

    def answer(sent: pa.Table) -> pa.Table:
        keys, totals, own = summed(sent)
        own = [places[totals[places] >= least] for places in own]
        columns = [sent["block"].combine_chunks(), *(pa.array([pack(v[p]) for p in own], pa.binary()) for v in (keys, totals))]
        return pa.table(columns, names=["block", "keys", "counts"])

    return summaries.groupBy("bucket").applyInArrow(answer, "block bigint, keys binary, counts binary")


def received(answered: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys, ascending, and their totals, from all buckets' answers."""
    if not answered.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = (np.concatenate([unpack(v) for v in answered[c]]) for c in ("keys", "counts"))
    order = np.argsort(keys)
    return keys[order], counts[order].astype(np.int64)


def looked_up(wanted: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The total of each wanted key, 0 for those that are not among ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, totals[at], 0)


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``most``."""
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
