"""Remove passages that an earlier document already holds, by suffix arrays.

In a suffix array, the earlier texts that share the most with a suffix are its
nearest neighbours from earlier documents on either side (its previous and next
smaller values). If one of them shares at least ``length`` bytes, the passage is
a repeat. A suffix array of a whole corpus fits no machine, so only suffixes that
can have such a neighbour are sorted, and they are dealt into many small arrays:

1. Every window of ``length`` bytes has an anchor, the piece in it with the
   smallest hash. Equal windows have equal anchors.
2. Anchors that occur in one document only are ruled out.
3. The text around each other anchor goes to the suffix array of that anchor's
   bucket, so equal windows meet. Around very common anchors, each window is
   sent by its own content instead, once per block of documents.
4. The repeats found there are cut out of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import blocks
from loglens.llm.common import LAST_ID

BLOCK_BYTES = 8 * 2**20

#: An anchor in more documents than this is common.
COMMON = 10_000

_PIECE = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_KEY = np.uint64(2**48 - 1)
_CHUNK = 2**17

_FOUND = "block bigint, bucket bigint, ids binary, rows binary, starts binary, counts binary, content binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position, joined from pieces of doubled sizes."""
    part = _mixed(data.astype(np.uint64) + np.uint64(1))
    whole, done, width = None, 0, 1
    while done < size:
        if size & width:
            shifted = part[done:]
            whole = shifted if whole is None else whole[: len(shifted)] * np.uint64(pow(int(_MIX), width, 2**64)) + shifted
            done += width
        if done < size:
            part = part[:-width] * np.uint64(pow(int(_MIX), width, 2**64)) + part[width:]
            width *= 2
    return _mixed(whole)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


class Anchors:
    """Runs of windows with the same anchor in a block's texts.

    ``start`` and ``count`` give the windows of each run, ``row`` its document and
    ``key`` its anchor.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int) -> None:
        piece = min(_PIECE, length)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(0, max(0, len(data) - length + 1), _CHUNK):
            part = data[at : at + _CHUNK + length - 1]
            lowest = _lowest(_piece_hashes(part, piece), length - piece + 1)
            change = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
            found.append((change + at, lowest[change]))
        start = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
        key = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.uint64)
        last = np.maximum(bounds[:-1], bounds[1:] - length + 1)
        cuts = np.unique(np.concatenate([start, bounds[:-1], last]))
        cuts = cuts[cuts < max(0, len(data) - length + 1)]
        self.row = np.searchsorted(bounds, cuts, "right") - 1
        valid = cuts < last[self.row]
        self.count = np.diff(np.append(cuts, max(0, len(data) - length + 1)))[valid]
        self.start, self.row = cuts[valid], self.row[valid]
        self.key = _mixed(key[np.searchsorted(start, self.start, "right") - 1]) & _KEY


def _texts(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of an ordered block, where each document starts (and the end), and the ids."""
    texts = block["text"].cast(pa.large_string()).combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0], block["id"].to_numpy()


def repeated_windows(content: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which windows also occur in a document with a smaller id.

    ``content`` holds one stretch of text per row, whose first ``counts`` suffixes
    are wanted; ``ids`` are the documents'. The suffixes are sorted by their first
    ``length`` bytes. Where neighbours share them all, a suffix has a previous or
    next smaller id at that length exactly if it is not the smallest of the run.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.zeros((len(row), -(-length // 8) * 8), np.uint8)
    suffixes[:, :length] = np.lib.stride_tricks.sliding_window_view(content, length, axis=1)[row, first]
    parts = suffixes.view(">u8").astype(np.uint64).T
    order = np.lexsort(parts[::-1])
    parts = parts[:, order]
    runs = np.flatnonzero(np.concatenate([[True], (parts[:, 1:] != parts[:, :-1]).any(axis=0)]))
    sorted_ids = ids[row][order]
    smallest = np.repeat(np.minimum.reduceat(sorted_ids, runs), np.diff(np.append(runs, len(order))))
    repeated = np.empty(len(order), bool)
    repeated[order] = sorted_ids > smallest
    return repeated


def _message(block: int, bucket: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids=None, content=None) -> tuple:
    packed = [blocks.pack(v) for v in (rows, starts, counts)]
    return (block, bucket, blocks.pack(ids) if ids is not None else b"", *packed, content.tobytes() if content is not None else b"")


def _table(messages: list[tuple]) -> pa.Table:
    names = [part.split()[0] for part in _FOUND.split(", ")]
    types = [pa.int64()] * 2 + [pa.binary()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(zip(*messages) if messages else [[]] * 7, types)], names=names)


def repeated_passages(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    common: int = COMMON,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    ``removed`` lists the spans (start, end) of UTF-8 bytes covered by strings of
    ``length`` bytes that also start in a document with a smaller id; overlapping
    and touching spans are joined. ``kept`` holds the other bytes. Matches are
    judged on the original texts and never cross documents. Rows that share an id
    don't match each other, nor do those without one, which come last. Missing
    texts are empty.
    """
    rows, n_blocks = blocks.in_blocks(docs, block_bytes, id_column, text_column)
    n_buckets = 2 * n_blocks
    span = length - min(_PIECE, length) + 1
    width = span + length - 1

    def anchors(block: pa.Table) -> pa.Table:
        data, bounds, ids = _texts(blocks.ordered(block))
        found = Anchors(data, bounds, length)
        order = np.lexsort((ids[found.row], found.key))
        key, doc = found.key[order], ids[found.row][order]
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])[: len(key)])
        keys, documents = np.unique(key[new], return_counts=True)
        return blocks.summary(block["block"][0].as_py(), keys, documents, n_buckets)

    def stretches(block: pa.Table, answered: pa.Table) -> pa.Table:
        if not block.num_rows or not answered.num_rows:
            return _table([])
        data, bounds, ids = _texts(blocks.ordered(block))
        number = block["block"][0].as_py()
        found = Anchors(data, bounds, length)
        documents = blocks.looked_up(found.key, *blocks.received(answered))
        data = np.concatenate([data, np.zeros(width, np.uint8)])
        messages = []
        for part in blocks.slices(np.where(documents > common, found.count, 1) * (documents > 1) + 0.01, 2**17):
            known = np.flatnonzero(documents[part] > 1) + part.start
            step = np.where(documents[known] > common, 1, span)
            pieces = -(-found.count[known] // step)
            of, each = np.repeat(known, pieces), np.repeat(step, pieces)
            skipped = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * each
            start, count, row = found.start[of] + skipped, np.minimum(each, found.count[of] - skipped), found.row[of]
            content = np.lib.stride_tricks.sliding_window_view(data, width)[start]
            content = np.where(np.arange(width) < (count + length - 1)[:, None], content, np.uint8(0))
            hashes = np.zeros(len(of), np.uint64)
            for words in np.pad(content, ((0, 0), (0, -width % 8))).view("<u8").T:
                hashes = _mixed(hashes + words)
            # Of equal stretches in this block, only those of the first document are sent on.
            order = np.lexsort((ids[row], count, hashes))
            same = (content[order[1:]] == content[order[:-1]]).all(axis=1) & (count[order[1:]] == count[order[:-1]])
            runs = np.flatnonzero(np.concatenate([[True], ~same])[: len(order)])
            first = np.repeat(ids[row[order]][runs], np.diff(np.append(runs, len(order))))
            later = ids[row[order]] > first
            gone, sent = order[later], order[~later]
            if len(gone):
                messages.append(_message(number, number, row[gone], start[gone] - bounds[row[gone]], count[gone]))
            bucket = (np.where(each == 1, hashes, found.key[of]) % np.uint64(n_buckets)).astype(np.int64)[sent]
            by_bucket = np.argsort(bucket, kind="stable")
            sent, bucket = sent[by_bucket], bucket[by_bucket]
            for at in np.split(np.arange(len(sent)), np.flatnonzero(np.diff(bucket)) + 1) if len(sent) else ():
                to = sent[at]
                messages.append(_message(number, int(bucket[at[0]]), row[to], start[to] - bounds[row[to]], count[to], ids[row[to]], content[to]))
        return _table(messages)

    def compare(sent: pa.Table) -> pa.Table:
        full = np.array([len(c.as_buffer()) > 0 for c in sent["content"]], bool)
        messages = [tuple(r.values()) for r in sent.filter(pa.array(~full)).to_pylist()]
        sent = sent.filter(pa.array(full))
        if sent.num_rows:
            sizes = [len(i.as_buffer()) // 8 for i in sent["ids"]]
            ids, row, start, count = (np.concatenate([blocks.unpack(v) for v in sent[c]]).astype(np.int64) for c in ("ids", "rows", "starts", "counts"))
            content = np.frombuffer(b"".join(c.as_py() for c in sent["content"]), np.uint8).reshape(-1, width)
            repeated = repeated_windows(content, count, ids, length)
            of = np.repeat(np.arange(len(count)), count)
            place = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            of, place = of[repeated], place[repeated]
            joined = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (place[1:] != place[:-1] + 1)])[: len(of)])
            windows = np.diff(np.append(joined, len(of)))
            of, place = of[joined], place[joined]
            ends = np.searchsorted(of, np.cumsum(sizes))
            for block, a, b in zip(sent["block"].to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()):
                if b > a:
                    messages.append(_message(block, 0, row[of[a:b]], place[a:b], windows[a:b]))
        return _table(messages)

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        block = blocks.ordered(block)
        data, bounds, ids = _texts(block)
        edges = np.zeros(len(data) + 1, np.int32)
        for message in range(found.num_rows):
            row, start, count = (blocks.unpack(found[c][message]).astype(np.int64) for c in ("rows", "starts", "counts"))
            np.add.at(edges, bounds[row] + start, 1)
            np.add.at(edges, bounds[row] + start + count + length - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            turns = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
            spans.append([{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])])
            kept.append(data[a:b][~gone[a:b]].tobytes() if turns else data[a:b].tobytes())
        removed = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table([block["id"], pa.array(np.diff(bounds)), removed, pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    by_block = rows.groupBy("block")
    repeated_anchors = blocks.answers(by_block.applyInArrow(anchors, blocks.SUMMARY), least=2)
    found = by_block.cogroup(repeated_anchors.groupBy("block")).applyInArrow(stretches, _FOUND)
    repeats = found.groupBy("bucket").applyInArrow(compare, _FOUND)
    result = by_block.cogroup(repeats.groupBy("block")).applyInArrow(
        cut, "id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
    return result.select(F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_bytes", "removed", "kept")
