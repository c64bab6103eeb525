"""Removal of passages that an earlier document already has, by a depth-limited suffix sort.

Suffixes are ordered only through their first ``length`` bytes, one digit at a
time from the most significant one, and groups that stay equal to that depth
are exactly the repeated windows. Hashes stand for the digits:

1. Every window of ``length`` bytes is filed under its least ``k``-byte string
   (its anchor). Equal windows have equal anchors, so sorting suffixes by this
   digit brings them together, and only one suffix per anchor is moved.
2. Within a group of equal anchors, the next digit is the whole stretch of
   text whose windows share the anchor. If an earlier document has the same
   stretch, all of these windows repeat.
3. Anchors in several documents with differing stretches, mostly at the ends of
   a repeated passage, are ordered by the last digit: the window itself.

Each batch of documents sends distinct digits only, so a passage that a third
of all documents share costs a shard one entry per batch.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import by_shard, in_batches, pack, pieces, sorted_texts, unpack
from tradelake.llm.textbytes import SpanHash, segment_ids, sorted_unique

DIGITS = "batch int, shard int, keys binary, stretches binary, owners binary, doc_ids binary"
ANSWERS = "batch int, shard int, answers binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

SHARD_KEYS = 500_000

UNIQUE, REPEATED, UNDECIDED = 0, 1, 2


def _stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of windows with one anchor: first and last window start, anchor hash, stretch hash."""
    k = min(32, max(1, length // 2 - 1))
    width = length - k + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    spans = SpanHash(data)
    hashes = spans.windows(k)
    # Least hash of each window, the leftmost among equals: hash above, position below.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # A window belongs to one document: none starts in a text's last length - 1 bytes.
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.diff(starts) >= length
    inside[starts[:-1][long]] += 1
    np.add.at(inside, starts[1:][long] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[: len(anchors)] > 0)
    if not len(windows):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    chosen = anchors[windows]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(new)
    begin, end = windows[first], windows[np.append(first[1:], len(windows)) - 1]
    return begin, end, hashes[chosen[first]], spans(begin, end + length) + (chosen[first] - begin).astype(np.uint64)


def _all_stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    parts = [tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))]
    for a, b in pieces(starts):
        begin, end, keys, stretches = _stretches(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length)
        parts.append((begin + starts[a], end + starts[a], keys, stretches))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _window_hashes(data: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the windows that start at ascending positions."""
    out = np.zeros(len(windows), dtype=np.uint64)
    for a, b in pieces(starts):
        i, j = np.searchsorted(windows, (starts[a], starts[b]))
        if i < j:
            at = windows[i:j] - starts[a]
            out[i:j] = SpanHash(data[starts[a] : starts[b]])(at, at + length)
    return out


class _Digits:
    """Distinct digits of one batch in the order in which they are sent, and how to spread answers back.

    ``stretches`` tell digits apart with all their 64 bits. ``keys`` say which shard compares a digit and, with half of
    their bits, which ones may need a further digit: keys that are equal by chance cost work, not text.
    ``docs`` are positions in the batch's ascending document ids, in ascending order.
    """

    def __init__(self, keys: np.ndarray, stretches: np.ndarray, docs: np.ndarray, shards: int):
        self._order, first = sorted_unique(stretches)
        self._group = segment_ids(np.append(first, len(keys)))
        self._docs = docs
        sent = self._order[first]
        self._route, self._bounds = by_shard(keys[sent] % np.uint64(shards), shards)
        self._sent = sent[self._route]
        self._keys, self._stretches = keys[self._sent], stretches[self._sent]

    def rows(self, batch: int, ids: np.ndarray) -> Iterator[tuple]:
        for shard in np.flatnonzero(np.diff(self._bounds)):
            part = slice(self._bounds[shard], self._bounds[shard + 1])
            docs = self._docs[self._sent[part]]
            present = np.zeros(len(ids), dtype=bool)
            present[docs] = True
            owner = (np.cumsum(present) - 1)[docs]
            yield (
                batch, int(shard), pack(self._keys[part] >> np.uint64(32), "<u4"), pack(self._stretches[part], "<u8"),
                pack(owner, "<u2" if len(ids) <= 1 << 16 else "<u4"), pack(ids[present], "<i8"),
            )

    def spread(self, answers: dict[int, bytes]) -> np.ndarray:
        """An answer for every digit given, from those for the distinct ones."""
        sent = np.zeros(len(self._sent), dtype=np.uint8)
        for shard, packed in answers.items():
            sent[self._bounds[shard] : self._bounds[shard + 1]] = np.frombuffer(packed, dtype=np.uint8)
        distinct = np.zeros(len(sent), dtype=np.uint8)
        distinct[self._route] = sent
        leader = np.zeros(len(sent), dtype=np.int64)
        leader[self._route] = self._docs[self._sent]
        out = np.zeros(len(self._docs), dtype=np.uint8)
        # A copy in a later document of the same batch repeats, whatever the answer for the first one.
        out[self._order] = np.where(
            self._docs[self._order] != leader[self._group], np.uint8(REPEATED), distinct[self._group]
        )
        return out


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Answers of one shard: which digits an earlier document has, and which need a further digit."""
    keys, counts = unpack(table.column("keys"), "<u4")
    stretches, _ = unpack(table.column("stretches"), "<u8")
    docs = np.concatenate([
        np.frombuffer(ids.as_buffer(), "<i8")[
            np.frombuffer(owners.as_buffer(), "<u2" if len(owners.as_buffer()) == 2 * n else "<u4")
        ]
        for owners, ids, n in zip(table.column("owners"), table.column("doc_ids"), counts, strict=True)
    ])
    answers = np.zeros(len(keys), dtype=np.uint8)

    order, first = sorted_unique(keys.astype(np.uint64) << np.uint64(32))
    group = segment_ids(np.append(first, len(keys)))
    several = np.minimum.reduceat(docs[order], first) != np.maximum.reduceat(docs[order], first)
    differ = np.minimum.reduceat(stretches[order], first) != np.maximum.reduceat(stretches[order], first)
    answers[order] = np.where((several & differ)[group], np.uint8(UNDECIDED), np.uint8(UNIQUE))

    order, first = sorted_unique(stretches)
    group = segment_ids(np.append(first, len(keys)))
    earlier = docs[order] != np.minimum.reduceat(docs[order], first)[group]
    answers[order[earlier]] = REPEATED

    ends = np.cumsum(counts)
    rows = [(a, b) for a, b in zip(ends - counts, ends, strict=True)]
    some = [i for i, (a, b) in enumerate(rows) if answers[a:b].any()]
    return pa.table({
        "batch": table.column("batch").take(pa.array(some, pa.int64())),
        "shard": table.column("shard").take(pa.array(some, pa.int64())),
        "answers": pa.array([answers[slice(*rows[i])].tobytes() for i in some], pa.binary()),
    })


def _digit_table(rows: list[tuple]) -> pa.Table:
    kinds = {"batch": pa.int32(), "shard": pa.int32()}
    names = [x.split()[0] for x in DIGITS.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({n: pa.array(list(c), kinds.get(n, pa.binary())) for n, c in zip(names, columns, strict=True)})


def _answers(table: pa.Table, step: int) -> dict[int, bytes]:
    return {
        s: a for s, a, t in zip(*(table.column(c).to_pylist() for c in ("shard", "answers", "step")), strict=True)
        if t == step
    }


def repeated_passages(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of each text without passages that a document with a smaller id has.

    A byte goes if a string of ``length`` bytes covers it that also starts in
    a document with a smaller id. Matches never cross documents, overlaps count,
    and strings are judged on the input, not on what is left.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept`` (the remaining bytes, which may cut a
    character). Null and empty texts, and texts shorter than ``length``, lose
    nothing. Ids must be unique and not null. Other columns of ``docs`` are ignored.
    Strings are compared by 64-bit hashes: two different ones count as equal once in 2**64 times.
    """
    if length < 4:
        raise ValueError("length must be at least 4 bytes")
    batched, total = in_batches(docs, id_col, text_col)
    k = min(32, max(1, length // 2 - 1))
    shards = max(1, math.ceil(total * 2 / (length - k + 2) / SHARD_KEYS))

    def stretch_digits(data, starts):
        begin, end, keys, stretches = _all_stretches(data, starts, length)
        return begin, end, _Digits(keys, stretches, np.searchsorted(starts, begin, "right") - 1, shards)

    def window_digits(data, starts, begin, end, undecided):
        begin, end = begin[undecided], end[undecided]
        sizes = end - begin + 1
        windows = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        hashes = _window_hashes(data, starts, windows, length)
        return windows, _Digits(hashes, hashes, np.searchsorted(starts, windows, "right") - 1, shards)

    def send_stretches(key, table):
        ids, data, starts = sorted_texts(table)
        return _digit_table(list(stretch_digits(data, starts)[2].rows(key[0].as_py(), ids)))

    def send_windows(key, table, answers):
        if not table.num_rows or not answers.num_rows:
            return _digit_table([])
        ids, data, starts = sorted_texts(table)
        begin, end, digits = stretch_digits(data, starts)
        undecided = digits.spread(_answers(answers, 1)) == UNDECIDED
        windows, digits = window_digits(data, starts, begin, end, undecided)
        return _digit_table(list(digits.rows(key[0].as_py(), ids)))

    def remove(key, table, answers):
        ids, data, starts = sorted_texts(table)
        edge = np.zeros(len(data) + 1, dtype=np.int32)
        if answers.num_rows:
            begin, end, digits = stretch_digits(data, starts)
            states = digits.spread(_answers(answers, 1))
            windows, digits = window_digits(data, starts, begin, end, states == UNDECIDED)
            repeated = windows[digits.spread(_answers(answers, 2)) == REPEATED]
            for first, last in ((begin[states == REPEATED], end[states == REPEATED]), (repeated, repeated)):
                np.add.at(edge, first, 1)
                np.add.at(edge, last + length, -1)
        gone = np.cumsum(edge[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = starts[:-1][np.diff(starts) > 0]
        opens[heads] = gone[heads]
        removed, spans = (np.append(0, np.cumsum(x))[starts] for x in (gone, opens))
        kept = [
            (data[a:b][~gone[a:b]] if n else data[a:b]).tobytes()
            for a, b, n in zip(starts[:-1], starts[1:], np.diff(removed), strict=True)
        ]
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(np.diff(starts), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()), "n_spans": pa.array(np.diff(spans), pa.int64()),
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary()),
        })

    texts = batched.groupBy("batch")
    compared = lambda digits, step: digits.groupBy("shard").applyInArrow(_compare, ANSWERS).withColumn("step", F.lit(step))
    first = compared(texts.applyInArrow(send_stretches, DIGITS), 1)
    second = compared(texts.cogroup(first.groupBy("batch")).applyInArrow(send_windows, DIGITS), 2)
    return texts.cogroup(first.unionByName(second).groupBy("batch")).applyInArrow(remove, RESULT)
