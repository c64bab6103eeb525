"""Packing of tokenized documents into fixed-length training sequences.

How many documents have which length is a histogram of at most ``size``
numbers, however large the corpus. Patterns of a few lengths that fill a
sequence exactly are fitted to it by non-negative least squares, rounded, and
repeated; what they leave over is packed best-fit, longest first, also on the
histogram. Documents then find their place by their rank among those of equal
length, so no task holds more than its own documents.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.sources.lake import new_run_root

# White space as the tokenizers' split pattern has it. Text may be cut before a single
# space between words: no token reaches over such a place.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WS = r"\t-\r " + "".join(map(chr, _WIDE_SPACES))
_WORDS = re.compile(rf" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 300_000


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, whose ids after the bytes are in merge order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in set(printable))}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit numbers, each word encoded once while it is remembered."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self._encoding = encoding
        special = encoding.special_tokens_set
        self._special = re.compile("|".join(map(re.escape, special))) if special else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if self._special and self._special.search(text):
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int, end_id: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens, with their place among the task's pieces of equal length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(byte_level_encoding(tokenizer)), np.array([end_id], "<u4").tobytes()
        task, places = TaskContext.get().partitionId(), Counter()
        names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "place", "ids")
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = words.encode(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % size or size
                for piece, stop in enumerate(range(first, total + 1, size)):
                    start = max(0, stop - size) if piece else 0
                    part = ids[4 * start : 4 * stop]
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(part), task, places[length], part if keep_ids else None))
                    places[length] += 1
                if len(rows) >= 4096:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut,
        "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long, ids binary",
    )


def exact_patterns(lengths: np.ndarray, size: int) -> list[tuple[int, ...]]:
    """Patterns of one to four of the given lengths that fill a sequence exactly, a few for each length."""
    there, found = set(lengths.tolist()), set()
    for a in there:
        if a == size:
            found.add((a,))
        if size - a in there:
            found.add(tuple(sorted((a, size - a), reverse=True)))
        for share in (0.2, 0.35, 0.5, 0.65, 0.8):
            b = round((size - a) * share)
            if b in there and size - a - b in there:
                found.add(tuple(sorted((a, b, size - a - b), reverse=True)))
            c = round((size - a - b) * share)
            if b in there and c in there and size - a - b - c in there:
                found.add(tuple(sorted((a, b, c, size - a - b - c), reverse=True)))
    return sorted(found)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares by multiplicative updates."""
    part = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate([np.array(p) for p in patterns])
    repeats = np.full(len(patterns), histogram.sum() / max(1, len(length)))
    wanted = np.bincount(part, histogram[length], minlength=len(patterns))
    for _ in range(rounds):
        used = np.bincount(length, repeats[part], minlength=len(histogram))
        repeats *= wanted / np.maximum(np.bincount(part, used[length], minlength=len(patterns)), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` of sequences that hold exactly the documents of the histogram.

    Where many documents are longer than half a sequence, patterns used to the
    full leave long documents without short ones to go with them. So plans
    that repeat the patterns less often are tried too, and the shortest is taken.
    """
    patterns = exact_patterns(np.flatnonzero(histogram), size)
    repeats = fit_repeats(patterns, histogram.astype(float)) if patterns else np.zeros(0)
    plans = [_filled(histogram, size, patterns, repeats * share) for share in (1.0, 0.75, 0.5, 0.25, 0.1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _filled(
    histogram: np.ndarray, size: int, patterns: list[tuple[int, ...]], repeats: np.ndarray
) -> list[tuple[tuple[int, ...], int]]:
    """Patterns repeated as wanted, as far as there are documents, and the rest packed best-fit."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if patterns:
        for i in np.argsort(-repeats, kind="stable"):
            need = Counter(patterns[i])
            times = min([int(round(repeats[i])), *(int(left[x]) // n for x, n in need.items())])
            if times > 0:
                plan.append((patterns[i], times))
                for x, n in need.items():
                    left[x] -= n * times
    # Best fit, longest first; equal open sequences are kept as one entry with a count.
    room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            space = next((r for r in range(length, size) if room[r]), None)
            if space is None:
                per = size // length
                full, rest = divmod(count, per)
                if full:
                    room[size - per * length].append(((length,) * per, full))
                if rest:
                    room[size - rest * length].append(((length,) * rest, 1))
                count = 0
            else:
                held, times = room[space].pop()
                now = min(times, count)
                if times > now:
                    room[space].append((held, times - now))
                room[space - length].append(((*held, length), now))
                count -= now
    return plan + [entry for entries in room for entry in entries]


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Pack every document, ended by ``end_id``, into as few sequences of at most ``size`` tokens as can be found.

    Only documents longer than ``size`` are cut, into full pieces after a first
    one that may be shorter. Returns one row per piece: ``doc_id, piece, start``
    (tokens before it), ``length, ids_crc32, sequence_id, offset`` and, with
    ``keep_ids``, the token ids as 32-bit numbers. Null and empty texts are the
    end token alone. Repeated rows are packed as often as they occur. Other
    columns are ignored. ``tokenizer`` is the path of a byte-level BPE in
    ``tokenizers`` JSON format that every executor can read.
    """
    spark = docs.sparkSession
    path = f"{new_run_root(spark, 'packing')}/pieces"
    token_pieces(docs, tokenizer, size, end_id, id_col, text_col, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before",
        F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
    )
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        histogram[row["length"]] = row["count"]

    # Places for each length: from which rank on, in which sequence, and where in it.
    slots, sequence, ranks = [], 0, Counter()
    for lengths, times in plan_sequences(histogram, size):
        offset = 0
        for length in lengths:
            slots.append((length << 44 | ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 3)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() << 44 | batch.column("rank").to_numpy()
            slot = table[np.searchsorted(table[:, 0], key, "right") - 1]
            kept = {n: batch.column(n) for n in batch.schema.names if n != "rank"}
            yield pa.record_batch(kept | {
                "sequence_id": pa.array(slot[:, 1] + key - slot[:, 0], pa.int64()), "offset": pa.array(slot[:, 2], pa.int64()),
            })

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    names = [x.split()[0] for x in columns.split(", ")]
    return (
        pieces.join(counts.select("length", "task", "before"), ["length", "task"])
        .select(*names, (F.col("place") + F.coalesce("before", F.lit(0))).alias("rank"))
        .mapInArrow(place, f"{columns}, sequence_id long, offset long")
    )
