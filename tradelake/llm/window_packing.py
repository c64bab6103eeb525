"""Packing of tokenized documents into training windows with no padding, by minimum bin slack.

How many documents have which length is a histogram of at most ``size``
numbers, however large the corpus, and windows are planned on it alone. Each
window takes the longest length left and the lengths that together come
closest to filling it, which a subset-sum table held as bits tells. The same
choice then serves as many windows as there are documents for. Where no
choice fills a window, one more document is cut to fill it, and the rest of that document
is packed like any other. Documents find their windows by their rank among those of
equal length, so no task holds more than its own documents.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelake.sources.lake import new_run_root

KNOWN_WORDS = 300_000
FEW_PIECES = 100_000
# Python's split() also parts words at these, which tokenizers do not count as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(r"[^\t-\r ]+")

PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, task int, place long, ids binary"

# Words of these characters are split and lower-cased alike by any rule for Latin text. "<|" may begin a special token.
_PLAIN = re.compile("(?!.*<\\|)[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class PlainWords:
    """Token ids of many plain words at once, by a byte-level BPE with word ends.

    A zero byte stands for the end of each part of a word. Its tokens come first in the order of merging, so
    it joins the byte before it at once, and every part ends with a token that holds it.
    """

    def __init__(self, vocabulary: dict[str, int]):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in set(printable))}
        ranks, self._last = {}, np.zeros(max(vocabulary.values()) + 1, bool)
        for token, rank in vocabulary.items():
            self._last[rank] = last = token.endswith("</w>")
            packed = bytes(byte_of[c] for c in token.removesuffix("</w>"))
            if len(packed) == 1 or 0 not in packed:
                ranks.setdefault(packed + b"\0" * last, rank)
        self._encoding = tiktoken.Encoding("word_ends", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> Iterator[bytes]:
        parts = [_PARTS.findall(word.lower()) for word in words]
        ids = np.array(self._encoding.encode_ordinary("".join(["\0".join(p) + "\0" for p in parts])), "<u4")
        ends = np.flatnonzero(self._last[ids])[np.cumsum([len(p) for p in parts]) - 1] * 4 + 4
        packed, start = ids.tobytes(), 0
        for end in ends.tolist():
            yield packed[start:end]
            start = end


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, for tokenizers that drop white space.

    Most of the time goes into words met for the first time. Where the tokenizer lower-cases words and has word ends, plain
    ones take a faster way to the same ids.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._plain = PlainWords(spec["model"]["vocab"]) if _has_plain_words(spec) else None

    def __missing__(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        words = _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if self._plain:
            new = [word for word in set(words) if word not in self and _PLAIN.fullmatch(word)]
            if new:
                self.update(zip(new, self._plain.encode(new), strict=True))
        return b"".join(map(self.__getitem__, words))


def _has_plain_words(spec: dict) -> bool:
    """Whether a tokenizer lower-cases text, parts words as ``_PARTS`` does and merges bytes in the order of their ids."""
    split = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    model = spec["model"]
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split())) for m in model.get("merges", [])]
    return (
        steps == ["NFC", "Replace", "Lowercase"] and len(parts) == 2 and parts[0].get("pattern") == {"Regex": split}
        and model.get("end_of_word_suffix") == "</w>" and None not in merged and merged == sorted(merged)
    )


class Run(NamedTuple):
    """Equal pieces of documents of one length: ``count`` of them from rank ``rank`` on, ``start`` tokens into each."""

    source: int
    rank: int
    count: int
    start: int


class Slot(NamedTuple):
    """Where a run's pieces go: one to each of as many windows from ``window`` on, at ``offset``."""

    run: Run
    length: int
    window: int
    offset: int


def closest_lengths(counts: dict[int, int], size: int) -> list[int]:
    """Lengths, at most as many of each as there are, whose sum comes closest to ``size`` without exceeding it.

    Bit n of ``reached`` says whether some choice sums up to n. Each step adds a number of equal lengths.
    """
    steps, reached = [], 1
    full = (1 << (size + 1)) - 1
    for length in sorted((x for x in counts if x <= size), reverse=True):
        left, times = min(counts[length], size // length), 1
        while left > 0 and not reached >> size & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & full
            left, times = left - times, times * 2
        if reached >> size & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


class _Pool:
    """Pieces still to be placed, as runs for each length."""

    def __init__(self, histogram: dict[int, int]):
        self.counts = Counter({length: count for length, count in histogram.items() if count})
        self.runs: dict[int, list[Run]] = defaultdict(list)
        for length, count in self.counts.items():
            self.runs[length].append(Run(length, 0, count, 0))

    def add(self, length: int, run: Run) -> None:
        self.counts[length] += run.count
        self.runs[length].append(run)

    def take(self, length: int, count: int) -> Iterator[Run]:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length]
        while count:
            run = self.runs[length].pop()
            now = min(count, run.count)
            if now < run.count:
                self.runs[length].append(run._replace(rank=run.rank + now, count=run.count - now))
            yield run._replace(count=now)
            count -= now


def plan_windows(histogram: dict[int, int], size: int) -> list[Slot]:
    """Places for all pieces of the histogram, in windows that are full but for the last few.

    What the last full window leaves fills windows whose sizes are powers of two.
    """
    pool, slots, window = _Pool(histogram), [], 0
    total = sum(length * count for length, count in pool.counts.items())
    while total:
        room = size if total >= size else 1 << total.bit_length() - 1
        first = max((x for x in pool.counts if x <= room), default=0)
        chosen = [first] if first else []
        if first:
            pool.counts[first] -= 1
            chosen += closest_lengths(pool.counts, room - first)
            pool.counts[first] += 1
        need, slack = Counter(chosen), room - sum(chosen)
        cut = 0
        if slack:
            # The longest piece is cut, so that short ones stay whole. One that fits the gap cannot be left over.
            cut = max(x for x, n in pool.counts.items() if n > need[x])
            need[cut] += 1
        times = min(total // room, *(pool.counts[x] // n for x, n in need.items()))
        if room < size:
            times = 1
        offset = 0
        for length in chosen:
            placed = window
            for run in pool.take(length, times):
                slots.append(Slot(run, length, placed, offset))
                placed += run.count
            offset += length
        if cut:
            placed = window
            for run in list(pool.take(cut, times)):
                slots.append(Slot(run, slack, placed, offset))
                pool.add(cut - slack, run._replace(start=run.start + slack))
                placed += run.count
        window += times
        total -= room * times
    return slots


class _Places:
    """Finds the slots of a document's piece by its length and rank."""

    def __init__(self, slots: list[Slot]):
        self._bounds, self._slots = {}, {}
        by_source = defaultdict(list)
        for slot in slots:
            by_source[slot.run.source].append(slot)
        for source, own in by_source.items():
            bounds = sorted({s.run.rank for s in own})
            held = [[] for _ in bounds]
            for slot in sorted(own, key=lambda s: s.run.start):
                at = bisect_right(bounds, slot.run.rank) - 1
                while at < len(bounds) and bounds[at] < slot.run.rank + slot.run.count:
                    held[at].append((slot.run.start, slot.length, slot.window - slot.run.rank, slot.offset))
                    at += 1
            self._bounds[source], self._slots[source] = np.array(bounds, np.int64), held

    def __call__(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """``(start, length, window less rank, offset)`` of each part, in the piece's order."""
        return self._slots[length][int(np.searchsorted(self._bounds[length], rank, "right")) - 1]


def _tokenized(docs: DataFrame, tokenizer: str, size: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Documents as pieces of ``size`` tokens and a shorter last one (``PIECES``).

    ``place`` is a piece's number among those of equal length that the task made. It and the task name a piece.
    """
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [*[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer), np.array([end_id], "<u4").tobytes()
        task, places = TaskContext.get().partitionId(), Counter()
        pack = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = words.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    length = len(part) // 4
                    rows.append((doc, start, length, total, zlib.crc32(part), task, places[length], part))
                    places[length] += 1
                    held += len(part)
                if held > 16_000_000:
                    yield pack(rows)
                    rows, held = [], 0
            if rows:
                yield pack(rows)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def pack_windows(
    docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Pack every document, ended by ``end_id``, into windows of ``size`` tokens without padding.

    All windows are full, but for a few at the end whose lengths are powers of
    two. Documents longer than a window are cut at its multiples, others only where no choice of
    whole ones fills a window. Returns a row for each piece: ``doc_id, start`` (tokens of the
    document before it), ``length, ids_crc32, doc_tokens`` (of the whole document), ``sequence_id, offset``
    and, with ``keep_ids``, the token ids as 32-bit numbers.

    Null and empty texts are the end token alone. Repeated rows are packed as often as they occur;
    other columns are ignored. ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor can
    read; its tokens must not hold or depend on white space.
    """
    spark = docs.sparkSession
    path = f"{new_run_root(spark, 'window-packing')}/pieces"
    _tokenized(docs, tokenizer, size, end_id, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before",
        F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
    )
    # At most ``size`` rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_windows(histogram, size)
    places = _Places(slots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, (length, rank) in enumerate(zip(batch.column("length").to_pylist(), batch.column("rank").to_pylist(), strict=True)):
                found = places(length, rank)
                rows += [row] * len(found)
                parts += [(start, part, window + rank, offset) for start, part, window, offset in found]
            if not rows:
                continue
            start, part, window, offset = np.array(parts, np.int64).T
            own = batch.take(pa.array(rows, pa.int64()))
            whole = part == own.column("length").to_numpy()
            yield pa.record_batch({n: own.column(n) for n in ("doc_id", "doc_tokens", "task", "place", "ids_crc32")} | {
                "piece_length": own.column("length"), "whole": pa.array(whole),
                "start": pa.array(own.column("start").to_numpy() + start), "from_token": pa.array(start),
                "length": pa.array(part), "sequence_id": pa.array(window), "offset": pa.array(offset),
            })

    placed = (
        pieces.join(counts.select("length", "task", "before"), ["length", "task"])
        .select("doc_id", "doc_tokens", "task", "place", "ids_crc32", "length", "start", (F.col("place") + F.coalesce("before", F.lit(0))).alias("rank"))
        .mapInArrow(
            place,
            "doc_id long, doc_tokens long, task int, place long, ids_crc32 long, piece_length long, whole boolean, "
            "start long, from_token long, length long, sequence_id long, offset long",
        )
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    key = ["task", "piece_length", "place"]
    held = pieces.select("task", F.col("length").alias("piece_length"), "place", "ids")
    # Only the ids of pieces that were cut are read again. The plan tells how many there are, mostly few.
    cut = placed.where("not whole").drop("ids_crc32")
    if sum(slot.run.count for slot in slots if slot.length < slot.run.source) <= FEW_PIECES:
        cut = F.broadcast(cut)
    cut = held.join(cut, key).withColumn(
        "ids", F.substring("ids", F.col("from_token").cast("int") * 4 + 1, F.col("length").cast("int") * 4)
    ).withColumn("ids_crc32", F.crc32("ids"))
    whole = placed.where("whole")
    return (whole.join(held, key) if keep_ids else whole).select(*columns).unionByName(cut.select(*columns))
