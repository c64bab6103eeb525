"""Stretches of text that repeat the same few words over and over, and texts without these repetitions.

A run with period q is a stretch in which words q apart are equal. Runs of at
least four periods contain a point of the grid 0, 2q, 4q, ... from which the next q words
equal those after them, so comparing a few words at the grid points of every period finds
candidates in n log n steps. How far a candidate reaches is read off a grammar of the text, built
by recompression: blocks of one symbol and then pairs of symbols are replaced by new symbols until
little is left. Equal stretches get equal symbols but for their ends, so two places are compared
in a few steps per level, however far they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.textbytes import SPACE, as_bytes, mix, text_chunks, word_spans

CHUNK_BYTES = 4_000_000
PERIODS = 4
LEAST_WORDS = 6
RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar:
    """Run-length grammar of symbols that tells how far two places agree.

    Each level has symbols and the positions where they begin, with the end added. Levels made from
    blocks of equal symbols and levels made from pairs take turns. The first and the last symbol must occur once.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        self._levels = [(symbols, np.arange(len(symbols) + 1))]
        new = int(symbols.max()) + 1
        while longest > 8 and len(self._levels) < 200:
            symbols, bounds = self._levels[-1]
            symbols, first, new = self._blocks(symbols, new) if len(self._levels) % 2 else self._pairs(symbols, new)
            self._levels.append((symbols, bounds[np.append(first, len(bounds) - 1)]))
            longest = longest * 7 // 8  # a pair level leaves about three quarters

    @staticmethod
    def _blocks(symbols: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray, int]:
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        count = np.diff(np.append(first, len(symbols)))
        out = symbols[first]
        several = np.flatnonzero(count > 1)
        kinds, kind = np.unique(out[several] * (len(symbols) + 1) + count[several], return_inverse=True)
        out[several] = new + kind
        return out, first, new + len(kinds)

    @staticmethod
    def _pairs(symbols: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray, int]:
        # A symbol is always on the same side, so pairs cannot overlap and equal stretches are paired alike.
        right = mix(symbols.astype(np.uint64) + np.uint64(new)) >> np.uint64(63) == 1
        heads = ~right[:-1] & right[1:]
        first = np.flatnonzero(np.append(True, ~heads))
        out = symbols[first]
        at = np.flatnonzero(np.append(heads, False)[first])
        kinds, kind = np.unique(out[at] * new + symbols[first[at] + 1], return_inverse=True)
        out[at] = new + kind
        return out, first, new + len(kinds)

    def agreement(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from each ``left`` and ``right`` on (``step`` 1), or before them (-1)."""
        at, other = left.copy(), right.copy()
        top = len(self._levels) - 1
        for level in range(top):
            self._advance(at, other, step, level, until_joined=True)
        for level in range(top, -1, -1):
            self._advance(at, other, step, level, until_joined=False)
        return np.abs(at - left)

    def _advance(self, at: np.ndarray, other: np.ndarray, step: int, level: int, until_joined: bool) -> None:
        """Move both places past equal symbols of a level, up to a difference or where both meet the next level's bounds."""
        symbols, bounds = self._levels[level]
        above = self._levels[level + 1][1] if level + 1 < len(self._levels) else None
        active = np.arange(len(at))
        while len(active):
            a, b = at[active], other[active]
            if until_joined:
                apart = (above[np.searchsorted(above, a)] != a) | (above[np.searchsorted(above, b)] != b)
                active, a, b = active[apart], a[apart], b[apart]
            i, j = np.searchsorted(bounds, a), np.searchsorted(bounds, b)
            on = (bounds[i] == a) & (bounds[j] == b)
            i, j = (i, j) if step > 0 else (i - 1, j - 1)
            on &= symbols[np.minimum(i, len(symbols) - 1)] == symbols[np.minimum(j, len(symbols) - 1)]
            active, a, b, i = active[on], a[on], b[on], i[on]
            far = bounds[i + 1] - bounds[i]
            if above is not None and level % 2 == 0:
                # Equal symbols in a row: pass as many of them as both places have.
                side = "right" if step > 0 else "left"
                ends = [above[np.searchsorted(above, x, side) - (step < 0)] for x in (a, b)]
                far = np.minimum(np.abs(ends[0] - a), np.abs(ends[1] - b))
            at[active], other[active] = a + step * far, b + step * far


def _grid_hits(hashes: dict[int, np.ndarray], period: int, reach: int) -> np.ndarray:
    """Grid points of a period, before ``reach``, whose next words equal those one period on."""
    # The least run has 3 * period equal pairs of words, or 5; the grid's step leaves so many to compare.
    width = 4 if period == 1 else min(16, 1 << (period + 1).bit_length() - 1)
    values = hashes[width]
    upto = min(reach, len(values) - period)
    if upto <= 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(values[: upto : 2 * period] == values[period : upto + period : 2 * period]) * (2 * period)


def _hashes(symbols: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of every 1, 2, 4, 8 and 16 symbols in a row."""
    out = {1: mix(symbols.astype(np.uint64))}
    for width in (1, 2, 4, 8):
        last = out[width]
        out[2 * width] = last[:-width] * np.uint64(0x9E3779B97F4A7C15) + (last[width:] ^ last[width:] >> np.uint64(29))
    return out


def _lined_up(words: np.ndarray, first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts end to end, a symbol of its own before each and after the last, and each text's start."""
    sizes = first[texts + 1] - first[texts]
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[np.append(starts - 1, len(symbols) - 1)] = False
    symbols[inside] = words[np.repeat(first[texts] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    symbols[~inside] = int(words.max(initial=0)) + 1 + np.arange(len(texts) + 1)
    return symbols, starts


def _reaches(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Every period that a text is long enough for, and where such texts end. Texts come longest first."""
    for period in range(1, int(sizes[0]) // PERIODS + 1 if len(sizes) else 1):
        texts = int(np.searchsorted(-sizes, -max(LEAST_WORDS, PERIODS * period), "right"))
        if not texts:
            return
        yield period, int(starts[texts - 1] + sizes[texts - 1])


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of texts given as word numbers; text ``i`` has ``words[first[i]:first[i + 1]]``.

    Rows of text, start, length and period, in this order.
    """
    sizes = np.diff(first)
    texts = np.argsort(-sizes, kind="stable")
    texts = texts[sizes[texts] >= LEAST_WORDS]
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    # Most texts have no candidate at all and need no grammar.
    symbols, starts = _lined_up(words, first, texts)
    hashes, some = _hashes(symbols), np.zeros(len(texts), bool)
    for period, reach in _reaches(sizes[texts], starts):
        hits = _grid_hits(hashes, period, reach)
        some[np.searchsorted(starts, hits, "right") - 1] |= len(hits) > 0
    texts = texts[some]
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    symbols, starts = _lined_up(words, first, texts)
    hashes, grammar = _hashes(symbols), Grammar(symbols, int(sizes[texts[0]]))

    found, waiting, upto = [], [], 1
    known, known_end = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64)

    def settle() -> None:
        """Extend the waiting candidates, and remember the runs, so that multiples of their periods are passed over."""
        at, period = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting.clear()
        new = (known[at] == 0) | (period % np.maximum(known[at], 1) != 0) | (at + 2 * period > known_end[at])
        at, period = at[new], period[new]
        begin = at - grammar.agreement(at, at + period, -1)
        end = at + period + grammar.agreement(at, at + period, 1)
        long = end - begin >= np.maximum(LEAST_WORDS, PERIODS * period)
        runs = np.unique(np.stack([begin, end, period], axis=1)[long], axis=0)
        found.append(runs)
        for a, b, p in runs.tolist():
            known[a:b], known_end[a:b] = p, b

    for period, reach in _reaches(sizes[texts], starts):
        if period > upto:
            if waiting:
                settle()
            upto *= 2
        hits = _grid_hits(hashes, period, reach)
        if len(hits):
            waiting.append((hits, np.full(len(hits), period)))
    if waiting:
        settle()
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # The same stretch also has multiples of its period: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    out = np.stack([texts[text], runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _word_numbers(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    offsets = np.append(0, np.cumsum(end - begin))
    letters = np.ascontiguousarray(data[~SPACE[data]])
    words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _collapsed(data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Texts of the words that no run repeats, joined by single spaces."""
    edge = np.zeros(len(begin) + 1, np.int64)
    np.add.at(edge, first[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(edge, first[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    # Every kept word but a text's last is followed by a space.
    text = np.searchsorted(first, kept, "right") - 1
    spaced = np.append(text[1:] == text[:-1], False)[: len(kept)]
    sizes = (end - begin)[kept] + spaced
    ends = np.cumsum(sizes)
    out = data[np.minimum(np.repeat(begin[kept] - (ends - sizes), sizes) + np.arange(sizes.sum()), max(0, len(data) - 1))]
    out[ends[spaced] - 1] = 0x20
    offsets = np.append(0, ends)[np.searchsorted(kept, first)]
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find stretches that repeat a few words at least four times, and collapse them.

    Words are what ASCII white space parts. A run is a stretch of at least six words and four
    periods that no neighbouring word extends; its period is the smallest number of words after
    which it repeats. Returns ``doc_id``, ``runs`` (``start``, counted in words from 0,
    ``length`` and ``period``, by start and then period) and ``collapsed``: the text without the words that repeat
    others of a run, joined by single spaces.

    Null, empty and blank texts have no runs and collapse to an empty text. Repeated rows each get a result; other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", CHUNK_BYTES):
            data, starts = as_bytes(batch.column("text"))
            begin, end, first = word_spans(data, starts)
            runs = find_runs(_word_numbers(data, begin, end), first)
            offsets = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(offsets), parts),
                "collapsed": _collapsed(data, starts, begin, end, first, runs).cast(pa.string()),
            })

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        work, f"doc_id {kind}, runs {RUNS}, collapsed string"
    )


def strongest_run(runs: Column) -> Column:
    """The run with most repetitions, the earliest among equals; null if there is none."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.lit(None).cast(RUNS[6:-1]), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_summary(found: DataFrame) -> DataFrame:
    """One line for each text of ``repeated_runs``: number of runs, the strongest one, and digests to compare results by."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
