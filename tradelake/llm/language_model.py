"""Scores of texts under an n-gram model that is learned from the corpus and kept in compact tries.

The model is a word bigram, interpolated with word frequencies, which fall back
on the spelling of words. Its successor lists grow with the corpus, so they are
dealt over shards by context. A shard keeps its part as a trie of two levels:
contexts, and for each context its successors with quantised probabilities.
Both levels are monotone sequences in Elias-Fano form in a memory-mapped file.
Each batch of documents asks a shard once for each distinct bigram.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import in_batches, pack, pieces, sorted_texts, unpack
from tradelake.llm.textbytes import LOWER, SpanHash, as_bytes, segment_ids, sorted_unique, text_chunks, word_spans

DISCOUNT = 0.9
UNSEEN = 0.05
LEVELS = 4096
SHARD_BYTES = 12_000_000
END = np.uint64(0x5851F42D4C957F2D)

CONTEXTS = 1 << 14
ASKED = "batch int, shard int, contexts binary, fans binary, successors binary, counts binary"
ANSWERED = "batch int, shard int, seen binary, backoffs binary, codes binary"
RESULT = "doc_id long, n_tokens long, n_known long, base_part double, score double"


class EliasFano:
    """A monotone sequence of whole numbers: low bits as they are, high bits in unary, in a mapped file."""

    def __init__(self, values: np.ndarray):
        self._count = len(values)
        last = int(values[-1]) if len(values) else 0
        self._low = max(0, (last // max(1, len(values))).bit_length() - 1)
        kind = np.uint8 if self._low <= 8 else np.uint16 if self._low <= 16 else np.uint32 if self._low <= 32 else np.uint64
        high = (values >> np.uint64(self._low)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + len(values) + 1 if len(values) else 1, dtype=bool)
        bits[high + np.arange(len(values))] = True
        self._lows = self._mapped((values & np.uint64((1 << self._low) - 1)).astype(kind))
        self._highs = self._mapped(np.packbits(bits))

    @staticmethod
    def _mapped(values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        with tempfile.TemporaryFile() as file:  # gone from its folder at once, and from the disk when unmapped
            values.tofile(file)
            file.flush()
            return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self._highs))[: self._count] - np.arange(self._count)
        return (high.astype(np.uint64) << np.uint64(self._low)) | self._lows.astype(np.uint64)


class Trie:
    """Contexts with the successors that training texts have, and their discounted probabilities.

    Probabilities are rounded down to ``LEVELS`` steps on a logarithmic scale,
    so that those of a context never add up to more than they should.
    """

    def __init__(self, contexts: np.ndarray, owners: np.ndarray, successors: np.ndarray, counts: np.ndarray):
        """``owners`` are positions in the ascending ``contexts``; (owner, successor) pairs are distinct and ascending."""
        self.contexts = EliasFano(contexts)
        sizes = np.bincount(owners, minlength=len(contexts))
        self.pointers = EliasFano(np.append(0, np.cumsum(sizes)).astype(np.uint64))
        self.successors = EliasFano(owners.astype(np.uint64) << np.uint64(32) | successors.astype(np.uint64))
        self.seen = np.bincount(owners, counts, minlength=len(contexts)).astype(np.int64)
        self.codes = quantise((counts - DISCOUNT) / np.maximum(self.seen[owners], 1))

    def find(self, contexts: np.ndarray, fans: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Frequency and number of successors of each context, and a code for each of its ``fans`` successors asked for."""
        known, pointers, keys = self.contexts.values(), self.pointers.values().astype(np.int64), self.successors.values()
        at = np.minimum(np.searchsorted(known, contexts), max(0, len(known) - 1))
        hit = known[at] == contexts if len(known) else np.zeros(len(contexts), bool)
        seen = np.where(hit, self.seen[at], 0) if len(known) else np.zeros(len(contexts), np.int64)
        width = np.where(hit, pointers[at + 1] - pointers[at], 0) if len(known) else seen
        wanted = np.repeat(at, fans).astype(np.uint64) << np.uint64(32) | successors.astype(np.uint64)
        place = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
        found = (keys[place] == wanted) & np.repeat(hit, fans) if len(keys) else np.zeros(len(wanted), bool)
        return seen, width, np.where(found, self.codes[place], 0).astype(np.uint16) if len(keys) else np.zeros(len(wanted), np.uint16)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Codes 1 to ``LEVELS`` for probabilities from 1e-12 to 1, rounded down; 0 stands for none."""
    steps = np.floor((np.log10(np.maximum(probabilities, 1e-300)) / 12 + 1) * (LEVELS - 1))
    return np.where(steps >= 0, np.minimum(steps, LEVELS - 1) + 1, 0).astype(np.uint16)


VALUES = np.append(0.0, 10.0 ** (12 * (np.arange(LEVELS) / (LEVELS - 1) - 1)))


def _spelling_keys(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(context, next byte) numbers of each word's letters and its end, and where each word's begin.

    The context is a hash of the three bytes before; a word starts after spaces and ends with one.
    """
    sizes = end - begin + 1
    bounds = np.append(0, np.cumsum(sizes))
    inner = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    at = np.repeat(begin, sizes) + inner
    padded = np.append(data, np.uint8(32)).astype(np.uint32)
    last = bounds[1:] - 1
    chars = padded[at]
    chars[last] = 32
    context = np.zeros(len(at), np.uint32)
    for back in (1, 2, 3):
        context = context << np.uint32(8) | np.where(inner >= back, padded[at - back], np.uint32(32))
    context = (context * np.uint32(0x9E3779B1)) >> np.uint32(18)
    return (context << np.uint32(8) | chars).astype(np.int64), bounds


def learn_spelling(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Log10 probability of each byte after each context, and the number of training tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, tokens = np.zeros(CONTEXTS * 256, np.int64), 0
        for chunk in text_chunks(batches, "text", 400_000):
            data, starts = as_bytes(chunk.column("text"))
            data = LOWER[data]
            begin, end, _ = word_spans(data, starts)
            totals += np.bincount(_spelling_keys(data, begin, end)[0], minlength=len(totals))
            tokens += len(begin) + chunk.num_rows
        keys = np.flatnonzero(totals)
        yield pa.record_batch({"key": pa.array(np.append(keys, -1), pa.int32()), "n": pa.array(np.append(totals[keys], tokens), pa.int64())})

    rows = docs.mapInArrow(count, "key int, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()  # a bounded table
    letters = rows[rows["key"] >= 0]
    counts = np.zeros((CONTEXTS, 256))
    counts.flat[letters["key"].to_numpy()] = letters["n"]
    overall = (counts.sum(axis=0) + 0.1) / (counts.sum() + 25.6)
    smoothed = (counts + 2 * overall) / (counts.sum(axis=1, keepdims=True) + 2)
    return np.log10(smoothed).astype(np.float32), int(rows.loc[rows["key"] < 0, "n"].sum())


class _Bigrams:
    """Tokens of a batch and its distinct bigrams, in ascending order of the context's hash."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, spelling: np.ndarray | None):
        words, spelled, counts = [], [], np.zeros(len(starts) - 1, np.int64)
        for a, b in pieces(starts):
            text = LOWER[data[starts[a] : starts[b]]]
            begin, end, bounds = word_spans(text, starts[a : b + 1] - starts[a])
            counts[a:b] = np.diff(bounds)
            if len(begin):
                words.append(SpanHash(text)(begin, end))
                if spelling is not None:
                    keys, heads = _spelling_keys(text, begin, end)
                    spelled.append(np.add.reduceat(spelling[keys].astype(np.float64), heads[:-1]))
        self.bounds = np.append(0, np.cumsum(counts + 1))
        self.tokens = np.full(self.bounds[-1], END, np.uint64)
        inside = np.ones(len(self.tokens), bool)
        inside[self.bounds[1:] - 1] = False
        self.is_word = inside
        if words:
            self.tokens[inside] = np.concatenate(words)
        self.spelled = np.concatenate(spelled) if spelled else np.zeros(0)
        order, first = sorted_unique(self.tokens)
        self.number = np.empty(len(order), np.int64)  # of each token among the distinct ones
        self.number[order] = segment_ids(np.append(first, len(order)))
        self.distinct = self.tokens[order[first]]
        before = np.roll(self.number, 1)
        before[self.bounds[:-1]] = np.searchsorted(self.distinct, END)  # a text begins after an end
        self.before = before
        bits = max(1, len(first).bit_length())
        pair = (before << bits | self.number).astype(np.uint64) << np.uint64(64 - 2 * bits)
        self._order, self._first = sorted_unique(pair)
        self.pair = np.empty(len(order), np.int64)  # of each token's bigram among the distinct ones
        self.pair[self._order] = segment_ids(np.append(self._first, len(order)))
        leaders = self._order[self._first]
        self.pair_context, self.pair_next = before[leaders], self.number[leaders]

    def ask(self, batch: int, trained: np.ndarray, bits: int) -> Iterator[tuple]:
        """Distinct bigrams for each shard, with how often training texts have them."""
        counts = np.bincount(self.pair, np.repeat(trained, np.diff(self.bounds)), minlength=len(self._first))
        fans = np.bincount(self.pair_context, minlength=len(self.distinct))
        for shard, a, b, i, j in self.shards(bits):
            yield (
                batch, shard, pack(self.distinct[a:b], "<u8"), pack(fans[a:b], "<u4"),
                pack(self.distinct[self.pair_next[i:j]] >> np.uint64(32), "<u4"), pack(counts[i:j], "<u4"),
            )

    def shards(self, bits: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Shard, and its ranges among the distinct tokens and the distinct bigrams."""
        owner = (self.distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self.distinct), np.int64)
        edges = np.searchsorted(owner, np.arange((1 << bits) + 1))
        inner = np.searchsorted(self.pair_context, edges)
        for shard in np.flatnonzero(np.diff(edges)):
            yield int(shard), edges[shard], edges[shard + 1], inner[shard], inner[shard + 1]


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Build a shard's trie from all training counts, then look up what each batch asks for."""
    contexts, sizes = unpack(table.column("contexts"), "<u8")
    fans, _ = unpack(table.column("fans"), "<u4")
    successors, widths = unpack(table.column("successors"), "<u4")
    counts, _ = unpack(table.column("counts"), "<u4")
    known = np.unique(contexts)
    owner = np.repeat(np.searchsorted(known, contexts), fans)
    taught = counts > 0
    bits = np.uint64(32 - max(1, len(known).bit_length()))
    pairs = (owner[taught].astype(np.uint64) << np.uint64(32) | successors[taught].astype(np.uint64)) << bits
    order, first = sorted_unique(pairs)
    total = np.add.reduceat(counts[taught][order].astype(np.int64), first) if len(order) else np.zeros(0, np.int64)
    leaders = np.flatnonzero(taught)[order[first]]
    trie = Trie(known, owner[leaders], successors[leaders], total)
    rows, a, i = [], 0, 0
    for batch, shard, size, width in zip(
        table.column("batch").to_pylist(), table.column("shard").to_pylist(), sizes, widths, strict=True
    ):
        seen, spread, codes = trie.find(contexts[a : a + size], fans[a : a + size], successors[i : i + width])
        rows.append((batch, shard, pack(seen, "<i8"), pack(spread, "<i8"), pack(codes, "<u2")))
        a, i = a + size, i + width
    return _table(rows, ANSWERED)


def _vocabulary(key: tuple, table: pa.Table) -> pa.Table:
    """Number of distinct tokens that a shard's training texts have."""
    contexts, _ = unpack(table.column("contexts"), "<u8")
    fans, _ = unpack(table.column("fans"), "<u4")
    counts, _ = unpack(table.column("counts"), "<u4")
    heads = np.cumsum(fans, dtype=np.int64) - fans  # every context has a successor
    taught = np.add.reduceat(counts, heads) > 0
    return pa.table({"words": pa.array([len(np.unique(contexts[taught]))], pa.int64())})


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [x.split()[0] for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    kinds = {"batch": pa.int32(), "shard": pa.int32()}

    def packed(name: str, column) -> pa.Array:
        if name in kinds:
            return pa.array(list(column), kinds[name])
        return pa.array(list(column), pa.binary())

    return pa.table({n: packed(n, c) for n, c in zip(names, columns, strict=True)})


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under a model learned from the documents for which ``trained`` holds.

    Letters A-Z are lower-cased; tokens are words between ASCII white space and
    one end. Returns ``doc_id, n_tokens, n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (add-half unigram) and ``score``
    (log10 probability of the text under the model). Null and empty texts are an
    end alone. ``trained`` may only depend on the id. Ids must be unique and not
    null; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), trained.alias("trained"))
    spelling, total = learn_spelling(rows.where("trained").select("text"))
    # The lowest bit of an id tells whether the document is in training.
    marked = rows.select((F.col("doc_id") * 2 + F.col("trained").cast("int")).alias("doc_id"), "text")
    batched, size = in_batches(marked, "doc_id", "text")
    bits = max(0, math.ceil(math.log2(max(1, size) / SHARD_BYTES)))
    texts = batched.groupBy("batch")
    spelling = docs.sparkSession.sparkContext.broadcast(spelling.ravel())  # CONTEXTS * 256 numbers

    def ask(key, table):
        ids, data, starts = sorted_texts(table)
        return _table(list(_Bigrams(data, starts, None).ask(key[0].as_py(), ids & 1, bits)), ASKED)

    def score(key, table, answers):
        ids, data, starts = sorted_texts(table)
        own = _Bigrams(data, starts, spelling.value)
        seen, spread = np.zeros(len(own.distinct), np.int64), np.zeros(len(own.distinct), np.int64)
        codes = np.zeros(len(own.pair_next), np.uint16)
        by_shard = {s: i for i, s in enumerate(answers.column("shard").to_pylist())}
        for shard, a, b, i, j in own.shards(bits):
            row = by_shard[shard]
            seen[a:b], spread[a:b], codes[i:j] = (
                np.frombuffer(answers.column(name)[row].as_buffer(), kind)
                for name, kind in (("seen", "<i8"), ("backoffs", "<i8"), ("codes", "<u2"))
            )
        count = seen[own.number]
        new = np.zeros(len(count))
        new[own.is_word] = 10.0 ** np.maximum(own.spelled, -250)
        alone = (count + UNSEEN * total * new) / (total * (1 + UNSEEN)) if total else new
        above = seen[own.before]
        likely = np.where(above > 0, VALUES[codes[own.pair]] + DISCOUNT * spread[own.before] / np.maximum(above, 1) * alone, alone)
        sums = lambda values: np.add.reduceat(values, own.bounds[:-1]) if len(ids) else values
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(np.diff(own.bounds), pa.int64()),
            "n_known": pa.array(sums((count > 0).astype(np.int64)), pa.int64()),
            "base_part": pa.array(sums(np.log10(count + 0.5)), pa.float64()),
            "score": pa.array(sums(np.log10(np.maximum(likely, 1e-300))), pa.float64()),
        })

    asked = texts.applyInArrow(ask, ASKED)
    answers = asked.groupBy("shard").applyInArrow(_answer, ANSWERED)
    scored = texts.cogroup(answers.groupBy("batch")).applyInArrow(score, RESULT)
    known = asked.groupBy("shard").applyInArrow(_vocabulary, "words long").agg(F.coalesce(F.sum("words"), F.lit(0)))
    return scored.select(
        F.shiftright("doc_id", 1).alias("doc_id"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_part") - F.col("n_tokens") * F.log10(F.lit(total) + 0.5 * (known.scalar() + 1))).alias("base_score"),
        "score",
    )
