"""Language identification of texts that may mix languages.

Each language has a smoothed distribution over character trigrams, learned
from labelled texts. A document is a mixture of languages whose units are its
words: expectation-maximisation estimates the share of each language from the
words' trigram likelihoods, and the set of languages with the best penalised
likelihood is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.textbytes import as_bytes, text_chunks

UNKNOWN = "und"
GRAMS = 1 << 16
CHUNK_BYTES = 400_000
ROUNDS = 20

RESULT = "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>"

# Bytes that belong to words: ASCII letters and every byte of a longer character.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of trigrams, one row per language; at most ``GRAMS`` numbers for each."""

    languages: tuple[str, ...]
    log_probs: np.ndarray


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram numbers around every letter, the first letter of each word, and the words before each text."""
    data, starts = as_bytes(pc.utf8_lower(pc.fill_null(column.cast(pa.string()), "")))
    letter = _LETTER[data]
    chars = np.where(letter, data, np.uint8(32)).astype(np.uint32)
    before, after = np.full(len(chars), 32, np.uint32), np.full(len(chars), 32, np.uint32)
    before[1:], after[:-1] = chars[:-1], chars[1:]
    edges = starts[:-1][np.diff(starts) > 0]
    before[edges] = 32
    after[edges[1:] - 1] = 32
    grams = ((before << 16 | chars << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    at = np.flatnonzero(letter)
    heads = np.flatnonzero(before[at] == 32)
    return grams[at], heads, np.searchsorted(at[heads], starts)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text. Rows without a label or a text teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for chunk in text_chunks(batches, "text", CHUNK_BYTES):
            langs = chunk.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = chunk.column("text").filter(pc.equal(langs.indices, code))
                counts = np.bincount(_trigrams(texts)[0], minlength=GRAMS)
                totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            grams = np.flatnonzero(counts)
            yield pa.record_batch({
                "lang": pa.array([lang] * len(grams), pa.string()),
                "gram": pa.array(grams, pa.int32()), "n": pa.array(counts[grams], pa.int64()),
            })

    rows = (
        docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, gram int, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toPandas()  # at most GRAMS rows for each language
    )
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.full((len(languages), GRAMS), 0.5)
    counts[rows["lang"].map({x: i for i, x in enumerate(languages)}).astype(int), rows["gram"]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of rows between bounds along the last axis; empty ranges give 0."""
    out = np.zeros((*values.shape[:-1], len(bounds) - 1))
    full = np.diff(bounds) > 0
    if full.any():
        out[..., full] = np.add.reduceat(values, bounds[:-1][full], axis=-1)
    return out


def mixtures(column: pa.Array, model: LanguageModel, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language shares of every text (one row per language), the order of languages by share, and how many are kept."""
    grams, heads, words = _trigrams(column)
    texts, count = len(column), len(model.languages)
    shares = np.full((count, texts), 1.0 / count)
    if len(heads):
        likely = np.stack([np.add.reduceat(row[grams].astype(np.float64), heads) for row in model.log_probs])
        likely = np.exp(np.maximum(likely - likely.max(axis=0), -60.0))
        doc = np.repeat(np.arange(texts), np.diff(words))
        size = np.maximum(np.diff(words), 1)
        for _ in range(rounds):
            joint = shares[:, doc] * likely
            joint /= joint.sum(axis=0)
            shares = _sums(joint, words) / size
    order = np.argsort(-shares, axis=0, kind="stable")
    kept = np.ones(texts, dtype=np.int64)
    if len(heads) and count > 1:
        # Penalised likelihood of the one, two, three, ... most frequent languages.
        best = np.full(texts, np.inf)
        every, word = np.arange(texts), np.arange(len(doc))
        whole, joint = np.zeros(texts), np.zeros(len(doc))
        for k, own in enumerate(order, 1):
            share = np.maximum(shares[own, every], 1e-12)
            whole += share
            joint += share[doc] * likely[own[doc], word]
            fit = _sums(np.log(np.maximum(joint / whole[doc], 1e-300)), words)
            cost = -2 * fit + 2 * (k - 1) * np.log(size + 1)
            kept[cost < best] = k
            best = np.minimum(best, cost)
    return shares, order, kept


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The languages of every text: ``doc_id, lang_pred, score, languages, shares``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``languages`` and ``shares`` hold the selected set. A text that is
    null or has no letter gets ``und``, score 0 and no languages, and so does
    every text if the model has seen no labelled one. Repeated rows are each
    answered; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for chunk in text_chunks(batches, "text", CHUNK_BYTES):
            text = chunk.column("text")
            has_letter = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if len(names):
                shares, order, kept = mixtures(text, model)
            else:
                has_letter[:] = False
            preds, scores, sets, parts = [], [], [], []
            for i, known in enumerate(has_letter):
                top = order[: kept[i], i] if known else []
                preds.append(names[top[0]] if known else UNKNOWN)
                scores.append(min(1.0, float(shares[top[0], i])) if known else 0.0)
                sets.append([names[x] for x in top])
                parts.append([float(shares[x, i]) for x in top])
            yield pa.record_batch({
                "doc_id": chunk.column("doc_id"), "lang_pred": pa.array(preds, pa.string()),
                "score": pa.array(scores, pa.float64()), "languages": pa.array(sets, pa.list_(pa.string())),
                "shares": pa.array(parts, pa.list_(pa.float64())),
            })

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    ).mapInArrow(predict, RESULT)
