"""Runs of repeated words against their definition, tried for every period and stretch."""

import hashlib
import re
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


unit = st.lists(st.integers(0, 3), min_size=1, max_size=7)
text = st.lists(st.tuples(unit, st.integers(1, 9)), max_size=6).map(lambda ps: [x for u, n in ps for x in u * n])


@settings(max_examples=400, deadline=None)
@given(st.lists(text, min_size=1, max_size=5))
def test_find_runs(texts):
    first = np.cumsum([0, *map(len, texts)])
    got = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), first)
    assert [tuple(r) for r in got.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_long_runs():
    rng = np.random.default_rng(4)
    unit = rng.integers(0, 50, 900)
    parts = [rng.integers(0, 50, 5000), np.tile(unit, 7), np.full(30_000, 3), rng.integers(60, 90, 10), np.tile([1, 2], 20_000)]
    words = np.concatenate(parts)
    got = [tuple(r)[1:] for r in periodic_runs.find_runs(words, np.array([0, len(words)])).tolist()]
    ends = np.cumsum([0, *map(len, parts)])
    for i, period in ((1, 900), (2, 1), (4, 2)):
        assert any(q == period and s <= ends[i] and s + n >= ends[i + 1] for s, n, q in got)
    assert len(got) < 10


def test_repeated_runs(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK_BYTES", 2000)
    made = [(700, "go " * 40 + "\x0b stop"), (701, "a b a b a b a b c\n" * 5), (702, "été\x85 " * 8), (702, "x x x x x")]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string")).withColumn("runs", F.lit(1))
    found = periodic_runs.repeated_runs(rows)
    by_text = lambda r: (r.doc_id, r.text or "")
    got = sorted((r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
                 for r in periodic_runs.run_summary(found).na.fill(-1).collect())
    want = []
    for row in sorted(rows.collect(), key=by_text):
        words = WORD.findall(row.text or "")
        runs = plain_runs(words) if len(words) < 3000 else None
        if runs is None:  # one sentence over and over
            period = next(p for p in range(1, 99) if words[p:] == words[:-p])
            runs = [(0, len(words), period)]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(-1, -1, -1))
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        milli = 1000 * best[1] // best[2] if runs else -1
        want.append((row.doc_id, len(runs), *best, milli, digest("".join("%d,%d,%d\n" % r for r in runs)), digest(collapse(words, runs))))
    assert got == sorted(want)
    assert periodic_runs.run_summary(periodic_runs.repeated_runs(empty)).count() == 0
