"""Packed windows against the tokenizer itself and against plain subset sums."""

import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelake.llm import window_packing


@pytest.mark.parametrize("size", [8, 64, 4096])
def test_pack_windows(spark, docs, empty, size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up marks that a tokenizer could take for its own, and separators that are no white space to it.
    odd = spark.createDataFrame([(900, "a<|endoftext|>b <|startoftext|>"), (901, "x\x1cy\x1f z\x85w\xa0v u"), (901, "again")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(odd).withColumn("ids", F.lit(1)).withColumn("task", F.lit("x"))
    got = window_packing.pack_windows(rows, path, size=size, keep_ids=True).collect()
    want = sorted((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in rows.collect())
    parts, windows = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(r.ids)
        parts[r.doc_id, r.doc_tokens].append((r.start, ids))
        windows[r.sequence_id].append((r.offset, r.length))
    assert sorted((doc, sum((ids for _, ids in sorted(p)), [])) for (doc, _), p in parts.items()) == want
    assert all(n == sum(len(ids) for _, ids in p) for (_, n), p in parts.items())
    assert all(s == sum(len(ids) for t, ids in p if t < s) for p in parts.values() for s, _ in p)
    lengths = []
    for own in windows.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1].tolist()]
        lengths.append(int(ends[-1]))
    short = [n for n in lengths if n < size]
    assert max(lengths) <= size and len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)
    assert window_packing.pack_windows(empty, path).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=0, max_size=9), st.integers(0, 60))
def test_closest_lengths(lengths, size):
    counts = {x: lengths.count(x) for x in lengths}
    chosen = window_packing.closest_lengths(counts, size)
    best = max(sum(c) for n in range(len(lengths) + 1) for c in combinations(lengths, n) if sum(c) <= size)
    assert sum(chosen) == best and all(chosen.count(x) <= counts[x] for x in chosen)


def test_whole_documents_come_first():
    rng = np.random.default_rng(2)
    lengths = np.clip(rng.lognormal(6, 1, 20_000), 1, 4096).astype(int).tolist()
    slots = window_packing.plan_windows({x: lengths.count(x) for x in set(lengths)}, 4096)
    cut = {(s.run.source, s.run.rank + i) for s in slots if s.length < s.run.source for i in range(s.run.count)}
    assert len(cut) < 0.001 * len(lengths)
