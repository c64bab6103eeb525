"""Vector search and near-duplicate vectors against brute force."""

import numpy as np
import pytest

from tradelake.llm import vectors


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    made = [(i, (centres[i % 6] + 0.12 * rng.standard_normal(16)).astype(np.float32).tolist(), i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, made[3][1], made[3][1], [1e30] * 16, [1.0, 2.0]]
    return made + [(300 + i, v, 1) for i, v in enumerate(odd)] + [(400, made[4][1], None)]


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_nearest(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "SEARCH_BLOCK", 70)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in vectors.nearest(df, df.where("vec_id % 7 = 0"), k=5).collect()]
    whole = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for i, v, _ in rows if usable(v)}
    want = []
    for q, a in whole.items():
        if q % 7 == 0:
            scores = [(-min(sum(x * y for x, y in zip(a, b, strict=True)), 2**63 - 1), i) for i, b in whole.items() if i != q and len(a) == len(b)]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:5])]
    same = lambda found: sorted((q, k, i, s) for q, k, i, s in found if abs(s) < 2**62)
    assert same(got) == same(want)
    assert vectors.nearest(df.limit(0), df).count() == 0


def test_bounds_exclude_most_pairs():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 64))
    made = np.floor(32 * (centres[np.arange(4000) % 40] + 0.4 * rng.standard_normal((4000, 64))))
    asked, scores = made[::50], made[::50] @ made.T
    least = np.sort(scores, axis=1)[:, -6]
    profiles = [(vectors.segment_profile(asked, s), vectors.segment_profile(made, s)) for s in vectors.SEGMENTS]
    kept = set(zip(*(x.tolist() for x in vectors.possible_pairs(profiles, least)), strict=True))
    assert set(zip(*(x.tolist() for x in np.nonzero(scores >= least[:, None])), strict=True)) <= kept
    assert len(kept) < 0.2 * scores.size
    ids = np.arange(4000)
    query, found, score = vectors.best_matches(ids[::50], asked, ids, made, 5)
    for i, q in enumerate(ids[::50]):
        order = [x for x in np.lexsort((ids, -scores[i])) if x != q][:5]
        assert found[query == q].tolist() == order and score[query == q].tolist() == scores[i][order].tolist()


def test_near_vectors(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 20)  # less than a cluster, so that some leaves are compared in blocks
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if usable(v) and any(v) and label is not None}
    links = {i: {j for j, (b, m) in unit.items() if i != j and label == m and len(a) == len(b) and a @ b >= 0.93} for i, (a, label) in unit.items()}
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert set(got) == {r[0] for r in rows}
    assert all(got[i].n_links <= len(links.get(i, ())) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(map(len, links.values())) > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in (300, 301, 302, 303, 304, 400))
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_deep_trees_keep_close_vectors_together(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 25)  # as many levels as half a million vectors have
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(rng.standard_normal((6000, 64)))
    aside = rng.standard_normal(one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    both = np.concatenate([one, 0.935 * one + np.sqrt(1 - 0.935**2) * aside])
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(both.tolist())], "vec_id long, embedding array<double>, label int")
    linked = vectors.near_vectors(df).where("n_links > 0").count()
    assert linked >= 0.9 * len(both)
