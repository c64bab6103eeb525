"""Note clusters against a plain union-find over trades built here."""

from decimal import Decimal

from tradelake.operators import linking
from tradelake.operators.audits import with_trade_id
from tradelake.sources.lake import ensure_checkpoint_dir
from tradelake.sources.schemas import SILVER


def _silver(spark, rows):
    # Made-up trades: notes share a trade when all identifying values agree.
    full = []
    for note, seq, asset, qty in rows:
        full.append(
            (note, seq, None, "RICO", "B", asset, qty, Decimal("1.00"), Decimal("1.00"),
             *([Decimal("0.00")] * 5), 1.0, *([0.0] * 5), 1.0)
        )
    return spark.createDataFrame(full, SILVER)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in pairs.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def test_clusters_follow_chains_of_shared_trades(spark):
    rows = [
        ("e.txt", 1, "X", 1), ("d.txt", 1, "X", 1),  # e-d share X1
        ("d.txt", 2, "Y", 2), ("c.txt", 1, "Y", 2),  # d-c share Y2
        ("c.txt", 2, "Z", 3), ("a.txt", 1, "Z", 3),  # c-a share Z3: chain e-d-c-a
        ("b.txt", 1, "W", 4), ("f.txt", 1, "W", 4), ("f.txt", 2, "W", 4),
        ("g.txt", 1, "V", 5), ("g.txt", 2, "V", 5),  # identical fills in one note link nothing
        ("h.txt", 1, "U", 6),
    ]
    silver = _silver(spark, rows)
    ids = {}
    for r in with_trade_id(silver).collect():
        ids.setdefault(r.trade_id, set()).add(r.source_file)
    want = _union_find(ids)
    got = {r.source_file: (r.cluster, r.cluster_size) for r in linking.linked_notes(silver).collect()}
    assert got == want
    assert got["e.txt"] == ("a.txt", 4) and "g.txt" not in got and "h.txt" not in got


def test_labels_are_never_broadcast(spark, capsys):
    edges = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "src long, dst long")
    found = linking.connected_components(edges, checkpoint=False)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}


def test_few_labels_are_stored_in_few_files(spark):
    ensure_checkpoint_dir(spark)
    edges = spark.createDataFrame([(i + 1, i) for i in range(200) if i % 10], "src long, dst long")
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = linking.connected_components(edges)
        assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert {tuple(r) for r in found.collect()} == {(i, (i - 1) // 10 * 10 + 1) for i in range(1, 201)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_links_need_no_trade_ids(spark, capsys):
    # Made-up trades that differ only in which value is missing.
    silver = _silver(spark, [("a.txt", 1, "X", 1), ("b.txt", 1, "X", 1), ("c.txt", 1, None, 1)])
    edges = linking.note_links(silver)
    edges.explain()
    assert "to_json" not in capsys.readouterr().out
    assert [tuple(r) for r in edges.collect()] == [("b.txt", "a.txt")]
    swapped = silver.selectExpr("*").drop("asset", "operation").selectExpr("*", "if(source_file = 'a.txt', 'X', null) asset", "if(source_file = 'a.txt', null, 'X') operation")
    assert linking.note_links(swapped.where("source_file < 'c'")).count() == 0
