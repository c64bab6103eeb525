"""Incremental gold loads: batch order, restarts and repeated loads."""

import uuid

import pytest
from pyspark.sql import functions as F

from tradelake.functions.keys import TRADE_ID_COLUMNS
from tradelake.operators.gold import DIMENSIONS
from tradelake.operators.loads import GoldStore
from tradelake.plans.common import silver
from tradelake.plans.loads import BATCH_COL, silver_with_batches
from tradelake.sources.lake import shared_root

STEPS = ("staged", "dimensions", "fact_staged", "committed")


class Stop(Exception):
    pass


def _store(spark):
    return GoldStore(spark, f"{shared_root(spark)}/loads-{uuid.uuid4().hex[:8]}")


def _snapshot(store):
    fact = sorted(tuple(r) for r in store.fact().collect())
    dims = {n: sorted(tuple(r) for r in store.dimension(n).collect()) for n in DIMENSIONS}
    return fact, dims


@pytest.fixture(scope="module")
def batches(spark, sf_small):
    rows = silver_with_batches(spark, sf_small).cache()
    dates = sorted(r[0] for r in rows.select(BATCH_COL).distinct().collect())
    cuts = [dates[len(dates) // 3], dates[2 * len(dates) // 3]]
    parts = [
        rows.where(F.col(BATCH_COL) < cuts[0]),
        rows.where((F.col(BATCH_COL) >= cuts[0]) & (F.col(BATCH_COL) < cuts[1])),
        rows.where(F.col(BATCH_COL) >= cuts[1]),
    ]
    return rows, parts


@pytest.fixture(scope="module")
def one_pass(spark, batches):
    rows, _ = batches
    store = _store(spark)
    store.load(rows, "all", order_col=BATCH_COL)
    return _snapshot(store)


def test_loading_batches_one_by_one_equals_one_pass(spark, batches, one_pass):
    _, parts = batches
    store = _store(spark)
    for i, part in enumerate(parts):
        store.load(part, f"part-{i}", order_col=BATCH_COL)
    assert _snapshot(store) == one_pass


def test_fact_keeps_the_rows_of_the_latest_batch_per_id(spark, batches, one_pass):
    rows, _ = batches
    fact, dims = one_pass
    # Brute force: group silver rows by the values that make a trade id and
    # keep the rows of the latest arrival date of each group.
    groups = {}
    for r in rows.collect():
        key = tuple(r[c] for c in TRADE_ID_COLUMNS)
        groups.setdefault(key, []).append(r[BATCH_COL])
    expected = sum(batch.count(max(batch)) for batch in groups.values())
    assert len(fact) == expected
    assert len({f[0] for f in fact}) == len(groups)
    for name, col in DIMENSIONS.items():
        members = [r[1] for r in dims[name]]
        assert len(members) == len(set(members)) == rows.select(col).distinct().count()


@pytest.mark.parametrize("stop_after", STEPS[:-1])
def test_a_stopped_load_finishes_as_if_never_stopped(spark, batches, one_pass, stop_after):
    rows, _ = batches
    store = _store(spark)

    def hook(load_id, step):
        if step == stop_after:
            raise Stop(step)

    with pytest.raises(Stop):
        store.load(rows, "all", order_col=BATCH_COL, on_step=hook)
    store.load(rows, "all", order_col=BATCH_COL)
    assert _snapshot(store) == one_pass
    # Submitting the committed load again changes nothing.
    store.load(rows, "all", order_col=BATCH_COL)
    assert _snapshot(store) == one_pass


def test_loading_the_last_batch_again_changes_nothing(spark, batches):
    _, parts = batches
    store = _store(spark)
    for i, part in enumerate(parts):
        store.load(part, f"part-{i}", order_col=BATCH_COL)
    before = _snapshot(store)
    store.load(parts[-1], "again", order_col=BATCH_COL)
    assert _snapshot(store) == before


def test_an_upsert_replaces_rows_whose_id_reappears(spark):
    store = _store(spark)
    base = spark.createDataFrame(
        [("a", "2024-01-02", 1), ("b", "2024-02-05", 2)], "asset string, d string, q int"
    )

    def silver_rows(df):
        from tradelake.sources.schemas import SILVER

        cols = {f.name: F.lit(None).cast(f.dataType) for f in SILVER.fields}
        cols.update(
            {
                "source_file": F.lit("n.txt"),
                "asset": F.col("asset"),
                "trading_date": F.to_date("d"),
                "quantity": F.col("q").cast("long"),
                "brokerage": F.lit("RICO"),
                "operation": F.lit("B"),
            }
        )
        return df.select(*[cols[f.name].alias(f.name) for f in SILVER.fields])

    store.load(silver_rows(base), "first")
    store.load(silver_rows(base.where(F.col("asset") == "a")), "second")
    assert store.fact().count() == 2  # the reappearing id replaced itself; the other month is untouched
    assert {r.trade_month for r in store.lake.read(GoldStore.FACT).select("trade_month").collect()} == {
        "2024-01",
        "2024-02",
    }


def test_stopped_load_is_finished_before_the_next_one(spark, sf_small):
    """A load that stopped after staging its months must not undo one that came later."""
    rows = silver(spark, sf_small)
    first, second = rows.where("crc32(cast(source_file as binary)) % 2 = 0"), rows.where("crc32(cast(source_file as binary)) % 2 = 1")

    def stop(load_id, step):
        if step == "fact_staged":
            raise Stop

    store, whole = _store(spark), _store(spark)
    with pytest.raises(Stop):
        store.load(first, "a", on_step=stop)
    store.load(second, "b")
    store.load(first, "a")
    whole.load(first, "a")
    whole.load(second, "b")
    ids = lambda s: sorted(r.trade_id for r in s.fact().select("trade_id").collect())
    assert ids(store) == ids(whole)


def test_whole_rows_are_not_shuffled_for_a_few_ids(spark, batches, capsys):
    _, parts = batches
    store = _store(spark)
    store.load(parts[0], "first", order_col=BATCH_COL)
    plans, replace = [], store.lake.replace

    def keep_plan(df, name, *rest):
        if name.endswith("fact_months"):
            capsys.readouterr()
            df.explain()
            plans.append(capsys.readouterr().out)
        replace(df, name, *rest)

    store.lake.replace = keep_plan
    store.load(parts[1], "second", order_col=BATCH_COL)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_staged_months_are_swapped_in_without_a_shuffle(spark, batches, monkeypatch):
    _, parts = batches
    store = _store(spark)
    swapped, swap = [], store.lake.replace_partitions

    def note_swap(df, name, partition_by, grouped=False):
        swapped.append((name, grouped))
        swap(df, name, partition_by, grouped)

    monkeypatch.setattr(store.lake, "replace_partitions", note_swap)
    store.load(parts[0], "first", order_col=BATCH_COL)
    assert swapped == [(store.FACT, True)]
    assert store.fact().count() > 0


def test_stored_rows_of_touched_months_are_not_shuffled(spark, batches, monkeypatch):
    _, parts = batches
    store = _store(spark)
    store.load(parts[0], "first", order_col=BATCH_COL)
    copied, replace = [], store.lake.replace

    def note_copied(df, name, partition_by=None, grouped=None, **rest):
        if name.endswith("fact_months"):
            copied.append(grouped.count())
        replace(df, name, partition_by, grouped, **rest)

    monkeypatch.setattr(store.lake, "replace", note_copied)
    store.load(parts[1], "second", order_col=BATCH_COL)
    assert len(copied) == 1 and copied[0] > 0
