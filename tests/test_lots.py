"""FIFO lots and realised results against a plain-Python FIFO over the same trades."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tradelake.operators import lots
from tradelake.plans.common import silver


def _brute_force(rows):
    """Per account and asset, walk the trades in time order with a queue of open lots."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r.account, r.asset)].append(r)
    open_lots, sells = {}, {}
    for key, trades in groups.items():
        queue = deque()
        for t in sorted(trades, key=lambda t: (t.trading_date, t.source_file, t.trade_seq)):
            net = t.allocated_total_cost if t.allocated_total_cost is not None else float(t.gross_value)
            if t.operation == "B":
                if t.quantity > 0:
                    lot = [t.source_file, t.trade_seq, t.quantity, net / t.quantity]
                    queue.append(lot)
                    open_lots[(t.source_file, t.trade_seq)] = lot
                continue
            need, cost = t.quantity, 0.0
            while need and queue:
                lot = queue[0]
                take = min(need, lot[2])
                cost += take * lot[3]
                lot[2] -= take
                need -= take
                if lot[2] == 0:
                    queue.popleft()
            matched = t.quantity - need
            proceeds = net * matched / t.quantity if t.quantity else 0.0
            sells[(t.source_file, t.trade_seq)] = (matched, proceeds - cost)
    return {k: v[2] for k, v in open_lots.items()}, sells


@pytest.fixture(scope="module")
def trades(spark, sf_small):
    from tradelake.operators.reports import with_account

    return silver(spark, sf_small), with_account(silver(spark, sf_small)).collect()


def test_open_lots_match_a_plain_fifo(trades):
    df, rows = trades
    want_open, _ = _brute_force(rows)
    got = {(r.source_file, r.trade_seq): r.open_quantity for r in lots.fifo_lots(df).collect()}
    assert got == want_open


def test_realised_results_match_a_plain_fifo(trades):
    df, rows = trades
    _, want = _brute_force(rows)
    got = {(r.source_file, r.trade_seq): (r.matched_quantity, r.realized_pnl) for r in lots.matched_sells(df).collect()}
    assert got.keys() == want.keys()
    for key, (matched, pnl) in want.items():
        assert got[key][0] == matched
        assert got[key][1] == pytest.approx(pnl, rel=1e-9, abs=1e-6)


def test_realised_totals_per_account_and_asset_match_a_plain_fifo(trades):
    df, rows = trades
    _, per_sell = _brute_force(rows)
    pair_of = {(r.source_file, r.trade_seq): (r.account, r.asset) for r in rows}
    want = defaultdict(lambda: [0, 0.0])
    for key, (matched, pnl) in per_sell.items():
        want[pair_of[key]][0] += matched
        want[pair_of[key]][1] += pnl
    got = {(r.account, r.asset): (r.matched_quantity, r.realized_pnl) for r in lots.realized_pnl(df).collect()}
    assert got.keys() == want.keys()
    for pair, (matched, pnl) in want.items():
        assert got[pair][0] == matched
        assert got[pair][1] == pytest.approx(pnl, rel=1e-9, abs=1e-6)


def test_names_without_an_account_form_their_own_group(spark):
    from decimal import Decimal

    # Made-up trades: one buy and one sell of the same asset in notes without an account number.
    rows = [
        ("nota-a.txt", 1, "2024-01-02", "B", 10, 100.0),
        ("nota-b.txt", 1, "2024-01-03", "S", 4, 60.0),
    ]
    df = spark.createDataFrame(
        [(f, s, d, op, "ACME ON", q, Decimal("0.00"), c) for f, s, d, op, q, c in rows],
        "source_file string, trade_seq int, trading_date string, operation string, asset string, "
        "quantity bigint, gross_value decimal(18,2), allocated_total_cost double",
    ).withColumn("trading_date", F.to_date("trading_date"))
    out = lots.fifo_lots(df).collect()
    assert [(r.account, r.open_quantity) for r in out] == [(None, 6)]
    pnl = lots.realized_pnl(df).collect()[0]
    assert pnl.account is None and pnl.matched_quantity == 4
    assert pnl.realized_pnl == pytest.approx(60.0 - 4 * 10.0)


def test_running_totals_are_never_broadcast(trades, capsys):
    df, _ = trades
    for result in (lots.realized_pnl(df), lots.fifo_lots(df), lots.matched_sells(df)):
        result.explain()
        assert "Broadcast" not in capsys.readouterr().out
