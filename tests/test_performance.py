"""Returns of accounts against a day-by-day calculation in plain Python."""

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest

from tradelake.operators import performance
from tradelake.plans.common import silver


@pytest.mark.parametrize("days, flows, solutions, growth", [
    ([365, 0], [-100.0, 110.0], 1, 1.1),
    ([365, 100, 0], [-100.0, -50.0, 150.0], 1, 1.0),
    ([2, 1, 0], [-1.0, 5.0, -6.0], 2, None),  # factors 2 and 3
    ([2, 1, 0], [-1.0, 2.0, -1.0], 1, 1.0),  # one factor, twice
    ([2, 1, 0], [-1.0, 1.0, -1.0], 0, None),
    ([3, 2, 1, 0], [1.0, -6.0, 11.0, -6.0], 3, None),  # factors 1, 2 and 3
    ([365, 0], [0.0, 0.0], 0, None), ([365, 0], [0.0, 5.0], 0, None), ([365, 9], [-5.0, 0.0], 0, None),
    ([365, 1, 0], [-1e9, 1e-3, 1e-3], 1, None),
])
def test_money_weighted_return(days, flows, solutions, growth):
    found = performance.money_weighted_return(np.array(days), np.array(flows))
    assert found[0] == solutions
    if growth is not None:
        assert found[1] == pytest.approx(growth, rel=1e-6)


def test_lists_of_flows_are_solved_together():
    lists = [([2, 1, 0], [-1.0, 5.0, -6.0]), ([], []), ([0, 365], [110.0, -100.0]), ([0, 1, 2, 3], [-6.0, 11.0, -6.0, 1.0]), ([365, 100, 0], [-100.0, -50.0, 150.0])]
    bounds = np.cumsum([0, *(len(days) for days, _ in lists)])
    solutions, growth = performance.money_weighted_growth(bounds, *(np.concatenate(x) for x in zip(*lists)))
    assert solutions.tolist() == [2, 0, 1, 3, 1]
    assert growth == pytest.approx([np.nan, np.nan, 1.1, np.nan, 1.0], nan_ok=True)


def history(rows):
    """Price of an asset and worth of an account at the end of any day, straight from the trades."""
    paid, trades = defaultdict(lambda: [0, 0]), defaultdict(list)
    for r in rows:
        total = paid[r.asset, r.trading_date]
        total[0] += r.quantity * r.unit_price
        total[1] += r.quantity
        found = re.match(r".*?NotaNegociacao-(\d+)-", r.source_file)
        trades[found and found[1]].append(r)
    prices = defaultdict(dict)
    for (asset, day), (total, count) in sorted(paid.items()):
        if count:
            prices[asset][day] = float(total) / count

    def price(asset, day):
        known = prices[asset]
        before = [d for d in known if d <= day]
        return known[max(before)] if before else known[min(known)] if known else 0.0

    def worth(account, day):
        total = 0.0
        own = defaultdict(lambda: defaultdict(int))
        for r in trades[account]:
            own[r.asset][r.trading_date] += r.quantity if r.operation == "B" else -r.quantity
        for asset, net in own.items():
            sums = np.cumsum([net[d] for d in sorted(net)])
            held = max(0, -sums.min()) + sum(n for d, n in net.items() if d <= day)
            total += float(held) * price(asset, day)
        return total

    return trades, worth


def test_money_weighted_returns(spark, sf_small):
    rows = silver(spark, sf_small)
    got = {(r.account, r.year): r for r in performance.money_weighted_returns(rows).collect()}
    rows = rows.collect()
    trades, worth = history(rows)
    last = max(r.trading_date for r in rows).year
    want = 0
    for account, own in trades.items():
        for year in range(min(r.trading_date for r in own).year, last + 1):
            want += 1
            end = dt.date(year, 12, 31)
            flows = defaultdict(float, {(end - dt.date(year - 1, 12, 31)).days: -worth(account, dt.date(year - 1, 12, 31)), 0: worth(account, end)})
            for r in own:
                if r.trading_date.year == year and r.allocated_total_cost is not None:
                    flows[(end - r.trading_date).days] += r.allocated_total_cost * (-1 if r.operation == "B" else 1)
            flows = {d: f for d, f in flows.items() if abs(f) > 1e-9}
            found = got[account, year]
            if found.solutions == 1:
                g = found.growth ** (1 / (max(flows) - min(flows)))
                assert abs(sum(f * g**d for d, f in flows.items())) <= 1e-9 * sum(abs(f) * g**d for d, f in flows.items())
            # Signs on a fine grid of factors change at least as often as there are solutions to be seen on it.
            grid = np.linspace(-1.5, 1.5, 40_001)
            signs = np.sign(sum((f * np.exp(grid * (d - max(flows) / 2)) for d, f in flows.items()), np.zeros(len(grid))))
            signs = signs[signs != 0]
            seen = (signs[1:] != signs[:-1]).sum()
            assert seen <= found.solutions and (found.solutions != 1 or found.growth > 0)
            if found.solutions == 0:
                assert found.growth is None
    assert len(got) == want


@pytest.mark.parametrize("few_prices", [0, performance.FEW_PRICES])
def test_account_growth(spark, sf_small, few_prices):
    rows = silver(spark, sf_small)
    got = {r.account: r for r in performance.account_growth(rows, few_prices).collect()}
    rows = rows.collect()
    trades, worth = history(rows)
    last = max(r.trading_date for r in rows)
    assert set(got) == set(trades)
    # A day-by-day calculation takes long, so it covers the accounts with most trading days and some others.
    some = sorted(trades, key=lambda a: -len({r.trading_date for r in trades[a]}))
    for account in some[:3] + some[3::40]:
        own = trades[account]
        day = min(r.trading_date for r in own)
        index, peak, low, before = 1.0, 1.0, 1.0, worth(account, day - dt.timedelta(1))
        while day <= last:
            paid = {True: 0.0, False: 0.0}
            for r in own:
                if r.trading_date == day:
                    paid[r.operation == "B"] += r.allocated_total_cost or 0.0
            now = worth(account, day)
            if before + paid[True] > 0:
                index *= max(0.0, (now + paid[False]) / (before + paid[True]))
            peak = max(peak, index)
            low, before, day = min(low, index / peak), now, day + dt.timedelta(1)
        assert (got[account].growth, got[account].low_to_peak) == pytest.approx((index, low), rel=1e-9)


def test_prices_are_filled_in_for_every_trading_day():
    got = performance.filled_prices(np.array([10, 11, 13, 20]), np.array([13, 11]), np.array([3.0, 2.0]))
    assert got.tolist() == [2, 2, 2, 3, 3]
