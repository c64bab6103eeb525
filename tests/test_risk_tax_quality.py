"""Risk, monthly gains and quality summaries against plain Python over the same trades."""

import datetime as dt
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tradelake.operators import performance, quality, risk, tax
from tradelake.plans.common import run_lake, silver


def account(row):
    found = re.match(r".*?NotaNegociacao-(\d+)-", row.source_file)
    return found and found[1]


@pytest.fixture(scope="module")
def trades(spark, sf_small):
    return silver(spark, sf_small)


@pytest.fixture(scope="module")
def rows(trades):
    return trades.collect()


@pytest.mark.parametrize("few_prices", [0, performance.FEW_PRICES])
def test_account_risk(trades, rows, few_prices):
    got = {(r.account, r.asset): r for r in risk.account_risk(trades, few_prices).collect()}
    dates = sorted({r.trading_date for r in rows})
    paid, net = defaultdict(lambda: [0, 0]), defaultdict(lambda: defaultdict(int))
    for r in rows:
        paid[r.asset, r.trading_date][0] += r.quantity * r.unit_price
        paid[r.asset, r.trading_date][1] += r.quantity
        net[account(r), r.asset][r.trading_date] += r.quantity if r.operation == "B" else -r.quantity
    prices = {}
    for asset in {r.asset for r in rows}:
        series = [float(paid[asset, d][0]) / paid[asset, d][1] if paid.get((asset, d), (0, 0))[1] else None for d in dates]
        latest = next((p for p in series if p is not None), 0.0)
        prices[asset] = np.array([latest := latest if p is None else p for p in series])
    accounts = defaultdict(dict)
    for (who, asset), days in net.items():
        sums = np.cumsum([days[d] for d in sorted(days)])
        held = float(max(0, -sums.min()) + sums[-1])
        if held > 0:
            accounts[who][asset] = held * prices[asset][-1]
    assert set(got) == {(who, asset) for who, held in accounts.items() for asset in held}
    for who, held in accounts.items():
        changes = np.array([np.where(prices[a][:-1] > 0, prices[a][1:] / np.maximum(prices[a][:-1], 1e-300) - 1, 0) for a in held])
        worth = np.array(list(held.values()))
        covariance = np.cov(changes, bias=True).reshape(len(held), len(held))
        total = np.sqrt(worth @ covariance @ worth)
        found = [got[who, a] for a in held]
        near = pytest.approx
        slack = 1e-9 * worth.sum()
        assert [r.value for r in found] == near(worth)
        assert [r.own_risk for r in found] == near(worth * np.sqrt(np.diag(covariance)), abs=slack)
        assert [r.account_risk for r in found] == near([total] * len(found), abs=slack)
        assert [r.risk_share for r in found] == near(worth * (covariance @ worth) / total if total else 0 * worth, abs=slack)
        assert sum(r.risk_share for r in found) == near(total, abs=slack)


def test_account_risk_of_one_day(trades, rows):
    day = trades.where(trades.trading_date == rows[0].trading_date)
    found = risk.account_risk(day).collect()
    assert found and all(r.account_risk is None and r.own_risk is None and r.value > 0 for r in found)
    assert risk.account_risk(trades.limit(0)).count() == 0


def test_gains_of_one_asset():
    day = lambda month, d: dt.date(2024, month, d)
    found = tax.gains_by_month([
        (day(1, 2), 100, 1000.0, 0, 0.0), (day(1, 3), 100, 2000.0, 0, 0.0),  # 200 shares at 15
        (day(2, 1), 50, 500.0, 80, 1600.0),  # 50 of a day trade gain 10 each; 30 of the holding gain 5 each
        (day(3, 1), 0, 0.0, 200, 2000.0),  # 170 lose 5 each, 30 are uncovered
    ])
    assert found == {"2024-01": [0.0, 0.0, 0], "2024-02": [500.0, 150.0, 0], "2024-03": [0.0, -850.0, 30]}


def test_monthly_tax_gains(spark, trades, rows):
    days = defaultdict(lambda: [0, Fraction(0), 0, Fraction(0)])
    for r in rows:
        sums, at = days[account(r), r.asset, r.trading_date], 0 if r.operation == "B" else 2
        sums[at] += r.quantity
        sums[at + 1] += Fraction(r.allocated_total_cost or 0)
    holding, months = defaultdict(lambda: [0, Fraction(0)]), defaultdict(lambda: [Fraction(0), Fraction(0), 0])
    for (who, asset, date), (bought, paid, sold, got) in sorted(days.items(), key=lambda x: x[0][2]):
        month, own = months[who, f"{date:%Y-%m}"], holding[who, asset]
        both = min(bought, sold)
        if both:
            month[0] += both * (got / sold - paid / bought)
        if bought > both:
            own[0], own[1] = own[0] + bought - both, own[1] + (bought - both) * paid / bought
        for_sale = min(own[0], sold - both)
        if for_sale:
            cost = own[1] / own[0] * for_sale
            month[1] += for_sale * got / sold - cost
            own[0], own[1] = own[0] - for_sale, own[1] - cost
        month[2] += sold - both - for_sale
    losses = defaultdict(lambda: [Fraction(0), Fraction(0)])
    found = {(r.account, r.month): r for r in tax.monthly_tax_gains(trades).collect()}
    assert set(found) == set(months)
    for (who, month), (*gains, uncovered) in sorted(months.items(), key=lambda x: x[0][1]):
        left = [loss + gain for loss, gain in zip(losses[who], gains, strict=True)]
        losses[who] = [min(0, x) for x in left]
        r = found[who, month]
        assert r.uncovered == uncovered
        want = [float(x) for x in (*gains, *(max(0, x) for x in left))]
        assert [r.day_gain, r.other_gain, r.day_taxable, r.other_taxable] == pytest.approx(want, abs=0.005)


def test_quality_by_span(spark, trades, rows):
    lake = run_lake(spark, "quality-test")
    months = sorted({f"{r.trading_date:%Y-%m}" for r in rows})[:9]
    before = trades.where(f"date_format(trading_date, 'yyyy-MM') < '{months[-1]}'")
    quality.refresh_summaries(lake, before)
    old = {tuple(r) for r in quality.stored_summaries(lake).select("month", "brokerage", "gross", "_metadata.file_path").collect()}
    quality.refresh_summaries(lake, trades.where(f"date_format(trading_date, 'yyyy-MM') = '{months[-1]}'"))
    new = {tuple(r) for r in quality.stored_summaries(lake).select("month", "brokerage", "gross", "_metadata.file_path").collect()}
    assert old < new and {r[0] for r in new - old} == {months[-1]}  # other months' files stay as they are

    some = [r for r in rows if f"{r.trading_date:%Y-%m}" in months]
    found = {(r.brokerage, r.first_month, r.last_month): r for r in quality.quality_by_span(
        quality.stored_summaries(lake).where(f"month in ({', '.join(map(repr, months))})")).collect()}
    want = defaultdict(list)
    for r in some:
        for i, first in enumerate(months):
            for last in months[i:]:
                if first <= f"{r.trading_date:%Y-%m}" <= last:
                    want[r.brokerage, first, last].append(r)
    assert set(found) == set(want)
    for key, own in want.items():
        r = found[key]
        assert r.trades == len(own) and r.no_weight == sum(x.weight is None for x in own)
        assert r.wrong_gross == sum(x.gross_value != x.quantity * x.unit_price for x in own)
        assert r.accounts == pytest.approx(len({account(x) for x in own} - {None}), rel=0.05)
        assert r.assets == pytest.approx(len({x.asset for x in own}), rel=0.05)
        gross = np.array(sorted(float(x.gross_value) for x in own))
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            low, high = np.searchsorted(gross, value) + 1, np.searchsorted(gross, value, "right")
            assert value in gross and high >= np.floor(len(own) * (q - 0.01)) and low <= np.ceil(len(own) * (q + 0.01))
