"""Estimates and samples against exact answers computed here."""

import math
import os

from pyspark.sql import functions as F

from tradelake.operators import notes as note_ops
from tradelake.operators.reports import with_account
from tradelake.plans import notes, trades
from tradelake.plans.common import parsed_notes, silver


def test_distinct_asset_estimates_are_within_ten_percent(spark, sf_small):
    exact = {
        r.trading_date: r.n
        for r in silver(spark, sf_small).groupBy("trading_date").agg(F.count_distinct("asset").alias("n")).collect()
    }
    got = {r.trading_date: r.distinct_assets for r in trades.approx_distinct_assets_daily(spark, sf_small).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.1 * n for d, n in exact.items())


def test_quantiles_are_group_values_of_the_right_rank(spark, sf_small):
    values = {}
    for r in silver(spark, sf_small).select("asset", F.year("trading_date").alias("y"), "gross_value").collect():
        values.setdefault((r.asset, r.y), []).append(float(r.gross_value))
    for r in trades.approx_gross_quantiles(spark, sf_small).collect():
        group = sorted(values[(r.asset, r.year)])
        n = len(group)
        assert r.trades == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, math.floor(n * (q - 0.01)))
            hi = min(n, math.ceil(n * (q + 0.01)))
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert any(lo <= k <= hi for k in ranks), (r.asset, r.year, q, v)


def test_audit_sample_is_reproducible_and_near_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = sorted(r.file_path for r in notes.sample_notes_for_audit(spark, folder, seed=7).collect())
    again = sorted(r.file_path for r in notes.sample_notes_for_audit(spark, folder, seed=7).collect())
    other = sorted(r.file_path for r in notes.sample_notes_for_audit(spark, folder, seed=8).collect())
    assert first == again and first != other
    accepted = note_ops.accepted_notes(parsed_notes(spark, folder))
    per_year = {r.y: r.n for r in accepted.groupBy(F.year("trading_date").alias("y")).count().withColumnRenamed("count", "n").collect()}
    drawn = notes.sample_notes_for_audit(spark, folder, seed=7)
    got = {r.y: r.n for r in drawn.groupBy(F.year("trading_date").alias("y")).count().withColumnRenamed("count", "n").collect()}
    for year, n in per_year.items():
        bound = 4 * math.sqrt(n * 0.01 * 0.99) + 1
        assert abs(got.get(year, 0) - n * 0.01) <= bound


def test_no_note_carries_a_sketch_of_accounts(spark, sf_small, capsys):
    trades.approx_accounts_monthly(spark, sf_small).explain()
    steps = [x for x in capsys.readouterr().out.splitlines() if "approx_count_distinct" in x]
    assert steps and not any("source_file" in x.split("functions=")[0] for x in steps)
    exact = {
        r.m: (r.a, r.n)
        for r in with_account(silver(spark, sf_small)).groupBy(F.date_format("trading_date", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("account").alias("a"), F.count_distinct("source_file").alias("n")).collect()
    }
    got = {r.trade_month: (r.accounts, r.notes) for r in trades.approx_accounts_monthly(spark, sf_small).collect()}
    assert got.keys() == exact.keys()
    assert all(got[m][1] == n and abs(got[m][0] - a) <= 0.1 * a for m, (a, n) in exact.items())
