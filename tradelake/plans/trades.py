"""Jobs over the typed trade feed: silver, allocation views, reports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import assets, audits, deliveries, linking, lots, performance, quality, reports, risk, tax
from tradelake.operators.allocation import conform_trades, distinct_trades, note_totals as totals_of
from tradelake.operators.ranking import global_rank
from tradelake.plans.common import feed_rows, load_silver, run_lake, silver, store_silver
from tradelake.sources import tables
from tradelake.sources.schemas import ALLOCATED, SILVER


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from the typed feed, replace the stored silver table, return it."""
    lake = run_lake(spark, "silver")
    store_silver(lake, silver(spark, tables_dir), "silver/transactions", probe=feed_rows(spark, tables_dir))
    return load_silver(lake, "silver/transactions", SILVER)


def note_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = conform_trades(distinct_trades(tables.note_trades(spark, tables_dir)))
    return totals_of(trades)


def trade_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir).select("source_file", "trade_seq", "gross_value", "weight")


def allocate_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir).select(
        "source_file", "trade_seq", "operation", *ALLOCATED, "allocated_total_cost"
    )


def order_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver's storage order: date, file, asset, then position in the note."""
    rows = silver(spark, tables_dir).select("source_file", "trade_seq", "trading_date", "asset")
    order = [F.col(c).asc() for c in ("trading_date", "source_file", "asset", "trade_seq")]
    return global_rank(rows, order)


def order_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and file ascending, largest gross first within a note."""
    rows = silver(spark, tables_dir).select("source_file", "trade_seq", "trading_date", "gross_value")
    order = [F.asc("trading_date"), F.asc("source_file"), F.desc("gross_value"), F.asc("trade_seq")]
    return global_rank(rows, order)


def preview_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_trades(silver(spark, tables_dir), 10)


# Reports -------------------------------------------------------------------


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.positions(silver(spark, tables_dir))


def cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cash_flow(silver(spark, tables_dir))


def asset_monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.asset_monthly_turnover(silver(spark, tables_dir))


def top_assets_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_assets_by_month(silver(spark, tables_dir), 10)


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_activity(silver(spark, tables_dir))


def broker_fee_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.broker_fee_rates(silver(spark, tables_dir))


def asset_first_last_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.asset_first_last_trade(silver(spark, tables_dir))


def year_end_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_end_holdings(silver(spark, tables_dir))


def account_year_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_year_results(silver(spark, tables_dir))


def approx_distinct_assets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_assets_daily(silver(spark, tables_dir))


def approx_accounts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_accounts_monthly(silver(spark, tables_dir))


def approx_gross_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_gross_quantiles(silver(spark, tables_dir))


# Audits and delivery checks -----------------------------------------------------


def audit_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = conform_trades(distinct_trades(tables.note_trades(spark, tables_dir)))
    return audits.audit_gross(trades)


def audit_fee_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_fee_conservation(silver(spark, tables_dir))


def audit_shared_trade_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_shared_trade_ids(silver(spark, tables_dir))


def linked_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_lake(spark, "linked-notes")
    return linking.linked_notes(silver(spark, tables_dir))


def late_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_notes(tables.note_trades(spark, tables_dir), 7)


def feed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.feed_repeats(tables.note_trades(spark, tables_dir))


def redelivered_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.redelivered_notes(tables.note_texts(spark, tables_dir))


def duplicate_note_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.duplicate_note_texts(tables.note_texts(spark, tables_dir))


def _all_source_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.source_names(
        tables.note_texts(spark, tables_dir), tables.note_trades(spark, tables_dir)
    )


def mask_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.masked_sources(_all_source_names(spark, tables_dir))


def hash_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.hashed_sources(_all_source_names(spark, tables_dir))


# Holdings and classification ---------------------------------------------------


def fifo_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lots.fifo_lots(silver(spark, tables_dir))


def realized_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lots.realized_pnl(silver(spark, tables_dir))


def asset_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assets.asset_classes(silver(spark, tables_dir))


# Performance --------------------------------------------------------------------


def money_weighted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver once, as flows, holdings and prices each read it."""
    lake = run_lake(spark, "returns")
    lake.replace(silver(spark, tables_dir), "silver/transactions")
    return performance.money_weighted_returns(lake.read("silver/transactions", SILVER))


def account_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.account_growth(silver(spark, tables_dir))


def account_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.account_risk(silver(spark, tables_dir))


def monthly_tax_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax.monthly_tax_gains(silver(spark, tables_dir))


# Quality ------------------------------------------------------------------------


def quality_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of every month and broker, and answer all spans of months from these."""
    lake = run_lake(spark, "quality")
    quality.refresh_summaries(lake, silver(spark, tables_dir))
    return quality.quality_by_span(quality.stored_summaries(lake))
