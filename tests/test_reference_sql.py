"""Every job that has reference SQL returns what that SQL returns."""

import os

import pytest
from compare import compare, duckdb_rows, spark_rows

from tradelake.plans import gold, gold_sql, ingest, ingest_sql, loads, notes, notes_sql, trades, trades_sql

CASES = {
    "silver_transactions": (trades.silver_transactions, trades_sql.SILVER_TRANSACTIONS),
    "note_totals": (trades.note_totals, trades_sql.NOTE_TOTALS),
    "trade_weights": (trades.trade_weights, trades_sql.TRADE_WEIGHTS),
    "allocate_fees": (trades.allocate_fees, trades_sql.ALLOCATE_FEES),
    "order_by_asset": (trades.order_by_asset, trades_sql.ORDER_BY_ASSET),
    "order_by_value": (trades.order_by_value, trades_sql.ORDER_BY_VALUE),
    "latest_trades": (trades.preview_gold, trades_sql.LATEST_TRADES),
    "positions": (trades.positions, trades_sql.POSITIONS),
    "cash_flow": (trades.cash_flow, trades_sql.CASH_FLOW),
    "asset_monthly_turnover": (trades.asset_monthly_turnover, trades_sql.ASSET_MONTHLY_TURNOVER),
    "top_assets_by_month": (trades.top_assets_by_month, trades_sql.TOP_ASSETS_BY_MONTH),
    "account_activity": (trades.account_activity, trades_sql.ACCOUNT_ACTIVITY),
    "broker_fee_rates": (trades.broker_fee_rates, trades_sql.BROKER_FEE_RATES),
    "asset_first_last_trade": (trades.asset_first_last_trade, trades_sql.ASSET_FIRST_LAST_TRADE),
    "year_end_holdings": (trades.year_end_holdings, trades_sql.YEAR_END_HOLDINGS),
    "account_year_results": (trades.account_year_results, trades_sql.ACCOUNT_YEAR_RESULTS),
    "audit_gross": (trades.audit_gross, trades_sql.AUDIT_GROSS),
    "audit_fee_conservation": (trades.audit_fee_conservation, trades_sql.AUDIT_FEE_CONSERVATION),
    "late_notes": (trades.late_notes, trades_sql.LATE_NOTES),
    "feed_repeats": (trades.feed_repeats, trades_sql.FEED_REPEATS),
    "redelivered_notes": (trades.redelivered_notes, trades_sql.REDELIVERED_NOTES),
    "duplicate_note_texts": (trades.duplicate_note_texts, trades_sql.DUPLICATE_NOTE_TEXTS),
    "mask_sources": (trades.mask_sources, trades_sql.MASK_SOURCES),
    "hash_sources": (trades.hash_sources, trades_sql.HASH_SOURCES),
    "scan_notes": (notes.scan_notes, ingest_sql.SCAN_NOTES),
    "ingest_pdf_landing": (ingest.ingest_pdf_landing, ingest_sql.INGEST_PDF_LANDING),
    "stage_transactions": (gold.stage_transactions, gold_sql.STAGE_TRANSACTIONS),
    "dim_brokerage_seq": (gold.dim_brokerage_seq, gold_sql.DIM_BROKERAGE_SEQ),
    "dim_asset_seq": (gold.dim_asset_seq, gold_sql.DIM_ASSET_SEQ),
    "dim_operation_seq": (gold.dim_operation_seq, gold_sql.DIM_OPERATION_SEQ),
    "dim_date_seq": (gold.dim_date_seq, gold_sql.DIM_DATE_SEQ),
    "dim_brokerage_hash": (gold.dim_brokerage_hash, gold_sql.DIM_BROKERAGE_HASH),
    "dim_asset_hash": (gold.dim_asset_hash, gold_sql.DIM_ASSET_HASH),
    "dim_operation_hash": (gold.dim_operation_hash, gold_sql.DIM_OPERATION_HASH),
    "dim_date_hash": (gold.dim_date_hash, gold_sql.DIM_DATE_HASH),
    "load_dimension": (loads.load_dimension, gold_sql.LOAD_DIMENSION),
    "daily_quantity_mart": (gold.daily_quantity_mart, gold_sql.DAILY_QUANTITY_MART),
    "fees_by_broker_month": (gold.fees_by_broker_month, gold_sql.FEES_BY_BROKER_MONTH),
    "star_volume_report": (gold.star_volume_report, gold_sql.VOLUME_BY_QUARTER),
    "silver_roundtrip": (loads.silver_roundtrip, gold_sql.SILVER_ROUNDTRIP),
    "silver_to_gold_full": (gold.silver_to_gold_full, gold_sql.SILVER_TO_GOLD_FULL),
    "audit_keys": (gold.audit_keys, gold_sql.AUDIT_KEYS),
    "note_lines": (notes.note_lines, notes_sql.NOTE_LINES),
    "note_headers": (notes.note_headers, notes_sql.NOTE_HEADERS),
    "br_dates": (notes.br_dates, notes_sql.BR_DATES),
    "br_amounts": (notes.br_amounts, notes_sql.BR_AMOUNTS),
    "note_fees": (notes.note_fees, notes_sql.NOTE_FEES),
    "trade_candidates": (notes.trade_candidates, notes_sql.TRADE_CANDIDATES),
    "normalize_assets": (notes.normalize_assets, notes_sql.NORMALIZE_ASSETS),
    "rejected_notes": (notes.rejected_notes, notes_sql.REJECTED_NOTES),
    "parse_notes": (notes.parse_notes, notes_sql.PARSE_NOTES),
    "text_to_silver": (notes.text_to_silver, notes_sql.TEXT_TO_SILVER),
    "audit_notes": (notes.audit_notes, notes_sql.AUDIT_NOTES),
    "combine_batches": (ingest.combine_batches, notes_sql.COMBINE_BATCHES),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf_small, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, sf_small))
    want = duckdb_rows(sf_small, sql)
    assert compare(*got, *want) is None, compare(*got, *want)


@pytest.mark.parametrize(
    "name", ["silver_transactions", "audit_gross", "feed_repeats", "redelivered_notes", "parse_notes", "rejected_notes"]
)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables beside the scale folders")
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = duckdb_rows(folder, sql)
    assert compare(*got, *want) is None, compare(*got, *want)
