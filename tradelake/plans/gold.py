"""Jobs that build the gold star schema from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import audits, gold, reports
from tradelake.plans.common import load_silver, run_lake, silver, store_silver
from tradelake.sources.lake import Lake
from tradelake.sources.schemas import SILVER
from tradelake.sources.tables import note_trades

SEQ_DIMENSIONS = {
    "brokerage": gold.dim_brokerage_seq,
    "asset": gold.dim_asset_seq,
    "operation": gold.dim_operation_seq,
    "date": gold.dim_date_seq,
}

# Names under which ``register_tables`` exposes the stored tables to SQL.
SQL_NAMES = {
    "silver_transactions": "silver/transactions",
    "dim_brokerage": "gold/dim_brokerage",
    "dim_asset": "gold/dim_asset",
    "dim_operation": "gold/dim_operation",
    "dim_date": "gold/dim_date",
    "fact_trades": "gold/fact_trades",
}


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.stage_transactions(silver(spark, tables_dir))


def stored_silver(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    """Silver of the feed, computed and stored once for the tables built from it."""
    store_silver(lake, silver(spark, tables_dir), "silver/transactions", allow_empty=True)
    return load_silver(lake, "silver/transactions", SILVER)


# Dimensions alone are built from the feed as it is: repeated rows cannot change a list of members.


def _seq_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = run_lake(spark, f"dim-{name}")
    lake.replace(SEQ_DIMENSIONS[name](note_trades(spark, tables_dir)), f"gold/dim_{name}")
    return lake.read(f"gold/dim_{name}")


def dim_brokerage_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _seq_dimension(spark, tables_dir, "brokerage")


def dim_asset_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _seq_dimension(spark, tables_dir, "asset")


def dim_operation_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _seq_dimension(spark, tables_dir, "operation")


def dim_date_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _seq_dimension(spark, tables_dir, "date")


def dim_brokerage_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_hash(note_trades(spark, tables_dir), "brokerage")


def dim_asset_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_hash(note_trades(spark, tables_dir), "asset")


def dim_operation_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_hash(note_trades(spark, tables_dir), "operation")


def dim_date_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_hash(note_trades(spark, tables_dir), "date")


def fact_trades_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hash-keyed fact of all silver into an empty table and return it."""
    lake = run_lake(spark, "fact-hash")
    lake.replace(gold.fact_trades_hash(silver(spark, tables_dir)), "gold/fact_trades")
    return lake.read("gold/fact_trades")


def gold_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat trade view over hash-keyed tables written from silver, exposed as ``gold_trades``."""
    lake = run_lake(spark, "gold-trades")
    rows = stored_silver(spark, tables_dir, lake)
    lake.replace(gold.fact_trades_hash(rows), "gold/fact_trades")
    for name in ("date", "operation", "asset", "brokerage"):
        lake.replace(gold.dim_hash(rows, name), f"gold/dim_{name}")
    view = gold.gold_trades(
        lake.read("gold/fact_trades"),
        lake.read("gold/dim_date"),
        lake.read("gold/dim_operation"),
        lake.read("gold/dim_asset"),
    )
    view.createOrReplaceTempView("gold_trades")
    return view


def build_full_gold(spark: SparkSession, rows: DataFrame, lake: Lake) -> DataFrame:
    """Replace the four sequence-keyed dimensions and the fact; return the stored fact."""
    for name, build in SEQ_DIMENSIONS.items():
        lake.replace(build(rows), f"gold/dim_{name}")
    fact = gold.fact_trades_seq(
        rows,
        lake.read("gold/dim_brokerage"),
        lake.read("gold/dim_asset"),
        lake.read("gold/dim_operation"),
    )
    lake.replace(fact, "gold/fact_trades")
    return lake.read("gold/fact_trades")


def silver_to_gold_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = run_lake(spark, "gold-full")
    return build_full_gold(spark, stored_silver(spark, tables_dir, lake), lake)


def audit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = run_lake(spark, "gold-audit")
    rows = stored_silver(spark, tables_dir, lake)
    fact = build_full_gold(spark, rows, lake)
    dims = {name: lake.read(f"gold/dim_{name}") for name in SEQ_DIMENSIONS}
    return audits.audit_keys(dims, fact, rows)


def daily_quantity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily quantity per asset to its own gold table and return it."""
    lake = run_lake(spark, "daily-quantity")
    lake.replace(gold.daily_asset_quantity(silver(spark, tables_dir)), "gold/daily_asset_quantity")
    return lake.read("gold/daily_asset_quantity")


def register_tables(spark: SparkSession, lake: Lake) -> list[str]:
    """Expose the stored silver and gold tables as temporary views under fixed names."""
    names = []
    for view, path in SQL_NAMES.items():
        if lake.exists(path):
            lake.read(path).createOrReplaceTempView(view)
            names.append(view)
    return names


def register_star(spark: SparkSession, tables_dir: str) -> None:
    """Build the full star schema and expose its tables to SQL under their fixed names."""
    lake = run_lake(spark, "gold-sql")
    build_full_gold(spark, stored_silver(spark, tables_dir, lake), lake)
    register_tables(spark, lake)


def fees_by_broker_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the star schema: trades, gross and allocated fees per broker and month."""
    register_star(spark, tables_dir)
    return spark.sql(reports.FEES_BY_BROKER_MONTH)


def star_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the star schema: volume and fees by quarter, broker and operation, with subtotals."""
    register_star(spark, tables_dir)
    return spark.sql(reports.VOLUME_BY_QUARTER)
