"""Gold star schema: staging, dimensions, facts, the flat trade view and marts.

Two key schemes are supported:

* sequence keys (``*_seq``): 1-based position of a member among the sorted
  distinct members; cheap integers, valid only within one full rebuild;
* hash keys (``*_hash``): MD5 of the member's text; stable across
  incremental loads, so a fact row's keys can be computed from its own
  values without a lookup join.

Dimension lookups join the fact to a dimension; adaptive execution broadcasts
the dimension if its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.keys import member_key, trade_id
from tradelake.functions.names import hash_source, mask_source
from tradelake.operators.ranking import global_rank
from tradelake.sources.schemas import ALLOCATED, FEES

DIMENSIONS = {
    "brokerage": "brokerage",
    "asset": "asset",
    "operation": "operation",
    "date": "trading_date",
}

MEASURES = ["quantity", "unit_price", "gross_value", *FEES]


def stage_transactions(silver: DataFrame) -> DataFrame:
    """Silver with the file name replaced by its unsalted MD5; every row kept."""
    drop = {"source_file", "trade_seq", "total_fees", "file_path", "ingested_at"}
    rest = [c for c in silver.columns if c not in drop]
    return silver.select(hash_source(F.col("source_file")).alias("source_file_hash"), *rest)


# Sequence-keyed dimensions ----------------------------------------------------


def sequence_keys(members: DataFrame, key: str, key_name: str) -> DataFrame:
    """Number distinct members 1.. in ascending order (nulls last), without a single-task sort."""
    ranked = global_rank(members, [F.col(key).asc_nulls_last()], key_name)
    return ranked.select(key_name, key)


def dim_brokerage_seq(silver: DataFrame) -> DataFrame:
    return sequence_keys(silver.select("brokerage").distinct(), "brokerage", "brokerage_key")


def dim_asset_seq(silver: DataFrame) -> DataFrame:
    return sequence_keys(silver.select("asset").distinct(), "asset", "asset_key")


def operation_description(op: Column) -> Column:
    """'Buy' for B, 'Sell' for S, null for anything else."""
    return F.when(op == "B", F.lit("Buy")).when(op == "S", F.lit("Sell"))


def dim_operation_seq(silver: DataFrame) -> DataFrame:
    keyed = sequence_keys(silver.select("operation").distinct(), "operation", "operation_key")
    return keyed.withColumn("operation_description", operation_description(F.col("operation")))


def date_key_int(date: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("long")


def dim_date_seq(silver: DataFrame) -> DataFrame:
    """Traded dates only, keyed ``yyyyMMdd``, with calendar parts."""
    d = F.col("trading_date")
    return silver.select("trading_date").distinct().select(
        date_key_int(d).alias("date_key"),
        d.alias("trading_date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.quarter(d).cast("int").alias("quarter"),
    )


def fact_trades_seq(
    silver: DataFrame, dim_brokerage: DataFrame, dim_asset: DataFrame, dim_operation: DataFrame
) -> DataFrame:
    """Sequence-keyed fact with the masked file name; one row per silver row."""
    fact = (
        silver.join(dim_brokerage, silver["brokerage"].eqNullSafe(dim_brokerage["brokerage"]), "left")
        .drop(dim_brokerage["brokerage"])
        .join(dim_asset, silver["asset"].eqNullSafe(dim_asset["asset"]), "left")
        .drop(dim_asset["asset"])
        .join(
            dim_operation.select("operation_key", "operation"),
            silver["operation"].eqNullSafe(dim_operation["operation"]),
            "left",
        )
        .drop(dim_operation["operation"])
    )
    return fact.select(
        mask_source(F.col("source_file")).alias("source_file"),
        date_key_int(F.col("trading_date")).alias("date_key"),
        "brokerage_key",
        "asset_key",
        "operation_key",
        *MEASURES,
        "total_fees",
        "weight",
        *ALLOCATED,
        F.col("allocated_total_cost").alias("total_cost"),
    )


# Hash-keyed dimensions ----------------------------------------------------------


def dim_hash(silver: DataFrame, dimension: str) -> DataFrame:
    """Distinct members of one dimension with their MD5 key."""
    col = DIMENSIONS[dimension]
    return silver.select(col).distinct().select(
        member_key(F.col(col)).alias(f"{dimension}_key"), col
    )


def fact_trades_hash(silver: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Hash-keyed fact: trade id, four keys and the trade's measures.

    Keys are computed from the row's own values, so no lookup join is needed.
    ``extra`` lists input columns to carry after the fact columns.
    """
    return silver.select(
        trade_id().alias("trade_id"),
        member_key(F.col("trading_date")).alias("date_key"),
        member_key(F.col("asset")).alias("asset_key"),
        member_key(F.col("operation")).alias("operation_key"),
        member_key(F.col("brokerage")).alias("brokerage_key"),
        "unit_price",
        "quantity",
        "gross_value",
        *ALLOCATED,
        "allocated_total_cost",
        *(extra or []),
    )


def gold_trades(fact: DataFrame, dim_date: DataFrame, dim_operation: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Flat trade view: the fact with date, operation and asset looked up by key."""
    view = (
        fact.join(dim_date, "date_key", "left")
        .join(dim_operation.select("operation_key", "operation"), "operation_key", "left")
        .join(dim_asset, "asset_key", "left")
    )
    return view.select(
        "trade_id",
        "trading_date",
        "asset",
        "operation",
        "quantity",
        "unit_price",
        "gross_value",
        *ALLOCATED,
        "allocated_total_cost",
    )


def daily_asset_quantity(silver: DataFrame) -> DataFrame:
    """Traded quantity per day and asset; buys and sells both add (volume, not position)."""
    return silver.groupBy(F.col("trading_date").alias("trade_date"), "asset").agg(
        F.sum("quantity").cast("long").alias("qtt")
    )
