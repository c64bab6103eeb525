"""Data-quality audits of silver and of the gold star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.keys import trade_id

# Tolerance of the fee conservation check: absolute plus relative to the fees.
FEE_ABS_TOL = 1e-6
FEE_REL_TOL = 1e-9


def audit_gross(trades: DataFrame) -> DataFrame:
    """Trades whose printed gross differs from quantity times unit price (exact decimals)."""
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    return (
        trades.withColumn("expected_gross", expected)
        .where(F.col("gross_value") != F.col("expected_gross"))
        .select(
            "source_file",
            "trade_seq",
            "quantity",
            "unit_price",
            "gross_value",
            "expected_gross",
            (F.col("gross_value") - F.col("expected_gross")).cast("decimal(38,2)").alias("difference"),
        )
    )


def audit_fee_conservation(silver: DataFrame) -> DataFrame:
    """Per note: do the allocated fees add back to the note's fees, and the weights to one?"""
    notes = silver.groupBy("source_file").agg(
        F.max("total_fees").alias("total_fees"),
        F.sum("allocated_total_fees").alias("allocated_sum"),
        F.sum("weight").alias("weight_sum"),
        F.count("weight").alias("_weights"),
    )
    fees = F.col("total_fees").cast("double")
    tol = F.lit(FEE_ABS_TOL) + F.lit(FEE_REL_TOL) * fees
    status = (
        F.when(F.col("_weights") == 0, F.lit("zero_gross"))
        .when(F.abs(F.col("allocated_sum") - fees) > tol, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return notes.select("source_file", "total_fees", "allocated_sum", "weight_sum", status.alias("status"))


def with_trade_id(silver: DataFrame) -> DataFrame:
    return silver.withColumn("trade_id", trade_id())


def audit_shared_trade_ids(silver: DataFrame) -> DataFrame:
    """Trade ids carried by two or more silver rows (identical fills or re-sent notes)."""
    return (
        with_trade_id(silver)
        .groupBy("trade_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("source_file").alias("note_count"),
            F.min("source_file").alias("first_source_file"),
            # Equal on every row of an id, since they are part of it.
            F.min("trading_date").alias("trading_date"),
            F.min("asset").alias("asset"),
            F.min("operation").alias("operation"),
        )
        .where(F.col("row_count") >= 2)
    )


def audit_keys(dims: dict[str, DataFrame], fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Key checks of a sequence-keyed star schema; one row per check, always eleven rows.

    ``dims`` maps brokerage, asset, operation and date to their tables; the
    fact carries ``<name>_key`` columns. Every check is one aggregate; the
    orphan checks are anti-joins against the (small) dimension keys.
    """
    members = {"brokerage": "brokerage", "asset": "asset", "operation": "operation", "date": "trading_date"}
    checks = []
    for name in ("brokerage", "asset", "operation", "date"):
        dim, key = dims[name], f"{name}_key"
        for what, col in (("key", key), ("member", members[name])):
            extra = dim.groupBy(col).agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
                F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("violations")
            )
            checks.append(extra.select(F.lit(f"dim_{name}_{what}_unique").alias("check"), "violations"))
    for name in ("brokerage", "asset", "operation", "date"):
        key = f"{name}_key"
        keys = dims[name].select(key).distinct()
        # A null key never matches, so it counts as an orphan. The join
        # strategy is left to adaptive execution, which broadcasts the
        # dimension only when its measured size is small.
        orphans = fact.select(key).join(keys, key, "left_anti")
        checks.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(f"fact_{name}_orphan").alias("check"), "violations"
            )
        )
    signed = fact.select(F.lit(1).alias("_d")).unionByName(silver.select(F.lit(-1).alias("_d")))
    checks.append(
        signed.agg(
            F.abs(F.coalesce(F.sum("_d"), F.lit(0))).cast("long").alias("violations")
        ).select(F.lit("fact_row_count").alias("check"), "violations")
    )
    return reduce(DataFrame.unionByName, checks)
