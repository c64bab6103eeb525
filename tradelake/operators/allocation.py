"""Fee allocation: spread each note's fees over its trades by gross value.

A note (one ``source_file``) carries four fees that apply to the note as a
whole. Each trade gets ``weight = gross_value / note gross`` and every
allocated fee is ``fee * weight``; money is summed as exact decimals and only
the division and the allocations are doubles, so totals never depend on row
order.

Scale notes: the trades are hash-partitioned on the note once; removing
copies (clustered on note and position) and the note's gross total (a window
over the note) then reuse that partitioning, so silver costs one shuffle and
one scan. A note is one file, so its trades are bounded by one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.sources.schemas import ALLOCATED, FEES, MONEY, SILVER, SUM_MONEY, TRADES

TRADE_KEY = ["source_file", "trade_seq"]
NOTE_KEY = "source_file"


def distinct_trades(trades: DataFrame, key: list[str] = TRADE_KEY) -> DataFrame:
    """One row per trade: rows that share the trade key are copies of one trade."""
    return trades.dropDuplicates(key)


def conform_trades(trades: DataFrame) -> DataFrame:
    """Typed trade columns with a missing brokerage fee counted as 0."""
    return trades.withColumn("brokerage_fee", F.coalesce("brokerage_fee", F.lit(0).cast(MONEY)))


def note_totals(trades: DataFrame, note_key: str = NOTE_KEY) -> DataFrame:
    """Exact gross total and trade count of each note (buys and sells both add)."""
    return trades.groupBy(note_key).agg(
        F.sum("gross_value").cast(SUM_MONEY).alias("gross_total"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def weight_of(gross: Column, note_gross: Column) -> Column:
    """The trade's share of its note's gross, as a double; null for a zero total."""
    return F.when(note_gross != 0, gross.cast("double") / note_gross.cast("double"))


def with_allocation(df: DataFrame, note_gross: Column) -> DataFrame:
    """Add total_fees, weight, the allocated fees and the net amount.

    ``allocated_total_fees`` adds the four allocations in a fixed order
    (settlement, emoluments, brokerage, transfer). The net amount adds the
    fees to a buy's gross and subtracts them from anything else; sales are not
    negated. All allocations are null when the weight is null.
    """
    total_fees = (F.col(FEES[0]) + F.col(FEES[1]) + F.col(FEES[2]) + F.col(FEES[3])).cast(MONEY)
    df = df.withColumns(
        {"total_fees": total_fees, "weight": weight_of(F.col("gross_value"), note_gross)}
    )
    df = df.withColumns({f"allocated_{f}": F.col(f).cast("double") * F.col("weight") for f in FEES})
    allocated_sum = (
        F.col(ALLOCATED[0]) + F.col(ALLOCATED[1]) + F.col(ALLOCATED[2]) + F.col(ALLOCATED[3])
    )
    gross = F.col("gross_value").cast("double")
    return df.withColumn("allocated_total_fees", allocated_sum).withColumn(
        "allocated_total_cost",
        F.when(
            F.col("operation") == "B", gross + F.col("allocated_total_fees")
        ).otherwise(gross - F.col("allocated_total_fees")),
    ).withColumn(
        "allocated_total_cost",
        F.when(F.col("weight").isNotNull(), F.col("allocated_total_cost")),
    )


def allocate_trades(trades: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver rows from typed trades: dedupe, join note totals, allocate.

    ``keep`` lists extra input columns (such as ``ingested_at``) to carry
    through after the silver columns.
    """
    keep = keep or []
    by_note = trades.repartition(NOTE_KEY)
    base = conform_trades(distinct_trades(by_note)).select(*[f.name for f in TRADES.fields], *keep)
    gross_total = F.sum("gross_value").over(Window.partitionBy(NOTE_KEY)).cast(SUM_MONEY)
    out = with_allocation(base.withColumn("_gross_total", gross_total), F.col("_gross_total"))
    return out.select(*[f.name for f in SILVER.fields], *keep)


def trade_weights(trades: DataFrame) -> DataFrame:
    """Each trade's weight in its note, with its gross value."""
    return allocate_trades(trades).select("source_file", "trade_seq", "gross_value", "weight")


def allocated_fees(trades: DataFrame) -> DataFrame:
    """Per trade: the four allocated fees, their total and the net amount."""
    return allocate_trades(trades).select(
        "source_file",
        "trade_seq",
        "operation",
        *ALLOCATED,
        "allocated_total_cost",
    )
