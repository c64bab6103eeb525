"""First-in-first-out matching of sells against earlier buy lots.

Per account and asset, trades are taken in time order (trading date, then
note name, then position in the note). A sell consumes the oldest open buy
units; units sold while nothing is open (holdings from before the data)
stay unmatched, and later buys never cover them.

The matching needs no loop. With ``Bb`` the quantity bought before a sell
and ``S`` the quantity sold up to and including it, the cumulative matched
quantity after sell ``i`` is ``C_i = S_i + min(0, min over j <= i of
(Bb_j - S_j))``: a running sum and a running minimum. A buy lot covering
the cumulative bought interval ``[start, end)`` is consumed up to the final
``C``; the cost of the units a sell matched is the cumulative cost curve of
the lots between ``C_{i-1}`` and ``C_i``, read by an as-of lookup. Every
running total is taken in two levels, over the trading days of an account
and asset and then within one day, so no window holds more than one day of
one account's trades in one asset (or more rows than the calendar has
days), however hot the account or asset. These totals are joined by merging:
there are nearly as many as trades, too many to broadcast from the driver.

Costs and proceeds are net of allocated fees: a buy lot costs its
``allocated_total_cost`` (gross plus fees) and a sell brings in its
``allocated_total_cost`` (gross minus fees); for a zero-gross note, whose
allocations are null, the gross value is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.reports import with_account
from tradelake.sources.lake import new_run_root

GROUP = ["account", "asset"]
_ORDER = ["trading_date", "source_file", "trade_seq"]
# Grouping key of an account: names without an account number form one
# group of their own ("" is never an account number).
_ACCOUNT_KEY = "_acct"
PAIR = [_ACCOUNT_KEY, "asset"]
DAY = [*PAIR, "trading_date"]
_IN_DAY = ["source_file", "trade_seq"]


def _running(order: list[Column | str], by: list[str] = PAIR, upto: int = Window.currentRow) -> Window:
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)


def _net(silver: DataFrame) -> DataFrame:
    amount = F.coalesce(F.col("allocated_total_cost"), F.col("gross_value").cast("double"))
    return with_account(silver).select(
        F.coalesce("account", F.lit("")).alias(_ACCOUNT_KEY),
        "account",
        "asset",
        *_ORDER,
        "operation",
        "quantity",
        amount.alias("net_amount"),
        (F.col("operation") == "B").alias("is_buy"),
    )


def _sequenced(silver: DataFrame) -> DataFrame:
    """Trades with bought-before, sold-through and the cost of earlier lots, in FIFO order.

    Running totals are taken in two levels: over the trading days of an
    account and asset (one row per day), then within one day. No window
    holds more than one day of one account's trades in one asset, or more
    rows than the calendar has days. The result is stored, as sells and lots
    both read it, some of them more than once.
    """
    rows = _net(silver)
    is_buy = F.col("is_buy")
    lot = is_buy & (F.col("quantity") > 0)
    buy_qty = F.when(is_buy, F.col("quantity")).otherwise(0)
    sell_qty = F.when(~is_buy, F.col("quantity")).otherwise(0)
    lot_cost = F.when(lot, F.coalesce("net_amount", F.lit(0.0))).otherwise(0.0)
    days = rows.groupBy(*DAY).agg(
        F.sum(buy_qty).alias("_day_bought"),
        F.sum(sell_qty).alias("_day_sold"),
        F.sum(lot_cost).alias("_day_cost"),
    )
    before_day = _running(["trading_date"], upto=-1)
    days = days.select(
        *DAY,
        F.coalesce(F.sum("_day_bought").over(before_day), F.lit(0)).alias("_bought_before_day"),
        F.coalesce(F.sum("_day_sold").over(before_day), F.lit(0)).alias("_sold_before_day"),
        F.coalesce(F.sum("_day_cost").over(before_day), F.lit(0.0)).alias("_cost_before_day"),
    )
    in_day = _running(_IN_DAY, by=DAY)
    in_day_before = _running(_IN_DAY, by=DAY, upto=-1)
    seq = rows.join(days.hint("merge"), DAY)
    seq = seq.select(
        *seq.columns,
        (F.col("_bought_before_day") + F.coalesce(F.sum(buy_qty).over(in_day_before), F.lit(0)))
        .cast("long")
        .alias("bought_before"),
        (F.col("_sold_before_day") + F.sum(sell_qty).over(in_day)).cast("long").alias("sold_through"),
        (F.col("_cost_before_day") + F.coalesce(F.sum(lot_cost).over(in_day_before), F.lit(0.0))).alias(
            "cost_before"
        ),
    ).drop("_bought_before_day", "_sold_before_day", "_cost_before_day")
    path = f"{new_run_root(silver.sparkSession, 'lots')}/sequenced"
    seq.write.parquet(path)
    return silver.sparkSession.read.schema(seq.schema).parquet(path)


def _sells(seq: DataFrame) -> DataFrame:
    """Sells with their cumulative matched quantity before (``c_prev``) and after (``c``).

    The running minimum of ``bought_before - sold_through`` is also taken in
    two levels: the least value of all earlier days, then within the day.
    """
    sells = seq.where(~F.col("is_buy")).withColumn("_slack", F.col("bought_before") - F.col("sold_through"))
    days = sells.groupBy(*DAY).agg(
        F.min("_slack").alias("_day_min"),
        F.max("sold_through").alias("_day_sold_through"),
    )
    before_day = _running(["trading_date"], upto=-1)
    through_day = _running(["trading_date"])
    days = days.select(
        *DAY,
        F.min("_day_min").over(before_day).alias("_min_before_day"),
        # Matched total after the day's last sell, and after the previous sell day.
        (F.col("_day_sold_through") + F.least(F.lit(0), F.min("_day_min").over(through_day))).alias("_c_day"),
    ).withColumn(
        "_c_before_day",
        F.coalesce(F.lag("_c_day").over(Window.partitionBy(*PAIR).orderBy("trading_date")), F.lit(0)),
    )
    in_day = _running(_IN_DAY, by=DAY)
    low = F.least(F.coalesce("_min_before_day", F.lit(0)), F.lit(0), F.min("_slack").over(in_day))
    sells = sells.join(days.hint("merge"), DAY).withColumn("c", F.col("sold_through") + low)
    prev_in_day = Window.partitionBy(*DAY).orderBy(*_IN_DAY)
    return sells.withColumn(
        "c_prev", F.coalesce(F.lag("c").over(prev_in_day), F.col("_c_before_day"))
    ).drop("_slack", "_min_before_day", "_c_day", "_c_before_day")


def _lots(seq: DataFrame) -> DataFrame:
    """Buy lots with their cumulative interval and the cost of all earlier lots."""
    # A lot of zero shares holds nothing to match, so it is left out.
    return seq.where(F.col("is_buy") & (F.col("quantity") > 0)).withColumns(
        {
            "lot_start": F.col("bought_before"),
            "unit_cost": F.col("net_amount") / F.col("quantity"),
        }
    )


def _cost_at(lots: DataFrame, points: DataFrame, pos: str) -> DataFrame:
    """Cost of the first ``points[pos]`` bought units of each account and asset (as-of lookup)."""
    lot_events = lots.select(
        *PAIR,
        F.col("lot_start").alias("_pos"),
        F.lit(0).alias("_kind"),
        F.struct("lot_start", "unit_cost", "cost_before").alias("_lot"),
        F.lit(None).cast("struct<source_file:string,trade_seq:int>").alias("_point"),
    )
    point_events = points.select(
        *PAIR,
        F.col(pos).alias("_pos"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<lot_start:bigint,unit_cost:double,cost_before:double>").alias("_lot"),
        F.struct("source_file", "trade_seq").alias("_point"),
    )
    w = _running(["_pos", "_kind"])
    found = (
        lot_events.unionByName(point_events)
        .withColumn("_at", F.last("_lot", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
    )
    cost = F.coalesce(
        F.col("_at.cost_before") + (F.col("_pos") - F.col("_at.lot_start")) * F.coalesce(F.col("_at.unit_cost"), F.lit(0.0)),
        F.lit(0.0),
    )
    return found.select("_point.source_file", "_point.trade_seq", cost.alias(f"cost_at_{pos}"))


def fifo_lots(silver: DataFrame) -> DataFrame:
    """One row per buy lot: how much of it later sells consumed and what stays open."""
    seq = _sequenced(silver)
    matched_total = _sells(seq).groupBy(*PAIR).agg(F.max("c").alias("_matched"))
    lots = _lots(seq).join(matched_total.hint("merge"), PAIR, "left")
    consumed = F.least(
        F.col("quantity"),
        F.greatest(F.lit(0), F.coalesce(F.col("_matched"), F.lit(0)) - F.col("lot_start")),
    )
    return lots.select(
        *GROUP,
        "source_file",
        "trade_seq",
        "trading_date",
        "quantity",
        "unit_cost",
        consumed.cast("long").alias("matched_quantity"),
        (F.col("quantity") - consumed).cast("long").alias("open_quantity"),
        ((F.col("quantity") - consumed) * F.col("unit_cost")).alias("open_cost"),
    )


def matched_sells(silver: DataFrame) -> DataFrame:
    """One row per sell: quantity matched against earlier lots, its cost and realised result.

    The per-sell cost needs an as-of lookup of the lot holding each matched
    unit, a running window over all lots and sells of one account and asset;
    ``realized_pnl`` avoids it by costing whole lots.
    """
    seq = _sequenced(silver)
    sells = _sells(seq)
    lots = _lots(seq)
    after = _cost_at(lots, sells, "c")
    before = _cost_at(lots, sells, "c_prev")
    # A trade is identified by its note and position.
    keys = ["source_file", "trade_seq"]
    out = sells.join(after.hint("merge"), keys).join(before.hint("merge"), keys)
    matched = (F.col("c") - F.col("c_prev")).cast("long")
    share = F.when(F.col("quantity") > 0, matched / F.col("quantity")).otherwise(F.lit(0.0))
    cost = F.col("cost_at_c") - F.col("cost_at_c_prev")
    proceeds = F.col("net_amount") * share
    return out.select(
        *GROUP,
        *keys,
        "trading_date",
        "quantity",
        matched.alias("matched_quantity"),
        (F.col("quantity") - matched).cast("long").alias("unmatched_quantity"),
        proceeds.alias("matched_proceeds"),
        cost.alias("matched_cost"),
        (proceeds - cost).alias("realized_pnl"),
    )


def realized_pnl(silver: DataFrame) -> DataFrame:
    """Realised result per account and asset: matched proceeds minus FIFO cost, after fees.

    The cost of all matched units is the sum over lots of their consumed
    quantity times unit cost, so no per-sell lookup is needed.
    """
    seq = _sequenced(silver)
    sells = _sells(seq)
    matched = (F.col("c") - F.col("c_prev")).cast("long")
    share = F.when(F.col("quantity") > 0, matched / F.col("quantity")).otherwise(F.lit(0.0))
    sold = sells.groupBy(*PAIR).agg(
        F.first("account").alias("account"),
        F.count(F.lit(1)).alias("sells"),
        F.sum("quantity").cast("long").alias("sold_quantity"),
        F.sum(matched).cast("long").alias("matched_quantity"),
        F.sum(F.col("net_amount") * share).alias("matched_proceeds"),
        F.max("c").alias("_matched"),
    )
    lots = _lots(seq).join(sold.select(*PAIR, "_matched").hint("merge"), PAIR)
    consumed = F.least(F.col("quantity"), F.greatest(F.lit(0), F.col("_matched") - F.col("lot_start")))
    cost = lots.groupBy(*PAIR).agg(F.sum(consumed * F.col("unit_cost")).alias("matched_cost"))
    out = sold.join(cost.hint("merge"), PAIR, "left").withColumn("matched_cost", F.coalesce("matched_cost", F.lit(0.0)))
    return out.select(
        *GROUP,
        "sells",
        "sold_quantity",
        "matched_quantity",
        (F.col("sold_quantity") - F.col("matched_quantity")).cast("long").alias("unmatched_quantity"),
        "matched_proceeds",
        "matched_cost",
        (F.col("matched_proceeds") - F.col("matched_cost")).alias("realized_pnl"),
    )
