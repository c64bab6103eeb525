"""Reports over silver: positions, cash flow, turnover, rankings and estimates.

Every report is a grouped aggregate; Spark runs the partial (map-side) step
before the shuffle, so a hot account or asset is combined inside each task
before it moves. Running totals are computed over daily aggregates, never
over raw trades, so a window's partition is bounded by the number of trading
days of one account (and asset), not by its number of trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.names import account_of, trade_month
from tradelake.sources.schemas import SUM_MONEY

_RUNNING = Window.unboundedPreceding


def with_account(silver: DataFrame) -> DataFrame:
    return silver.withColumn("account", account_of(F.col("source_file")))


def _signed_quantity() -> F.Column:
    return F.when(F.col("operation") == "B", F.col("quantity")).otherwise(-F.col("quantity"))


def positions(silver: DataFrame) -> DataFrame:
    """Running share position per account and asset, one row per traded day."""
    daily = with_account(silver).groupBy("account", "asset", "trading_date").agg(
        F.sum(_signed_quantity()).cast("long").alias("day_net")
    )
    w = (
        Window.partitionBy("account", "asset")
        .orderBy("trading_date")
        .rowsBetween(_RUNNING, Window.currentRow)
    )
    return daily.withColumn("position", F.sum("day_net").over(w).cast("long"))


def cash_flow(silver: DataFrame) -> DataFrame:
    """Daily and cumulative cash of each account: buys pay, sales receive, net of fees."""
    signed = F.when(F.col("operation") == "B", -F.col("allocated_total_cost")).otherwise(
        F.col("allocated_total_cost")
    )
    daily = with_account(silver).groupBy("account", "trading_date").agg(
        F.coalesce(F.sum(signed), F.lit(0.0)).alias("day_cash")
    )
    w = Window.partitionBy("account").orderBy("trading_date").rowsBetween(_RUNNING, Window.currentRow)
    return daily.withColumn("cumulative_cash", F.sum("day_cash").over(w))


def asset_monthly_turnover(silver: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(SUM_MONEY)
    is_buy = F.col("operation") == "B"
    return silver.groupBy("asset", trade_month(F.col("trading_date")).alias("trade_month")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.coalesce(F.sum(F.when(is_buy, F.col("gross_value"))), zero).cast(SUM_MONEY).alias("buy_gross"),
        F.coalesce(F.sum(F.when(~is_buy, F.col("gross_value"))), zero).cast(SUM_MONEY).alias("sell_gross"),
    )


def top_assets_by_month(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` assets with the largest gross value of each month (ties by asset)."""
    monthly = silver.groupBy(trade_month(F.col("trading_date")).alias("trade_month"), "asset").agg(
        F.sum("gross_value").cast(SUM_MONEY).alias("gross")
    )
    w = Window.partitionBy("trade_month").orderBy(F.desc("gross"), F.asc("asset"))
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("trade_month", "rank", "asset", "gross")
    )


def account_activity(silver: DataFrame) -> DataFrame:
    return with_account(silver).groupBy(
        "account", trade_month(F.col("trading_date")).alias("trade_month")
    ).agg(
        F.count_distinct("source_file").alias("notes"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("gross_value").cast(SUM_MONEY).alias("gross"),
        F.sum("allocated_total_fees").alias("fees"),
    )


def note_level(silver: DataFrame) -> DataFrame:
    """One row per note: its broker, date, total fees and gross total."""
    return silver.groupBy("source_file").agg(
        F.min("brokerage").alias("brokerage"),
        F.min("trading_date").alias("trading_date"),
        F.max("total_fees").alias("total_fees"),
        F.sum("gross_value").cast(SUM_MONEY).alias("gross_total"),
    )


def broker_fee_rates(silver: DataFrame) -> DataFrame:
    """Fees per broker and month in basis points of gross, each note's fees counted once."""
    notes = note_level(silver).where(F.col("gross_total") != 0)
    out = notes.groupBy("brokerage", trade_month(F.col("trading_date")).alias("trade_month")).agg(
        F.count(F.lit(1)).alias("notes"),
        F.sum("total_fees").cast(SUM_MONEY).alias("fees"),
        F.sum("gross_total").cast(SUM_MONEY).alias("gross"),
    )
    return out.withColumn(
        "fee_bps", F.col("fees").cast("double") * 10000.0 / F.col("gross").cast("double")
    )


def asset_first_last_trade(silver: DataFrame) -> DataFrame:
    return silver.groupBy("asset").agg(
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("source_file").alias("notes"),
    )


def approx_distinct_assets_daily(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct assets per day (relative std. error ``rsd``)."""
    return silver.groupBy("trading_date").agg(
        F.approx_count_distinct("asset", rsd).alias("distinct_assets"),
        F.count(F.lit(1)).alias("trades"),
    )


def approx_accounts_monthly(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of accounts and exact number of notes of each month.

    Notes are made distinct first: counted in one step with the estimate,
    each note would carry a sketch of its own.
    """
    notes = silver.select(trade_month(F.col("trading_date")).alias("trade_month"), "source_file").distinct()
    return with_account(notes).groupBy("trade_month").agg(
        F.approx_count_distinct("account", rsd).alias("accounts"),
        F.count("source_file").alias("notes"),
    )


def approx_gross_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of gross value per asset and year.

    ``percentile_approx`` keeps a bounded sketch per group, returns values
    that occur in the group, and has rank error at most ``1/accuracy``.
    """
    q = F.percentile_approx(F.col("gross_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = silver.groupBy("asset", F.year("trading_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q")
    )
    return out.select(
        "asset", "year", "trades",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def latest_trades(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent, largest trades; Spark keeps a top-n per task, then merges."""
    order = [F.desc("trading_date"), F.desc("gross_value"), F.asc("source_file"), F.asc("trade_seq")]
    top = silver.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("row_rank"),
        "source_file", "trade_seq", "trading_date", "asset", "gross_value",
    )


def year_end_holdings(silver: DataFrame) -> DataFrame:
    """Each account's holdings at the end of every year, at the asset's last traded price.

    A holding stands until the account trades the asset again, so it is listed
    for every year up to the latest trading year of all silver. The price is the
    quantity-weighted mean of the asset's last trading day up to that year's end.
    """
    last_year = silver.agg(F.year(F.max("trading_date"))).first()[0]
    years = F.explode(F.sequence("year", F.coalesce(F.col("_next") - 1, F.lit(last_year).cast("int")))).alias("year")
    by_year = F.year("trading_date").alias("year")

    net = with_account(silver).groupBy("account", "asset", by_year).agg(F.sum(_signed_quantity()).alias("net"))
    w = Window.partitionBy("account", "asset").orderBy("year")
    held = (
        net.withColumn("position", F.sum("net").over(w.rowsBetween(_RUNNING, Window.currentRow)).cast("long"))
        .withColumn("_next", F.lead("year").over(w))
        .where("position <> 0")
        .select("account", "asset", "position", years)
    )

    paid = F.sum(F.col("quantity") * F.col("unit_price")).cast("double")
    daily = silver.groupBy("asset", "trading_date").agg(F.try_divide(paid, F.sum("quantity")).alias("price"))
    prices = (
        daily.groupBy("asset", by_year)
        .agg(F.max("trading_date").alias("price_date"), F.max_by("price", "trading_date").alias("price"))
        .withColumn("_next", F.lead("year").over(Window.partitionBy("asset").orderBy("year")))
        .select("asset", "price_date", "price", years)
    )
    return held.join(prices, ["asset", "year"]).select(
        "account", "asset", "year", "position", "price_date", "price", (F.col("position") * F.col("price")).alias("value")
    )


def account_year_results(silver: DataFrame) -> DataFrame:
    """Result of each account and year: change in the value of its holdings plus cash received after fees."""
    last_year = silver.agg(F.year(F.max("trading_date"))).first()[0]
    cost = F.col("allocated_total_cost")
    cash = with_account(silver).groupBy("account", F.year("trading_date").alias("year")).agg(
        F.sum(F.when(F.col("operation") == "B", -cost).otherwise(cost)).alias("cash")
    )
    years = cash.groupBy("account").agg(F.min("year").alias("first")).select(
        "account", F.explode(F.sequence("first", F.lit(last_year).cast("int"))).alias("year")
    )
    values = year_end_holdings(silver).groupBy("account", "year").agg(F.sum("value").alias("value"))
    parts = years.unionByName(cash, allowMissingColumns=True).unionByName(values, allowMissingColumns=True)
    yearly = parts.groupBy("account", "year").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("closing_value"),
        F.coalesce(F.sum("cash"), F.lit(0.0)).alias("net_cash"),
    )
    before = F.lag("closing_value", 1, 0.0).over(Window.partitionBy("account").orderBy("year"))
    return yearly.withColumn("opening_value", before).select(
        "account",
        "year",
        "opening_value",
        "closing_value",
        "net_cash",
        (F.col("closing_value") - F.col("opening_value") + F.col("net_cash")).alias("result"),
    )


# Spark SQL over the registered star schema.

FEES_BY_BROKER_MONTH = """
SELECT b.brokerage, date_format(d.trading_date, 'yyyy-MM') AS trade_month, count(*) AS trades,
       CAST(sum(f.gross_value) AS DECIMAL(28,2)) AS gross, sum(f.allocated_total_fees) AS allocated_fees
FROM fact_trades f
LEFT JOIN dim_brokerage b ON f.brokerage_key = b.brokerage_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ALL
"""

# Subtotals are added up from the detail rows, so trades are read and grouped once.
VOLUME_BY_QUARTER = """
WITH detail AS (
    SELECT d.year, d.quarter, b.brokerage, o.operation_description, count(*) AS trades, sum(f.quantity) AS quantity,
           sum(f.gross_value) AS gross, sum(f.allocated_total_fees) AS fees
    FROM fact_trades f
    LEFT JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN dim_brokerage b ON f.brokerage_key = b.brokerage_key
    LEFT JOIN dim_operation o ON f.operation_key = o.operation_key
    GROUP BY ALL
)
SELECT CASE WHEN grouping(brokerage) = 0 THEN 'detail' WHEN grouping(quarter) = 0 THEN 'quarter'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'total' END AS level,
       year, quarter, brokerage, operation_description, sum(trades) AS trades, sum(quantity) AS quantity,
       CAST(sum(gross) AS DECIMAL(28,2)) AS gross, sum(fees) AS fees
FROM detail
GROUP BY GROUPING SETS ((year, quarter, brokerage, operation_description), (year, quarter), (year), ())
"""
