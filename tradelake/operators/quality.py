"""Quality of trades over any span of months, from one small stored summary for each month and broker.

Summaries hold exact counts and sketches, and both add up. So a span is answered without its trades, and new trades
change only the summaries of their months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.names import trade_month
from tradelake.operators.reports import with_account
from tradelake.sources.lake import Lake

SUMMARIES = "quality/months"
COUNTS = ("trades", "wrong_gross", "no_weight")
# Sizes of the sketches: distinct counts are within 1 % in about three cases of four, quantiles within 0.4 % of the ranks.
DISTINCT_BITS = 14
QUANTILE_SIZE = 800


def month_summaries(silver: DataFrame) -> DataFrame:
    """One row for each month and broker: exact counts, and sketches of accounts, assets and gross values."""
    wrong = F.col("gross_value") != F.col("quantity") * F.col("unit_price")
    return with_account(silver).groupBy(trade_month(F.col("trading_date")).alias("month"), "brokerage").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(wrong).alias("wrong_gross"), F.count_if(F.col("weight").isNull()).alias("no_weight"),
        F.hll_sketch_agg("account", DISTINCT_BITS).alias("accounts"), F.hll_sketch_agg("asset", DISTINCT_BITS).alias("assets"),
        F.kll_sketch_agg_double(F.col("gross_value").cast("double"), QUANTILE_SIZE).alias("gross"),
    )


def refresh_summaries(lake: Lake, silver: DataFrame, name: str = SUMMARIES) -> None:
    """Store the summaries of the months that ``silver`` has; those of other months stay. Months must be given whole."""
    lake.replace_partitions(month_summaries(silver), name, ["month"])


def stored_summaries(lake: Lake, name: str = SUMMARIES) -> DataFrame:
    return lake.read(name).withColumn("month", F.col("month").cast("string"))


def quality_by_span(summaries: DataFrame) -> DataFrame:
    """Counts, distinct accounts and assets, median and 99th percentile of gross values, for every broker and span of months.

    Spans begin and end in months that have a summary of any broker. The longest span from a month on passes through all shorter
    ones, so each summary is merged once for each month before it.
    """
    months = F.lit(sorted(r["month"] for r in summaries.select("month").distinct().collect())).cast("array<string>")
    starts = summaries.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    span = Window.partitionBy("brokerage", "first_month").orderBy("month")
    merged = starts.select(
        "brokerage", "first_month", "month", F.lead("month").over(span).alias("next"),
        *[F.sum(c).over(span).alias(c) for c in COUNTS],
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(span)).alias(c) for c in ("accounts", "assets")],
        F.kll_merge_agg_double("gross").over(span).alias("gross"),
    )
    # A span may end in months without trades of the broker.
    last = F.filter(months, lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    quantile = lambda q: F.kll_sketch_get_quantile_double("gross", F.lit(q))
    return merged.select(
        "brokerage", "first_month", last.alias("last"), *COUNTS, "accounts", "assets", quantile(0.5).alias("p50"), quantile(0.99).alias("p99")
    ).select("brokerage", "first_month", F.explode("last").alias("last_month"), *COUNTS, "accounts", "assets", "p50", "p99")
