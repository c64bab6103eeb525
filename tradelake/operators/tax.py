"""Monthly gains of accounts as their tax returns need them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.reports import with_account

DAY = ("trading_date", "bought", "paid", "sold", "got")
GAINS = "account string, month string, day_gain double, other_gain double, uncovered long"


def gains_by_month(days: list[tuple]) -> dict[str, list]:
    """Day-trade gain, other gain and uncovered shares of one asset in each month with trades.

    ``days`` are ``(date, shares bought, what they cost, shares sold, what they brought)``. Shares bought and sold on
    one day are a day trade. Other purchases join the holding at their average; other sales leave it at the holding's.
    """
    held, average, months = 0, 0.0, {}
    for date, bought, paid, sold, got in sorted(days):
        month = months.setdefault(f"{date:%Y-%m}", [0.0, 0.0, 0])
        purchase, sale = paid / bought if bought else 0.0, got / sold if sold else 0.0
        both = min(bought, sold)
        month[0] += both * (sale - purchase)
        if bought > both:
            average = (held * average + (bought - both) * purchase) / (held + bought - both)
            held += bought - both
        elif sold > both:
            covered = min(held, sold - both)
            month[1] += covered * (sale - average)
            month[2] += sold - both - covered
            held -= covered
    return months


def monthly_tax_gains(silver: DataFrame) -> DataFrame:
    """Each account's gains per month, day trades apart, and what is taxable after losses carried forward.

    Trades without a total cost count as free. Shares sold beyond what was bought before gain nothing and count in
    ``uncovered``. Trades are summed for each day first, so a task sees an account's asset as one row a day, however much it traded.
    """
    cost, buys = F.coalesce("allocated_total_cost", F.lit(0.0)), F.col("operation") == "B"
    total = lambda which, x, zero: F.sum(F.when(which, x).otherwise(F.lit(zero)))
    daily = with_account(silver).groupBy("account", "asset", "trading_date").agg(
        total(buys, F.col("quantity"), 0).alias("bought"), total(buys, cost, 0.0).alias("paid"),
        total(~buys, F.col("quantity"), 0).alias("sold"), total(~buys, cost, 0.0).alias("got"),
    )
    series = daily.groupBy("account", "asset").agg(F.collect_list(F.struct(*DAY)).alias("days"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (account, month, *gains)
                for account, days in zip(batch.column("account").to_pylist(), batch.column("days").to_pylist(), strict=True)
                for month, gains in gains_by_month([tuple(d.values()) for d in days]).items()
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in GAINS.split(", ")])

    gains = series.select("account", "days").mapInArrow(follow, GAINS).groupBy("account", "month").agg(
        *[F.sum(c).alias(c) for c in ("day_gain", "other_gain", "uncovered")]
    )
    months = Window.partitionBy("account").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Losses are carried on until the sum of all gains rises above its highest value so far; only that rise is taxable.
    for kind in ("day", "other"):
        gains = gains.withColumn("sum", F.sum(f"{kind}_gain").over(so_far))
        gains = gains.withColumn("top", F.greatest(F.lit(0.0), F.max("sum").over(so_far)))
        gains = gains.withColumn(f"{kind}_taxable", F.col("top") - F.lag("top", 1, 0.0).over(months))
    return gains.drop("sum", "top")
