"""How much the present holdings of accounts swing in value together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.performance import FEW_PRICES, day_holdings, day_prices

RESULT = "account string, asset string, value double, own_risk double, risk_share double, account_risk double"


def price_changes(silver: DataFrame) -> DataFrame:
    """Relative change of each asset's price on the days on which it was traded: ``asset, trading_date, price, change``.

    On all other days, and on the first one, the change is 0.
    """
    before = F.lag("price").over(Window.partitionBy("asset").orderBy("trading_date"))
    change = F.when(before != 0, F.col("price") / before - 1).otherwise(0.0)
    return day_prices(silver).withColumn("change", change)


def present_values(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """What each account holds at the end of the latest day, at the latest prices; assets without a price are worth 0."""
    held = day_holdings(silver).groupBy("account", "asset").agg(F.max_by("held", "trading_date").alias("held"))
    price = changes.groupBy("asset").agg(F.max_by("price", "trading_date").alias("price"))
    value = F.col("held") * F.coalesce("price", F.lit(0.0))
    return held.where("held > 0").join(price, "asset", "left").select("account", "asset", value.alias("value"))


def shares_of_risk(values: np.ndarray, changes: list[tuple[np.ndarray, np.ndarray]], days: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Risk of each holding alone, its share in that of all together, and the latter.

    ``changes`` has each holding's days (from 0 to ``days`` - 1) and what its price changed by on them.
    """
    swing, own = np.zeros(days), np.zeros(len(values))
    for i, (value, (at, change)) in enumerate(zip(values, changes, strict=True)):
        swing[at] += value * change
        mean = change.sum() / days
        own[i] = value * np.sqrt((((change - mean) ** 2).sum() + (days - len(at)) * mean**2) / days)
    swing -= swing.mean()
    total = float(np.sqrt((swing**2).mean()))
    together = np.array([value * (change @ swing[at]) / days for value, (at, change) in zip(values, changes, strict=True)])
    return own, together / total if total else np.zeros(len(values)), total


def account_risk(silver: DataFrame, few_prices: int = FEW_PRICES) -> DataFrame:
    """How much each account's present holdings swing in value together, and which holdings cause it.

    An account's ``account_risk`` is the standard deviation of its daily change in value, had it held on all days what it
    holds now. The ``risk_share`` of its holdings add up to it; ``own_risk`` is what a holding would have alone. All are null
    if there is only one trading day. Prices reach the tasks as one broadcast while there are few. Beyond that, each
    account's daily swings are summed in a shuffle, so that no task needs all assets.
    """
    # One number for each trading day of the calendar.
    dates = sorted(r[0] for r in silver.select(F.unix_date("trading_date")).distinct().collect())
    days = len(dates) - 1
    changes = price_changes(silver)
    values = present_values(silver, changes)
    if days < 1:
        return values.select("*", *[F.lit(None).cast("double").alias(c) for c in ("own_risk", "risk_share", "account_risk")])
    moved = changes.where("change != 0").select("asset", F.unix_date("trading_date").alias("day"), "change")
    if silver.select("asset").distinct().count() * len(dates) > few_prices:
        return _risk_by_shuffle(values, moved, days)

    series = moved.groupBy("asset").agg(F.collect_list("day").alias("days"), F.collect_list("change").alias("changes"))
    known = silver.sparkSession.sparkContext.broadcast({
        r["asset"]: (np.searchsorted(dates, r["days"]) - 1, np.array(r["changes"])) for r in series.collect()
    })
    still = (np.zeros(0, np.int64), np.zeros(0))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for account, holdings in zip(batch.column("account"), batch.column("holdings"), strict=True):
                rows = holdings.values
                assets, worth = rows.field("asset"), rows.field("value").to_numpy()
                own, share, total = shares_of_risk(worth, [known.value.get(a, still) for a in assets.to_pylist()], days)
                yield pa.record_batch({
                    "account": pa.array([account.as_py()] * len(rows), pa.string()), "asset": assets, "value": worth,
                    "own_risk": own, "risk_share": share, "account_risk": np.full(len(rows), total),
                })

    return values.groupBy("account").agg(F.collect_list(F.struct("asset", "value")).alias("holdings")).mapInArrow(follow, RESULT)


def _beside(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``left`` with what ``right`` has for the same keys; a null account is an account, too."""
    right = right.withColumnsRenamed({k: f"same_{k}" for k in keys})
    return left.join(right, [F.col(k).eqNullSafe(F.col(f"same_{k}")) for k in keys], "left").drop(*[f"same_{k}" for k in keys])


def _risk_by_shuffle(values: DataFrame, moved: DataFrame, days: int) -> DataFrame:
    """The same from sums over days: days without a change add nothing to them but the mean's square."""

    def deviation(x: str, mean: F.Column) -> F.Column:
        return F.sqrt((F.sum((F.col(x) - mean) ** 2) + (days - F.count(x)) * F.first(mean) ** 2) / days)

    by_asset, by_account = Window.partitionBy("asset"), Window.partitionBy("account")
    mean = moved.withColumn("mean", F.sum("change").over(by_asset) / days)
    alone = mean.groupBy("asset").agg(deviation("change", F.col("mean")).alias("alone"))
    each = values.join(moved, "asset").select("account", "asset", "day", (F.col("value") * F.col("change")).alias("part"))
    swings = each.groupBy("account", "day").agg(F.sum("part").alias("swing"))
    swings = swings.withColumn("mean", F.sum("swing").over(by_account) / days)
    total = swings.groupBy("account").agg(deviation("swing", F.col("mean")).alias("account_risk"))

    with_mean = (F.sum(F.col("part") * (F.col("swing") - F.col("mean"))) / days).alias("together")
    together = _beside(each, swings, "account", "day").groupBy("account", "asset").agg(with_mean)
    rows = _beside(_beside(values.join(alone, "asset", "left"), total, "account"), together, "account", "asset")
    none = F.lit(0.0)
    return rows.select(
        "account", "asset", "value", (F.col("value") * F.coalesce("alone", none)).alias("own_risk"),
        F.when(F.col("account_risk") > 0, F.coalesce("together", none) / F.col("account_risk")).otherwise(none).alias("risk_share"),
        F.coalesce("account_risk", none).alias("account_risk"),
    )
