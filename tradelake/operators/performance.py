"""What accounts earned on their holdings.

Prices and holdings are kept as changes: one row for each day on which an asset or an account traded. What is joined and
shuffled grows with these, never with accounts times days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.reports import with_account

# Sums of one day's payments that cancel out may leave this share of them by rounding.
ROUNDING = 1e-12
# Prices of all assets and days up to this number go to every task at once: 80 MB.
FEW_PRICES = 10_000_000


def day_prices(silver: DataFrame) -> DataFrame:
    """Mean price of each asset and trading day, weighted by quantity; days without a quantity have none."""
    paid = F.sum(F.col("quantity") * F.col("unit_price")).cast("double")
    daily = silver.groupBy("asset", "trading_date").agg(F.try_divide(paid, F.sum("quantity")).alias("price"))
    return daily.where("price is not null")


def day_holdings(silver: DataFrame) -> DataFrame:
    """Shares that each account has of each asset at the end of its trading days (``held``), and had at first (``start``).

    Notes tell only what was traded. An account starts with the least number of shares that lets it never hold less than none.
    """
    bought = F.when(F.col("operation") == "B", F.col("quantity")).otherwise(-F.col("quantity"))
    daily = with_account(silver).groupBy("account", "asset", "trading_date").agg(F.sum(bought).alias("net"))
    each = Window.partitionBy("account", "asset")
    so_far = each.orderBy("trading_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("net", F.sum("net").over(so_far)).withColumn("start", F.greatest(F.lit(0), -F.min("net").over(each)))
        .select("account", "asset", "trading_date", "start", (F.col("start") + F.col("net")).alias("held"))
    )


def year_end_worth(silver: DataFrame) -> DataFrame:
    """Worth of each account at the end of every year, from the one before its ``first`` trading year to the latest of all.

    An asset counts at its latest price so far, else at its first later one, else as nothing.
    """
    first_year, last_year = silver.agg(F.year(F.min("trading_date")), F.year(F.max("trading_date"))).first()
    last = F.lit(last_year).cast("int")
    by_year = F.year("trading_date").alias("year")

    asset_years = Window.partitionBy("asset").orderBy("year")
    yearly = day_prices(silver).groupBy("asset", by_year).agg(
        F.max_by("price", "trading_date").alias("price"), F.min_by("price", "trading_date").alias("opening")
    )
    until = F.coalesce(F.lead("year").over(asset_years) - 1, last)
    earlier = F.lag("year").over(asset_years).isNull()
    prices = yearly.select(
        "asset", "price", "opening", "year", until.alias("until"), earlier.alias("earliest")
    ).select("asset", F.explode(F.concat(
        F.transform(F.sequence("year", "until"), lambda y: F.struct(y.alias("year"), F.col("price").alias("price"))),
        F.when(F.col("earliest"), F.transform(
            F.sequence(F.lit(first_year).cast("int") - 1, F.col("year") - 1),
            lambda y: F.struct(y.alias("year"), F.col("opening").alias("price")),
        )).otherwise(F.array()),
    )).alias("at")).select("asset", "at.*")

    pair_years = Window.partitionBy("account", "asset").orderBy("year")
    held = (
        day_holdings(silver).groupBy("account", "asset", by_year)
        .agg(F.max_by("held", "trading_date").alias("held"), F.first("start").alias("start"))
        .withColumn("first", F.min("year").over(Window.partitionBy("account")))
        .withColumn("until", F.coalesce(F.lead("year").over(pair_years) - 1, last))
        .withColumn("earliest", F.lag("year").over(pair_years).isNull())
        .select("account", "asset", "first", F.explode(F.concat(
            F.transform(F.sequence("year", "until"), lambda y: F.struct(y.alias("year"), F.col("held").alias("held"))),
            F.when(F.col("earliest"), F.transform(
                F.sequence(F.col("first") - 1, F.col("year") - 1), lambda y: F.struct(y.alias("year"), F.col("start").alias("held"))
            )).otherwise(F.array()),
        )).alias("at")).select("account", "asset", "first", "at.*")
    )
    value = F.col("held") * F.coalesce("price", F.lit(0.0))
    return held.join(prices, ["asset", "year"], "left").groupBy("account", "first", "year").agg(F.sum(value).alias("worth"))


def _balance(power: np.ndarray, sign: np.ndarray, size: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each row, the sum of its flows times exp(``x``) to their powers, as a share of their sizes."""
    weight = size + power * x[:, None]
    weight = np.exp(weight - weight.max(axis=1, keepdims=True))
    total = (weight * sign).sum(axis=1) / weight.sum(axis=1)
    return np.where(np.abs(total) < 1e-14, 0.0, total)


def _daily_factors(power: np.ndarray, flows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Logarithms of all factors g for which a row's flows, each times g to the power of its days, add up to nothing.

    A row has ``length`` flows other than 0 of both signs by ascending days, then zeros. Its solutions ascend, then come NaNs.
    Between two solutions lies one of the derivative, after division by the lowest power; that has one flow less.
    So solutions are found from the simplest derivative back to the flows themselves, for all rows at once.
    """
    rows, width = flows.shape
    sign = np.sign(flows)
    with np.errstate(divide="ignore"):
        sizes = [np.log(np.abs(flows))]
    inside = np.arange(1, width) < length[:, None]
    changes = (sign[:, 1:] != sign[:, :-1]) & inside
    # Derivatives are taken until one change of signs is left.
    depth = np.where(changes.cumsum(axis=1) < changes.sum(axis=1, keepdims=True), 1, 0).sum(axis=1)
    for k in range(depth.max()):
        sizes.append(sizes[-1][:, 1:] + np.log(np.where(inside[:, k:], power[:, k + 1:] - power[:, k:k + 1], 1.0)))
    found = np.full((rows, 1), np.nan)
    for k in range(depth.max(), -1, -1):
        at = np.flatnonzero(depth >= k)
        terms = power[at, k:], sign[at, k:], sizes[k][at]

        def far(x: np.ndarray, step: float, wanted: np.ndarray) -> np.ndarray:
            left = np.arange(len(x))
            while len(left := left[_balance(*(t[left] for t in terms), x[left]) * wanted[left] <= 0]):
                x[left] += step
                step *= 2
            return x

        # Far to either side the lowest or the highest power decides.
        known = found[at]
        count = (~np.isnan(known)).sum(axis=1)
        first = np.where(count > 0, known[:, 0], 0.0)
        last = np.where(count > 0, known[np.arange(len(at)), np.maximum(count - 1, 0)], 0.0)
        low, high = far(first, -0.01, sign[at, k]), far(last, 0.01, sign[at, length[at] - 1])
        points = np.column_stack([low, np.where(np.isnan(known), high[:, None], known), high])
        values = np.column_stack([_balance(*terms, x) for x in points.T])
        zero_row, zero = np.nonzero(values == 0)
        row, i = np.nonzero(values[:, :-1] * values[:, 1:] < 0)
        low, high, at_low = points[row, i], points[row, i + 1], values[row, i]
        own = [t[row] for t in terms]
        while ((low < (half := (low + high) / 2)) & (half < high)).any():
            above = _balance(*own, half) * at_low > 0
            low, high = np.where(above, half, low), np.where(above, high, half)
        row, x = np.append(zero_row, row), np.append(points[zero_row, zero], high)
        order = np.lexsort((x, row))
        row, x = row[order], x[order]
        solved = np.full((rows, max(np.bincount(row, minlength=1).max(), 1)), np.nan)
        solved[at[row], np.arange(len(row)) - np.searchsorted(row, row)] = x
        found = solved
    return found


def money_weighted_growth(bounds: np.ndarray, days: np.ndarray, flows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of daily factors that explain each list of flows, and the growth over its whole time if there is just one, else NaN.

    List ``i`` has the flows from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    lists = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    kept = np.flatnonzero(flows != 0)
    kept = kept[np.lexsort((days[kept], lists[kept]))]
    lists, days, flows = lists[kept], days[kept].astype(float), flows[kept]
    length = np.bincount(lists, minlength=len(bounds) - 1)
    start = np.cumsum(length) - length
    gains = np.bincount(lists[flows > 0], minlength=len(length))
    solutions, growth = np.zeros(len(length), dtype=np.int64), np.full(len(length), np.nan)
    two = np.flatnonzero((length == 2) & (gains == 1))
    solutions[two], growth[two] = 1, -flows[start[two]] / flows[start[two] + 1]
    more = np.flatnonzero((length > 2) & (gains > 0) & (gains < length))
    more = more[np.argsort(length[more], kind="stable")]
    while len(more):
        # Lists of like lengths are solved together, as many as fit some ten megabytes with all their derivatives.
        width = length[more[0]] * 5 // 4
        some = more[:max(1, 1_000_000 // width**2)]
        some = some[length[some] <= width]
        more = more[len(some):]
        places = np.arange(length[some].max())
        real = places < length[some][:, None]
        at = np.where(real, start[some][:, None] + places, 0)
        found = _daily_factors(np.where(real, days[at], 0.0), np.where(real, flows[at], 0.0), length[some])
        solutions[some] = (~np.isnan(found)).sum(axis=1)
        time = days[start[some] + length[some] - 1] - days[start[some]]
        growth[some] = np.where(solutions[some] == 1, np.exp(found[:, 0] * time), np.nan)
    return solutions, growth


def money_weighted_return(days: np.ndarray, flows: np.ndarray) -> tuple[int, float | None]:
    """Number of daily factors that explain the flows, and the growth over their whole time if there is just one."""
    solutions, growth = money_weighted_growth(np.array([0, len(days)]), days, flows)
    return int(solutions[0]), float(growth[0]) if solutions[0] == 1 else None


def money_weighted_returns(silver: DataFrame) -> DataFrame:
    """What each account earned per year on the money it had invested, counting when money went in and out.

    The account puts in its worth at the end of the year before and what it pays for purchases, and takes out what it gets for
    sales and its worth at the year's end. ``growth`` is what one unit of money became between the first and the
    last of these; null if no daily rate explains them, or several do (``solutions``).
    """
    last_year = silver.agg(F.year(F.max("trading_date"))).first()[0]
    worth = year_end_worth(silver)
    closing = worth.where(F.col("year") >= F.col("first")).select("account", "year", F.lit(0).alias("days"), F.col("worth").alias("flow"))
    next_year = F.col("year") + 1
    length = F.datediff(F.make_date(next_year, F.lit(12), F.lit(31)), F.make_date("year", F.lit(12), F.lit(31)))
    opening = worth.where(F.col("year") < last_year).select("account", next_year.alias("year"), length.alias("days"), (-F.col("worth")).alias("flow"))
    cost = F.col("allocated_total_cost")
    year = F.year("trading_date")
    paid = with_account(silver).where(cost.isNotNull()).select(
        "account", year.alias("year"), F.datediff(F.make_date(year, F.lit(12), F.lit(31)), "trading_date").alias("days"),
        F.when(F.col("operation") == "B", -cost).otherwise(cost).alias("flow"),
    )
    total = F.sum("flow")
    flows = closing.unionByName(opening).unionByName(paid).groupBy("account", "year", "days").agg(
        F.when(F.abs(total) > ROUNDING * F.sum(F.abs("flow")), total).otherwise(0.0).alias("flow")
    )
    # At most one flow for each day of a year.
    lists = flows.groupBy("account", "year").agg(F.collect_list(F.struct("days", "flow")).alias("flows"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            solutions, growth = money_weighted_growth(*_sorted_lists(batch.column("flows"), "days", "flow"))
            yield pa.record_batch({
                "account": batch.column("account"), "year": batch.column("year"),
                "solutions": pa.array(solutions), "growth": pa.array(growth, mask=solutions != 1),
            })

    return lists.mapInArrow(solve, "account string, year int, solutions long, growth double")


def filled_prices(days: np.ndarray, at: np.ndarray, price: np.ndarray) -> np.ndarray:
    """An asset's price before all ``days`` and at the end of each: the latest so far, else the first later one."""
    order = np.argsort(at)
    return price[order][np.maximum(np.searchsorted(at[order], np.append(days[0] - 1, days), "right") - 1, 0)]


def _sorted_lists(lists: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Bounds of lists of structs within the values of their fields, which are sorted by the first one in each list."""
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    rows = lists.flatten()
    values = [rows.field(f).to_numpy(zero_copy_only=False) for f in fields]
    order = np.lexsort((values[0], np.repeat(np.arange(len(lists)), np.diff(bounds))))
    return bounds, *(v[order] for v in values)


def growth_and_low(worth: np.ndarray, bought: np.ndarray, sold: np.ndarray) -> tuple[float, float]:
    """Last value of an index that starts at 1 and follows ``worth`` without what was paid in or out, and its least share of its highest value so far.

    ``worth`` has the day before the first one too. A day without anything invested leaves the index as it is.
    """
    invested, kept = worth[:-1] + bought, worth[1:] + sold
    index = np.cumprod(np.where(invested > 0, np.maximum(kept, 0) / np.where(invested > 0, invested, 1), 1.0))
    return float(index[-1]), float((index / np.maximum(np.maximum.accumulate(index), 1)).min())


def account_growth(silver: DataFrame, few_prices: int = FEW_PRICES) -> DataFrame:
    """How well each account's investments did whatever was paid in or out: ``account, growth, low_to_peak``.

    ``growth`` is time-weighted, from the account's first trading day to the latest of all. ``low_to_peak`` is the
    lowest that it fell to from its highest value so far (1 less the largest drawdown). Trades without a total cost count as free.
    An account's task holds its own changes and one price series at a time. Prices reach the tasks as one broadcast
    while there are few, and joined to the holdings beyond.
    """
    spark = silver.sparkSession
    date = F.unix_date("trading_date").alias("day")
    # One number for each trading day of the calendar.
    days = np.array(sorted(r[0] for r in silver.select(date).distinct().collect()))
    prices = day_prices(silver).groupBy("asset").agg(F.collect_list(F.struct(date, "price")).alias("prices"))
    known = None
    if silver.select("asset").distinct().count() * len(days) <= few_prices:
        rows = prices.toArrow().combine_chunks()
        table = np.zeros((rows.num_rows, len(days) + 1))
        for i, series in enumerate(rows.column("prices")):
            table[i] = filled_prices(days, *(series.values.field(f).to_numpy(zero_copy_only=False) for f in ("day", "price")))
        known = spark.sparkContext.broadcast((rows.column("asset").to_pylist(), table))

    held = day_holdings(silver).groupBy("account", "asset").agg(
        F.first("start").cast("double").alias("start"), F.collect_list(F.struct(date, F.col("held").cast("double").alias("held"))).alias("changes")
    )
    held = held.withColumn("prices", F.lit(None).cast(prices.schema["prices"].dataType)) if known else held.join(prices, "asset", "left")
    cost, buys = F.coalesce("allocated_total_cost", F.lit(0.0)), F.col("operation") == "B"
    paid = with_account(silver).groupBy("account", "trading_date").agg(
        F.sum(F.when(buys, cost).otherwise(0.0)).alias("bought"), F.sum(F.when(buys, 0.0).otherwise(cost)).alias("sold")
    )
    accounts = (
        held.select("account", F.struct("asset", "start", "changes", "prices").alias("holding"))
        .unionByName(paid.select("account", F.struct(date, "bought", "sold").alias("payment")), allowMissingColumns=True)
        .groupBy("account").agg(F.collect_list("holding").alias("holdings"), F.collect_list("payment").alias("payments"))
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            paid_from, paid_on, bought, sold = _sorted_lists(batch.column("payments"), "day", "bought", "sold")
            paid_on = np.searchsorted(days, paid_on)
            holdings = batch.column("holdings")
            held_from, rows = holdings.offsets.to_numpy() - holdings.offsets[0].as_py(), holdings.flatten()
            starts = rows.field("start").to_numpy(zero_copy_only=False)
            changed_from, changed_on, shares = _sorted_lists(rows.field("changes"), "day", "held")
            changed_on = np.searchsorted(days, changed_on)
            if known:
                assets, table = known.value
                found = pc.index_in(rows.field("asset"), value_set=pa.array(assets, pa.string()))
                priced = pc.fill_null(found, -1).to_numpy(zero_copy_only=False)
            else:
                priced_from, priced_on, price = _sorted_lists(pc.fill_null(rows.field("prices"), []), "day", "price")
            results = []
            for account in range(len(batch)):
                paid = slice(paid_from[account], paid_from[account + 1])
                # Place 0 is the end of the day before the account's first one.
                first = paid_on[paid.start]
                worth = np.zeros(len(days) - first + 1)
                for i in range(held_from[account], held_from[account + 1]):
                    if known:
                        if priced[i] < 0:
                            continue
                        series = table[priced[i], first:]
                    else:
                        own = slice(priced_from[i], priced_from[i + 1])
                        if own.start == own.stop:
                            continue
                        series = filled_prices(days, priced_on[own], price[own])[first:]
                    at, held = 0, starts[i]
                    for j in range(changed_from[i], changed_from[i + 1]):
                        upto = changed_on[j] - first + 1
                        if held:
                            worth[at:upto] += held * series[at:upto]
                        at, held = upto, shares[j]
                    if held:
                        worth[at:] += held * series[at:]
                flows = np.zeros((2, len(worth) - 1))
                flows[:, paid_on[paid] - first] = bought[paid], sold[paid]
                results.append(growth_and_low(worth, *flows))
            growth, low = zip(*results, strict=True)
            yield pa.record_batch({"account": batch.column("account"), "growth": pa.array(growth, pa.float64()), "low_to_peak": pa.array(low, pa.float64())})

    return accounts.mapInArrow(follow, "account string, growth double, low_to_peak double")
