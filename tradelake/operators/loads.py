"""Incremental loads into the hash-keyed gold tables, safe to stop and restart.

A load takes silver rows and an ordering column (``order_col``, for example
the UTC date on which each note arrived; larger means later). It applies
them as consecutive batches in that order, in one pass:

1. stage the rows with their trade ids and keys and the file name hashed, so
   that both are worked out once (kept until the load commits);
2. append to each dimension only the members not stored yet;
3. upsert the fact by ``trade_id``: stored rows whose id occurs in the load
   are deleted, and for each id the rows of its latest batch are inserted.
   This is exactly the result of applying the batches one after another;
4. write the new contents of every trade month the load touches to a
   staging folder, then swap only those month partitions into the fact.

A small ledger records each step. A restarted load skips a committed load,
redoes the swap of a load whose months were staged, and re-runs the
idempotent earlier steps otherwise. Untouched months are never rewritten,
and the swap always reads a complete staging copy, so a failed swap can be
redone and never leaves the fact empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelake.functions.names import trade_month
from tradelake.operators.gold import (
    DIMENSIONS,
    dim_hash,
    fact_trades_hash,
    gold_trades,
    stage_transactions,
)
from tradelake.sources.lake import Lake
from tradelake.sources.schemas import DIM_HASH, FACT_HASH, with_field

StepHook = Callable[[str, str], None]

FACT_STORED = with_field(FACT_HASH, "trade_month", StringType())
LEDGER_SCHEMA = "load_id string, step string, at timestamp"


def no_hook(load_id: str, step: str) -> None:
    return None


class GoldStore:
    """The hash-keyed gold tables (four dimensions and the fact) under one lake root."""

    FACT = "gold/fact_trades"
    LEDGER = "gold/_loads"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lake = Lake(spark, root)
        self._staged: set[str] = set()

    # -- reading ---------------------------------------------------------

    def dimension(self, name: str) -> DataFrame:
        return self.lake.read_or_empty(f"gold/dim_{name}", DIM_HASH[name])

    def fact(self) -> DataFrame:
        return self.lake.read_or_empty(self.FACT, FACT_STORED).select(*FACT_HASH.fieldNames())

    def ledger(self) -> DataFrame:
        return self.lake.read_or_empty(self.LEDGER, LEDGER_SCHEMA)

    def steps_done(self, load_id: str) -> set[str]:
        rows = self.ledger().where(F.col("load_id") == load_id).select("step").distinct().collect()
        return {r.step for r in rows}

    def _mark(self, load_id: str, step: str, on_step: StepHook) -> None:
        row = self.spark.createDataFrame([(load_id, step)], "load_id string, step string")
        self.lake.append(row.withColumn("at", F.current_timestamp()), self.LEDGER)
        on_step(load_id, step)

    # -- loading ---------------------------------------------------------

    def load(
        self,
        silver: DataFrame,
        load_id: str,
        order_col: str | None = None,
        retracted: DataFrame | None = None,
        on_step: StepHook = no_hook,
    ) -> None:
        """Apply the silver rows as batches ordered by ``order_col`` (one batch if None).

        ``load_id`` names the load in the ledger; submitting a committed load
        again changes nothing. ``on_step(load_id, step)`` runs after each
        step is recorded. A load that stopped after staging is finished before
        another one starts, because its staged months would undo later loads.

        ``retracted`` holds silver rows that earlier loads stored and that
        these rows replace, such as a note's trades before more of them arrived.
        Their trade ids leave the fact, so rows of other notes with such an id
        must be among ``silver`` again.
        """
        for pending in self.pending():
            if pending != load_id:
                self._finish(pending, no_hook)
        done = self.steps_done(load_id)
        if "committed" in done:
            return
        if "staged" not in done:
            staged = _staged_rows(silver, F.col(order_col) if order_col else F.lit(0), retracted=False)
            if retracted is not None:
                staged = staged.unionByName(_staged_rows(retracted, F.lit(None), retracted=True))
            self.lake.replace(staged, f"gold/_staging/{load_id}/batch")
            self._staged.add(load_id)
            self._mark(load_id, "staged", on_step)
        self._finish(load_id, on_step)

    def pending(self) -> list[str]:
        """Loads that were staged but not committed, oldest first."""
        steps = self.ledger().groupBy("load_id").agg(F.min("at").alias("at"), F.collect_set("step").alias("steps"))
        open_loads = steps.where(F.array_contains("steps", "staged") & ~F.array_contains("steps", "committed"))
        return [r.load_id for r in open_loads.orderBy("at").select("load_id").collect()]

    def _finish(self, load_id: str, on_step: StepHook) -> None:
        """Run the steps after staging that the ledger does not have yet."""
        done = self.steps_done(load_id)
        months_path = f"gold/_staging/{load_id}/fact_months"
        staged = self.lake.read(f"gold/_staging/{load_id}/batch")
        batch, retracted = staged.where("not _retracted").drop("_retracted"), staged.where("_retracted").drop("_retracted")

        if "dimensions" not in done:
            self.append_members(batch)
            self._mark(load_id, "dimensions", on_step)

        if "fact_staged" not in done:
            latest, kept = self._merged_months(batch, retracted, load_id)
            self.lake.replace(latest, months_path, ["trade_month"], kept)
            self._mark(load_id, "fact_staged", on_step)

        merged = self.lake.read(months_path, FACT_STORED)
        self.lake.replace_partitions(merged, self.FACT, ["trade_month"], grouped=True)
        self._mark(load_id, "committed", on_step)
        if load_id in self._staged:
            self.lake.remove(f"gold/_staging/{load_id}")

    def append_members(self, batch: DataFrame) -> None:
        """Append to each dimension the members of ``batch`` that it does not hold yet."""
        for name in DIMENSIONS:
            self._append_new_members(batch, name)

    def _append_new_members(self, batch: DataFrame, name: str) -> None:
        """Append the batch's members that are not stored yet; a null matches a stored null."""
        col = DIMENSIONS[name]
        members = dim_hash(batch, name)
        stored = self.dimension(name).select(F.col(col).alias("_stored"))
        new = members.join(stored, members[col].eqNullSafe(F.col("_stored")), "left_anti")
        self.lake.append(new.select(*DIM_HASH[name].fieldNames()), f"gold/dim_{name}")

    def _merged_months(self, batch: DataFrame, retracted: DataFrame, load_id: str) -> tuple[DataFrame, DataFrame | None]:
        """New contents of every trade month that the load touches: its own rows, and stored ones that stay.

        Few ids come back as a rule. They are found from ids alone and stored
        first, so that Spark knows their size when it joins whole rows with
        them: these are not shuffled unless the ids are many.
        """
        # Each id keeps the rows of the latest batch that holds it. The
        # partial aggregate runs before the shuffle, so a hot id is combined
        # inside each task. Ids are moved as bytes, half as long as their text.
        id_bytes, id_text = F.unhex("trade_id").alias("_id"), F.lower(F.hex("_id")).alias("trade_id")
        orders = batch.groupBy(id_bytes).agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"))
        repeated = orders.where(F.col("_first") < F.col("_last")).select(id_text, "_last")
        latest = batch.where(F.col("_order").isNotNull()).join(self._store_ids(repeated, load_id, "repeated"), "trade_id", "left").where(
            F.col("_last").isNull() | (F.col("_order") == F.col("_last"))
        ).select(*FACT_STORED.fieldNames())
        # Months of a load are bounded by the calendar span of its batches.
        months = [r.trade_month for r in batch.unionByName(retracted).select("trade_month").distinct().collect()]
        stored = self.lake.read_or_empty(self.FACT, FACT_STORED).where(F.col("trade_month").isin(months))
        if stored.isEmpty():
            return latest, None
        loaded = batch.select(id_bytes).unionByName(retracted.select(id_bytes))
        back = stored.select(id_bytes).join(loaded, "_id", "left_semi").distinct().select(id_text)
        kept = stored.join(self._store_ids(back, load_id, "replaced"), "trade_id", "left_anti")
        return latest, kept.select(*FACT_STORED.fieldNames())

    def _store_ids(self, ids: DataFrame, load_id: str, name: str) -> DataFrame:
        path = f"gold/_staging/{load_id}/{name}_ids"
        self.lake.replace(ids, path)
        return self.lake.read(path, ids.schema)


def _staged_rows(silver: DataFrame, order: Column, retracted: bool) -> DataFrame:
    """Fact rows of a load with the natural members behind their keys and their trade month."""
    rows = stage_transactions(silver.withColumn("_order", order))
    fact = fact_trades_hash(rows, extra=["source_file_hash", *DIMENSIONS.values(), "_order"])
    return fact.withColumn("trade_month", trade_month(F.col("trading_date"))).withColumn("_retracted", F.lit(retracted))


def gold_view(store: GoldStore) -> DataFrame:
    """The flat trade view over the stored gold tables."""
    return gold_trades(
        store.fact(), store.dimension("date"), store.dimension("operation"), store.dimension("asset")
    )
