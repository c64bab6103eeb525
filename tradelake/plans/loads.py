"""Incremental gold loads, partitioned silver storage and the end-to-end chain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelake.functions.keys import TRADE_ID_COLUMNS
from tradelake.functions.names import trade_month, utc_date
from tradelake.operators.allocation import allocate_trades
from tradelake.operators.gold import DIMENSIONS
from tradelake.operators.loads import GoldStore, gold_view
from tradelake.plans.common import feed_rows, load_silver, parsed_notes, run_lake
from tradelake.plans.notes import write_text_silver
from tradelake.sources import tables
from tradelake.sources.schemas import NOTE_SILVER, SILVER, with_field

BATCH_COL = "batch_date"


def silver_with_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What gold takes from silver of the typed feed, with ``batch_date``, the UTC date its note arrived."""
    rows = allocate_trades(tables.note_trades(spark, tables_dir), keep=["ingested_at"])
    return rows.select("source_file", *TRADE_ID_COLUMNS, utc_date(F.col("ingested_at")).alias(BATCH_COL))


def arrivals(rows: DataFrame) -> list[DataFrame]:
    """``rows`` in two loads by ``batch_date``: all that came before the newest month, then that month."""
    newest = rows.agg(F.trunc(F.max(BATCH_COL), "month")).first()[0]
    recent = F.col(BATCH_COL) >= F.lit(newest).cast("date")
    return [rows.where(~recent), rows.where(recent)]


def load_batches(spark: SparkSession, tables_dir: str, name: str) -> GoldStore:
    """Load all arrival-date batches, in date order, into empty hash-keyed gold tables.

    The first load fills the tables; the second meets the rows that it stored.
    """
    lake = run_lake(spark, name)
    lake.replace(silver_with_batches(spark, tables_dir), "silver/by_arrival")
    store = GoldStore(spark, lake.root)
    for load_id, rows in zip(("history", "newest-month"), arrivals(lake.read("silver/by_arrival"))):
        store.load(rows, load_id, order_col=BATCH_COL)
    return store


def gold_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load_batches(spark, tables_dir, "gold-incremental")
    view = gold_view(store)
    view.createOrReplaceTempView("gold_trades")
    return view


def load_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four stored dimensions after the incremental load, as ``dimension, member, member_key``."""
    store = GoldStore(spark, run_lake(spark, "load-dimension").root)
    feed = tables.note_trades(spark, tables_dir)
    for rows in arrivals(feed.withColumn(BATCH_COL, utc_date(F.col("ingested_at")))):
        store.append_members(rows)
    parts = [
        store.dimension(name).select(
            F.lit(name).alias("dimension"),
            F.col(col).cast("string").alias("member"),
            F.col(f"{name}_key").alias("member_key"),
        )
        for name, col in DIMENSIONS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def upsert_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_batches(spark, tables_dir, "upsert-fact").fact()


def notes_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze note texts to silver (and rejects), then one load into empty gold tables."""
    lake = run_lake(spark, "notes-gold")
    write_text_silver(parsed_notes(spark, tables_dir), lake)
    rows = load_silver(lake, "silver/note_transactions", NOTE_SILVER)
    store = GoldStore(spark, lake.root)
    store.load(rows, "notes")
    view = gold_view(store)
    view.createOrReplaceTempView("gold_trades")
    return view


def silver_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver partitioned by trade month and read it back with its declared schema."""
    lake = run_lake(spark, "silver-months")
    rows = allocate_trades(tables.note_trades(spark, tables_dir))
    lake.replace(
        rows.withColumn("trade_month", trade_month(F.col("trading_date"))),
        "silver/transactions",
        partition_by=["trade_month"],
        allow_empty=False,
        probe=feed_rows(spark, tables_dir),
    )
    return lake.read("silver/transactions", with_field(SILVER, "trade_month", StringType()))
