"""Shared inputs of the jobs: input tables, silver and parsed notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tradelake.functions.names import trade_month
from tradelake.operators.allocation import allocate_trades
from tradelake.operators.notes import parse_note_rows
from tradelake.sources import tables
from tradelake.sources.lake import Lake, ensure_checkpoint_dir, new_run_root
from tradelake.sources.schemas import with_field

# Configured folder where PDFs land; only files directly inside it are read.
LANDING_CONF = "spark.tradelake.landingDir"
DEFAULT_LANDING_DIR = "/lake/landing/notes"


def landing_dir(spark: SparkSession) -> str:
    return spark.conf.get(LANDING_CONF, DEFAULT_LANDING_DIR)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the typed trade feed (not stored)."""
    return allocate_trades(tables.note_trades(spark, tables_dir))


def note_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze note texts (path, name, text)."""
    return tables.note_texts(spark, tables_dir).select("file_path", "source_file", "text")


def parsed_notes(spark: SparkSession, tables_dir: str, keep_lines: bool = False) -> DataFrame:
    """One row per bronze note text with its headers, fees, candidates, trades and reject reason."""
    return parse_note_rows(note_texts(spark, tables_dir), keep_lines=keep_lines)


def run_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh lake root for one run of a job, on the session's shared storage."""
    ensure_checkpoint_dir(spark)
    return Lake(spark, new_run_root(spark, name))


def store_silver(
    lake: Lake, rows: DataFrame, name: str, allow_empty: bool = False, probe: DataFrame | None = None
) -> None:
    """Replace a silver table, stored partitioned by trade month (``yyyy-MM``).

    Month folders let loads and reports that touch a few months read only
    those; an empty result never replaces stored silver unless allowed.
    ``probe`` is a frame empty exactly when ``rows`` is (see ``Lake.replace``).
    """
    lake.replace(
        rows.withColumn("trade_month", trade_month(F.col("trading_date"))),
        name,
        partition_by=["trade_month"],
        allow_empty=allow_empty,
        probe=probe,
    )


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feed's scan; silver of the feed is empty exactly when it is."""
    return tables.note_trades(spark, tables_dir).select("source_file")


def load_silver(lake: Lake, name: str, schema: StructType) -> DataFrame:
    """A stored silver table with its declared schema, without the month column."""
    return lake.read(name, with_field(schema, "trade_month", StringType())).drop("trade_month")
