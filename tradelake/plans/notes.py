"""Jobs over the bronze note texts: line views, headers, parsing and text to silver."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import deliveries, ingest, notes
from tradelake.operators.notes import parse_note_rows
from tradelake.plans.common import load_silver, note_texts, parsed_notes, run_lake, store_silver
from tradelake.sources import tables
from tradelake.sources.files import read_note_files
from tradelake.sources.schemas import NOTE_SILVER, REJECTS

# Seed of the reproducible audit sample.
AUDIT_SAMPLE_SEED = 42


def scan_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.scan_note_texts(tables.note_texts(spark, tables_dir))


def note_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.note_lines(note_texts(spark, tables_dir))


def note_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.note_headers(parsed_notes(spark, tables_dir))


def trade_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.trade_candidates(parsed_notes(spark, tables_dir))


def note_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.note_fees(parsed_notes(spark, tables_dir))


def parse_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.parse_notes(parsed_notes(spark, tables_dir))


def br_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.amounts_of_lines(note_texts(spark, tables_dir))


def br_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.dates_of_headers(parsed_notes(spark, tables_dir))


def normalize_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.normalized_assets(parsed_notes(spark, tables_dir))


def audit_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.layout_flags(parsed_notes(spark, tables_dir, keep_lines=True))


def rejected_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejects table and return it."""
    lake = run_lake(spark, "rejects")
    lake.replace(notes.rejected_notes(parsed_notes(spark, tables_dir)), "silver/rejected_notes")
    return lake.read("silver/rejected_notes", REJECTS)


def sample_notes_for_audit(spark: SparkSession, tables_dir: str, seed: int = AUDIT_SAMPLE_SEED) -> DataFrame:
    accepted = notes.accepted_notes(parsed_notes(spark, tables_dir)).where(F.col("brokerage").isNotNull())
    drawn = deliveries.sample_notes(accepted, seed, 0.01)
    return drawn.select("file_path", "trading_date", F.size("trades").cast("long").alias("trades"))


def write_text_silver(parsed: DataFrame, lake, allow_empty: bool = False) -> None:
    """Write silver and the rejects table of one parse.

    The parse is kept (memory, spilling to disk) for the two writes, so each
    note text is parsed once; a lost block is recomputed from the texts.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_silver(lake, notes.note_silver(parsed), "silver/note_transactions", allow_empty=allow_empty)
        lake.replace(notes.rejected_notes(parsed), "silver/rejected_notes")
    finally:
        parsed.unpersist()


def text_to_silver(spark: SparkSession, tables_dir: str, allow_empty: bool = False) -> DataFrame:
    """Parse every bronze note, allocate fees, write silver and rejects; return silver."""
    lake = run_lake(spark, "text-silver")
    write_text_silver(parsed_notes(spark, tables_dir), lake, allow_empty=allow_empty)
    return load_silver(lake, "silver/note_transactions", NOTE_SILVER)


def folder_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``text_to_silver``, for the ``.txt`` notes stored below a folder."""
    lake = run_lake(spark, "folder-silver")
    write_text_silver(parse_note_rows(read_note_files(spark, folder)), lake)
    return load_silver(lake, "silver/note_transactions", NOTE_SILVER)
