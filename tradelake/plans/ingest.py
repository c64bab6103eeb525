"""Jobs that land PDFs as bronze texts and combine every trade source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import ingest, notes
from tradelake.plans.common import landing_dir, note_texts, run_lake
from tradelake.sources import tables
from tradelake.sources.lake import Lake
from tradelake.sources.schemas import BRONZE_TEXTS, INGEST_REPORT, TRADES

INGEST_SCHEMA = INGEST_REPORT
BRONZE_SCHEMA = BRONZE_TEXTS


def store_ingest(lake: Lake, ingested: DataFrame) -> None:
    """Write the ingest report and upsert the bronze texts of ok files by ``source_file``.

    A new text replaces a stored text of the same name; the merged table is
    written to staging first, so the stored table is never read and
    overwritten by the same job.
    """
    lake.replace(ingested, "bronze/pdf_ingest_report")
    report = lake.read("bronze/pdf_ingest_report", INGEST_SCHEMA)
    new = ingest.bronze_texts(report)
    stored = lake.read_or_empty("bronze/note_texts", BRONZE_SCHEMA)
    merged = stored.join(new.select("source_file"), "source_file", "left_anti").unionByName(new)
    lake.replace(merged, "bronze/_staging/note_texts")
    lake.replace(lake.read("bronze/_staging/note_texts", BRONZE_SCHEMA), "bronze/note_texts")


def ingest_pdf_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the landed PDFs' page texts into bronze texts; report files with no text."""
    lake = run_lake(spark, "pdf-landing")
    ingested = ingest.ingest_landing(
        tables.pdf_files(spark, tables_dir), tables.note_pages(spark, tables_dir), landing_dir(spark)
    )
    store_ingest(lake, ingested)
    return lake.read("bronze/pdf_ingest_report", INGEST_SCHEMA)


TRADE_COLUMNS = [f.name for f in TRADES.fields]


def combine_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of bronze texts, landed PDFs and the typed feed in one table, with lineage."""
    from_texts = notes.parse_notes(notes.parse_note_rows(note_texts(spark, tables_dir)))
    landed = ingest.ingest_landing(
        tables.pdf_files(spark, tables_dir), tables.note_pages(spark, tables_dir), landing_dir(spark)
    )
    pdf_notes = landed.where(F.col("status") == "ok").select(
        F.col("pdf_path").alias("file_path"), "source_file", "text"
    )
    from_pdfs = notes.parse_notes(notes.parse_note_rows(pdf_notes))
    feed = tables.note_trades(spark, tables_dir)
    return (
        from_texts.select(F.lit("text").alias("origin"), F.col("file_path").alias("file_ref"), *TRADE_COLUMNS)
        .unionByName(
            from_pdfs.select(F.lit("pdf").alias("origin"), F.col("file_path").alias("file_ref"), *TRADE_COLUMNS)
        )
        .unionByName(
            feed.select(F.lit("feed").alias("origin"), F.lit(None).cast("string").alias("file_ref"), *TRADE_COLUMNS)
        )
    )
