"""Bronze ingestion: PDF landing listings and decoded pages to note texts.

A PDF is decoded into page texts once (``tradelake.sources.pdf``); this
module turns the page texts of every landed file into one bronze note text,
reports files that give no text, and scans bronze text tables. The pages of
one file are gathered by a per-file aggregate, so the work is spread over
files and a file's pages never leave the task that assembles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.names import text_name

_PARENT = r"^(.*)/[^/]*\z"


def landed_pdfs(files: DataFrame, landing_dir: str) -> DataFrame:
    """Files directly in ``landing_dir`` (no subfolders) with a ``.pdf`` extension in any case."""
    parent = F.regexp_extract(F.col("pdf_path"), _PARENT, 1)
    return files.where(
        (parent == landing_dir.rstrip("/")) & F.lower(F.col("file_name")).endswith(".pdf")
    )


def file_texts(pages: DataFrame) -> DataFrame:
    """``(pdf_path, text)``: a file's non-empty pages in page order, each ending in LF.

    Repeated page rows count once; page text is kept byte for byte.
    """
    kept = pages.dropDuplicates(["pdf_path", "page_no"]).where(
        F.col("page_text").isNotNull() & (F.col("page_text") != "")
    )
    gathered = kept.groupBy("pdf_path").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "page_text"))).alias("_pages")
    )
    return gathered.select(
        "pdf_path",
        F.array_join(F.transform("_pages", lambda p: F.concat(p["page_text"], F.lit("\n"))), "").alias("text"),
    )


def ingest_landing(files: DataFrame, pages: DataFrame, landing_dir: str) -> DataFrame:
    """One row per landed PDF: ``pdf_path, source_file, status, text``.

    ``status`` is 'ok' when the file gave a non-empty text, else 'failed'
    with a null text (unreadable, protected without the password, or no
    page with text).
    """
    scanned = landed_pdfs(files, landing_dir).select("pdf_path", "file_name")
    texts = file_texts(pages.join(scanned.select("pdf_path"), "pdf_path", "left_semi"))
    joined = scanned.join(texts, "pdf_path", "left")
    ok = F.col("text").isNotNull() & (F.col("text") != "")
    return joined.select(
        "pdf_path",
        text_name(F.col("file_name")).alias("source_file"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.col("text")).alias("text"),
    )


def bronze_texts(ingested: DataFrame) -> DataFrame:
    """The bronze text rows (``file_path, source_file, text``) of files that gave text."""
    return ingested.where(F.col("status") == "ok").select(
        F.col("pdf_path").alias("file_path"), "source_file", "text"
    )


def scan_note_texts(texts: DataFrame) -> DataFrame:
    """Bronze text files named ``*.txt`` (lower case), with a readability status."""
    return texts.where(F.col("source_file").endswith(".txt")).select(
        "file_path",
        "source_file",
        "text",
        F.when(F.col("text").isNull(), F.lit("unreadable")).otherwise(F.lit("ok")).alias("status"),
    )
