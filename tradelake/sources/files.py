"""Readers of raw files: note text files and PDF bytes, with their lineage.

PDF decoding needs a PDF library, which runs in Python on the executors:
``decode_pdfs`` sends the files through ``mapInPandas`` in Arrow batches,
calling an extractor ``(bytes, password) -> list[str]`` (one text per page)
per file. The password is read from the executor environment variable
named by ``password_env``, never from a column, so it does not appear in
plans, logs or tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

Extractor = Callable[[bytes, "str | None"], list]

TASK_BYTES = 64 << 20
TASK_FILES = 2_000

PAGES_SCHEMA = "pdf_path string, page_no int, page_text string, error string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI, on any storage that pyarrow reads."""
    parts = urlparse(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else folder
    return fs.FileSystem.from_uri(folder)


class SomeFiles(InputPartition):
    """Paths below the folder that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class NoteFolderReader(DataSourceReader):
    """Reads the files whose names end in ``.txt``, whatever their names begin with."""

    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[SomeFiles]:
        system, root = open_folder(self.folder)
        root = root.rstrip("/")
        found, size = [SomeFiles([])], 0
        for info in system.get_file_info(fs.FileSelector(root, recursive=True)):
            if info.type == fs.FileType.File and info.base_name.endswith(".txt"):
                if size + info.size > TASK_BYTES or len(found[-1].paths) >= TASK_FILES:
                    found.append(SomeFiles([]))
                    size = 0
                found[-1].paths.append(info.path.removeprefix(root))
                size += info.size
        return found

    def read(self, partition: SomeFiles) -> Iterator[tuple[str, str, str]]:
        system, root = open_folder(self.folder)
        for path in partition.paths:
            with system.open_input_stream(root.rstrip("/") + path) as file:
                yield path, path.rsplit("/", 1)[-1], file.read().decode("utf-8", "replace")


class NoteFolder(DataSource):
    """Spark data source of the note files below a folder. Spark's own readers skip empty files and names that begin with ``_`` or ``.``."""

    @classmethod
    def name(cls) -> str:
        return "note_folder"

    def schema(self) -> str:
        return "file_path string, source_file string, text string"

    def reader(self, schema: StructType) -> NoteFolderReader:
        return NoteFolderReader(self.options["path"])


def read_note_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze note files (``*.txt``) below a folder, one row per file, as ``file_path, source_file, text``.

    ``file_path`` is the path below the folder, with a leading slash. Each file is read whole;
    invalid UTF-8 is replaced with U+FFFD. Tasks read up to 64 MB or 2,000 files each.
    """
    spark.dataSource.register(NoteFolder)
    return spark.read.format("note_folder").load(folder)


def read_pdf_files(spark: SparkSession, folder: str) -> DataFrame:
    """PDF files directly in ``folder`` (extension in any case) as ``path, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[pP][dD][fF]")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "content")
    )


def default_extractor(content: bytes, password: str | None) -> list:
    """Page texts of a PDF using ``pypdf`` (imported lazily on the executor)."""
    import io

    from pypdf import PdfReader

    reader = PdfReader(io.BytesIO(content))
    if reader.is_encrypted:
        if not password or not reader.decrypt(password):
            raise ValueError("protected file and no matching password")
    return [page.extract_text() or "" for page in reader.pages]


def decode_pdfs(
    pdfs: DataFrame, extractor: Extractor = default_extractor, password_env: str = "NOTES_PDF_PASSWORD"
) -> DataFrame:
    """One row per decoded page (``pdf_path, page_no, page_text, error``).

    A file that cannot be read gives one row with ``page_no`` null and the
    error message; the batch continues.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        password = os.environ.get(password_env)
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    pages = extractor(bytes(content), password)
                    out.extend((path, i + 1, text, None) for i, text in enumerate(pages))
                except Exception as exc:
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["pdf_path", "page_no", "page_text", "error"]).astype(
                {"page_no": "Int32"}
            )

    return pdfs.select("path", "content").mapInPandas(run, PAGES_SCHEMA)
