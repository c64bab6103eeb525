"""Readers for the input tables, each stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.schemas import INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def note_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "note_texts")


def note_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "note_trades")


def pdf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pdf_files")


def note_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "note_pages")
