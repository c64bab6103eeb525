"""Declared schemas of every stored table; nothing is inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(28, 2)

FEES = ("settlement_fee", "emoluments", "brokerage_fee", "asset_transfer_fee")
ALLOCATED = tuple(f"allocated_{f}" for f in FEES) + ("allocated_total_fees",)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Input tables -------------------------------------------------------------

NOTE_TEXTS = _s(
    ("file_path", StringType()),
    ("source_file", StringType()),
    ("modified_at", TimestampType()),
    ("size_bytes", LongType()),
    ("text", StringType()),
)

PDF_FILES = _s(
    ("pdf_path", StringType()),
    ("file_name", StringType()),
    ("modified_at", TimestampType()),
    ("size_bytes", LongType()),
    ("encrypted", BooleanType()),
)

NOTE_PAGES = _s(
    ("pdf_path", StringType()),
    ("page_no", IntegerType()),
    ("page_text", StringType()),
)

TRADE_FIELDS = (
    ("trading_date", DateType()),
    ("brokerage", StringType()),
    ("operation", StringType()),
    ("asset", StringType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
    ("gross_value", MONEY),
) + tuple((f, MONEY) for f in FEES)

NOTE_TRADES = _s(
    ("source_file", StringType()),
    ("trade_seq", IntegerType()),
    *TRADE_FIELDS,
    ("ingested_at", TimestampType()),
)

PDF_BYTES = _s(("path", StringType()), ("content", BinaryType()))

INPUT_SCHEMAS = {
    "note_texts": NOTE_TEXTS,
    "pdf_files": PDF_FILES,
    "note_pages": NOTE_PAGES,
    "note_trades": NOTE_TRADES,
}

# Silver -------------------------------------------------------------------

TRADES = _s(("source_file", StringType()), ("trade_seq", IntegerType()), *TRADE_FIELDS)

ALLOCATION_FIELDS = (
    ("total_fees", MONEY),
    ("weight", DoubleType()),
    *((a, DoubleType()) for a in ALLOCATED),
    ("allocated_total_cost", DoubleType()),
)

SILVER = _s(*[(f.name, f.dataType) for f in TRADES.fields], *ALLOCATION_FIELDS)

NOTE_SILVER = _s(("file_path", StringType()), *[(f.name, f.dataType) for f in SILVER.fields])

REJECTS = _s(("file_path", StringType()), ("source_file", StringType()), ("reason", StringType()))

# Gold ---------------------------------------------------------------------

FACT_HASH = _s(
    ("trade_id", StringType()),
    ("date_key", StringType()),
    ("asset_key", StringType()),
    ("operation_key", StringType()),
    ("brokerage_key", StringType()),
    ("unit_price", MONEY),
    ("quantity", LongType()),
    ("gross_value", MONEY),
    *((a, DoubleType()) for a in ALLOCATED),
    ("allocated_total_cost", DoubleType()),
)

GOLD_TRADES = _s(
    ("trade_id", StringType()),
    ("trading_date", DateType()),
    ("asset", StringType()),
    ("operation", StringType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
    ("gross_value", MONEY),
    *((a, DoubleType()) for a in ALLOCATED),
    ("allocated_total_cost", DoubleType()),
)

DIM_HASH = {
    "brokerage": _s(("brokerage_key", StringType()), ("brokerage", StringType())),
    "asset": _s(("asset_key", StringType()), ("asset", StringType())),
    "operation": _s(("operation_key", StringType()), ("operation", StringType())),
    "date": _s(("date_key", StringType()), ("trading_date", DateType())),
}

# Bronze --------------------------------------------------------------------

BRONZE_TEXTS = _s(("file_path", StringType()), ("source_file", StringType()), ("text", StringType()))

INGEST_REPORT = _s(
    ("pdf_path", StringType()),
    ("source_file", StringType()),
    ("status", StringType()),
    ("text", StringType()),
)


def with_field(schema: StructType, name: str, data_type) -> StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` changes it in place)."""
    return StructType([*schema.fields, StructField(name, data_type, True)])
