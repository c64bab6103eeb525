"""File-name helpers: lineage names, masking, hashing and account numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTE_PREFIX = "NotaNegociacao-"


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def mask_source(name: Column) -> Column:
    """Replace the account digits after every ``NotaNegociacao-`` with ``XXXXX``.

    Case matters and the rest of the name is kept. Two notes of different
    accounts may end up with the same masked name.
    """
    return F.regexp_replace(name, NOTE_PREFIX + r"[0-9]+", NOTE_PREFIX + "XXXXX")


def hash_source(name: Column) -> Column:
    """Unsalted lower-case hex MD5 of the UTF-8 name, for staging lineage."""
    return F.md5(name.cast("binary"))


def account_of(name: Column) -> Column:
    """Account number: the digits between ``NotaNegociacao-`` and the next '-'.

    Null when the name does not have that shape.
    """
    got = F.regexp_extract(name, NOTE_PREFIX + r"([0-9]+)-", 1)
    return F.when(got != "", got)


def text_name(pdf_name: Column) -> Column:
    """Swap a final ``.pdf`` extension (any letter case) for ``.txt``."""
    return F.regexp_replace(pdf_name, r"(?i)\.pdf\z", ".txt")


def trade_month(date: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(date, "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
