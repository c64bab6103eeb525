"""Brazilian number and date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import strip_ws

MONEY = "decimal(18,2)"

# After deleting thousands dots and turning the decimal comma into a point,
# an amount is an optional minus, up to 16 integer digits and an optional
# fraction, with at least one digit overall.
_AMOUNT_SHAPE = r"^-?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)\z"
# Day and month with one or two digits, four-digit year.
_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def br_amount(col: Column) -> Column:
    """Read an amount such as ``4.923,50`` as ``DECIMAL(18,2)``.

    Every '.' is a thousands separator and ',' is the decimal mark. The value
    is rounded half up to cents. Anything that is not of that shape (letters,
    a trailing D/C mark, more than 16 integer digits) gives null, so a bad
    number is visible instead of silently becoming 0.
    """
    plain = F.regexp_replace(F.regexp_replace(col, r"\.", ""), ",", ".")
    # The shape check bounds the integer part, so the wide cast cannot
    # overflow; the cast to cents rounds half up.
    wide = plain.try_cast("decimal(38,18)")
    return F.when(plain.rlike(_AMOUNT_SHAPE), wide.try_cast(MONEY))


def br_date(col: Column) -> Column:
    """Read ``DD/MM/YYYY`` (one- or two-digit day and month) as a DATE.

    Impossible dates such as ``31/02/2024`` give null.
    """
    return F.when(col.rlike(_DATE_SHAPE), F.try_to_date(col, "d/M/yyyy"))


def fee_amount(col: Column) -> Column:
    """Read a fee value line: delete every D and C mark, strip, read as an amount.

    An empty value is 0 (a bare ``D`` line means no fee); a value that is not
    an amount is null.
    """
    cleaned = strip_ws(F.translate(col, "DC", ""))
    return F.when(cleaned == "", F.lit(0).cast(MONEY)).otherwise(br_amount(cleaned))
