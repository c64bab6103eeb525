"""Text helpers shared by the note extraction job: line splitting and stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (as Java's (?U)\s) plus the information separators
# U+001C..U+001F, which is the set that a Unicode-aware strip removes.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"
_RUN_PATTERN = r"(?U)" + WHITESPACE_CLASS + r"+"
# Line breaks: LF, CRLF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(\r\n|\r|\n)\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner characters stay."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def collapse_ws(col: Column) -> Column:
    """Make every run of white space one space and trim both ends.

    Letters, case, accents and punctuation are unchanged, so the result is a
    display name, not a guessed ticker. Applying it twice changes nothing.
    """
    return strip_ws(F.regexp_replace(col, _RUN_PATTERN, " "))


def split_lines(text: Column) -> Column:
    """Split a text into its stripped lines, as ``array<string>``.

    Lines end at LF, CRLF or a lone CR; one final line break adds no empty
    line; blank lines are kept as ''. An empty or null text has no lines.
    """
    body = F.regexp_replace(text, _FINAL_BREAK, "")
    raw = F.split(body, LINE_BREAK, -1)
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .otherwise(F.transform(raw, strip_ws))
    )


def is_ascii_digits(col: Column) -> Column:
    """True when the whole value is one or more ASCII digits 0-9."""
    return col.rlike(r"^[0-9]+\z")
