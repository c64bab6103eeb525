"""Column expressions used by the jobs; all run inside Spark's JVM."""

from tradelake.functions.amounts import MONEY, br_amount, br_date, fee_amount
from tradelake.functions.keys import TRADE_ID_COLUMNS, member_key, member_text, trade_id
from tradelake.functions.names import (
    account_of,
    base_name,
    hash_source,
    mask_source,
    text_name,
    trade_month,
)
from tradelake.functions.text import collapse_ws, is_ascii_digits, split_lines, strip_ws

__all__ = [
    "MONEY",
    "TRADE_ID_COLUMNS",
    "account_of",
    "base_name",
    "br_amount",
    "br_date",
    "collapse_ws",
    "fee_amount",
    "hash_source",
    "is_ascii_digits",
    "mask_source",
    "member_key",
    "member_text",
    "split_lines",
    "strip_ws",
    "text_name",
    "trade_id",
    "trade_month",
]
