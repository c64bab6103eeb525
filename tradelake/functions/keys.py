"""Key functions for the gold star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null member when hashing natural keys; equal to the
# placeholder of the common dbt surrogate-key macro, so keys of stored
# dimensions built with that macro keep matching.
NULL_MEMBER = "_dbt_utils_surrogate_key_null_"

# Columns whose values together identify a trade in the fact table. The file
# name and position are deliberately not part of it: identical fills share an
# id, and a corrected note gives new ids.
TRADE_ID_COLUMNS = (
    "trading_date",
    "asset",
    "operation",
    "brokerage",
    "unit_price",
    "quantity",
    "gross_value",
    "allocated_settlement_fee",
    "allocated_emoluments",
    "allocated_brokerage_fee",
    "allocated_asset_transfer_fee",
    "allocated_total_fees",
    "allocated_total_cost",
)


def member_text(col: Column) -> Column:
    """A natural key as text; dates are written ``yyyy-MM-dd``."""
    return col.cast("string")


def member_key(col: Column) -> Column:
    """Lower-case hex MD5 of a member's text; never depends on other members."""
    return F.md5(F.coalesce(member_text(col), F.lit(NULL_MEMBER)).cast("binary"))


def _canonical(name: str) -> Column:
    col = F.col(name)
    if name.startswith("allocated_"):
        # -0.0 and 0.0 are equal numbers; adding 0.0 gives them one spelling.
        return col + F.lit(0.0)
    return col


def trade_hashes(columns: tuple[str, ...] = TRADE_ID_COLUMNS) -> list[Column]:
    """Two 64-bit hashes that are equal for two rows when their trade ids are: much quicker to work out, for comparisons within one job."""
    values = [*(_canonical(c) for c in columns), *(F.isnull(c) for c in columns)]  # a hash passes over nulls
    return [F.xxhash64(F.lit(seed), *values).alias(f"trade_hash_{seed}") for seed in (1, 2)]


def trade_id(columns: tuple[str, ...] = TRADE_ID_COLUMNS) -> Column:
    """Content-derived trade id.

    Two rows get the same id exactly when all the listed values are equal,
    nulls equal to nulls: the values are serialised as JSON (strings escaped,
    numbers in their exact shortest form, null fields left out) and hashed.
    """
    return F.md5(F.to_json(F.struct(*[_canonical(c).alias(c) for c in columns])).cast("binary"))
