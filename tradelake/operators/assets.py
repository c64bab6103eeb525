"""Asset standardisation from printed names: ticker, share class and asset type.

Printed names end with a class word: ``ON`` (common share), ``PN``, ``PNA``,
``PNB``, ``PNC`` (preferred share classes), ``UNT`` (unit, a bundle of
shares) or ``CI`` (investment fund quota). Real-estate funds start with
``FII`` and carry a ticker token: four letters and one or two digits, such
as ``ABCD11``. A name with no class word (a market word or a marker left by
a missing name line) is ``unknown``. The rules only read the name; they
never guess a ticker that is not printed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Class words that may end a printed asset name, with the asset type each implies.
SHARE_CLASSES = {
    "ON": "share",
    "PN": "share",
    "PNA": "share",
    "PNB": "share",
    "PNC": "share",
    "UNT": "unit",
    "CI": "fund",
}

_TICKER = r"(?:^|\s)([A-Z]{4}[0-9]{1,2})(?:\s|$)"


def share_class(asset: Column) -> Column:
    last = F.regexp_extract(asset, r"(\S+)\s*$", 1)
    return F.when(last.isin(*SHARE_CLASSES), last)


def ticker(asset: Column) -> Column:
    got = F.regexp_extract(asset, _TICKER, 1)
    return F.when(got != "", got)


def asset_type(asset: Column) -> Column:
    cls = share_class(asset)
    typed = F.lit(None).cast("string")
    for word, kind in SHARE_CLASSES.items():
        typed = F.when(cls == word, F.lit(kind)).otherwise(typed)
    is_fund = asset.startswith("FII ") | (cls == "CI")
    return F.when(is_fund, F.lit("fund")).otherwise(F.coalesce(typed, F.lit("unknown")))


def issuer(asset: Column) -> Column:
    """The name without the fund prefix, the ticker token and the class word."""
    name = F.regexp_replace(asset, r"^FII\s+", "")
    name = F.regexp_replace(name, r"(?:^|\s)[A-Z]{4}[0-9]{1,2}(?=\s|$)", "")
    name = F.regexp_replace(name, r"\s+(?:" + "|".join(SHARE_CLASSES) + r")\s*$", "")
    return F.trim(name)


def asset_classes(silver: DataFrame) -> DataFrame:
    """One row per distinct asset with its standardised parts and trade count."""
    assets = silver.groupBy("asset").agg(F.count(F.lit(1)).alias("trades"))
    a = F.col("asset")
    return assets.select(
        "asset",
        issuer(a).alias("issuer"),
        ticker(a).alias("ticker"),
        share_class(a).alias("share_class"),
        asset_type(a).alias("asset_type"),
        "trades",
    )
