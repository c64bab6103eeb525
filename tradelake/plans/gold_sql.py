"""Reference SQL (DuckDB dialect) that states what the gold and storage jobs return.

Queries run over the input tables registered as views under their names;
silver is restated from its rules in ``trades_sql.SILVER``.
"""

from tradelake.plans.trades_sql import MONTH, SILVER


def _over_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER})\n{body}"


STAGE_TRANSACTIONS = _over_silver(
    """SELECT md5(source_file) AS source_file_hash, trading_date, brokerage, operation, asset, quantity,
       unit_price, gross_value, settlement_fee, emoluments, brokerage_fee, asset_transfer_fee, weight,
       allocated_settlement_fee, allocated_emoluments, allocated_brokerage_fee,
       allocated_asset_transfer_fee, allocated_total_fees, allocated_total_cost
FROM silver"""
)

DIM_BROKERAGE_SEQ = _over_silver(
    "SELECT row_number() OVER (ORDER BY brokerage) AS brokerage_key, brokerage "
    "FROM (SELECT DISTINCT brokerage FROM silver) d"
)

DIM_ASSET_SEQ = _over_silver(
    "SELECT row_number() OVER (ORDER BY asset) AS asset_key, asset FROM (SELECT DISTINCT asset FROM silver) d"
)

DIM_OPERATION_SEQ = _over_silver(
    """SELECT row_number() OVER (ORDER BY operation) AS operation_key, operation,
       CASE operation WHEN 'B' THEN 'Buy' WHEN 'S' THEN 'Sell' END AS operation_description
FROM (SELECT DISTINCT operation FROM silver) d"""
)

DIM_DATE_SEQ = _over_silver(
    """SELECT CAST(strftime(trading_date, '%Y%m%d') AS BIGINT) AS date_key, trading_date,
       CAST(year(trading_date) AS INT) AS year, CAST(month(trading_date) AS INT) AS month,
       CAST(day(trading_date) AS INT) AS day, CAST(quarter(trading_date) AS INT) AS quarter
FROM (SELECT DISTINCT trading_date FROM silver) d"""
)

DIM_BROKERAGE_HASH = _over_silver("SELECT DISTINCT md5(brokerage) AS brokerage_key, brokerage FROM silver")
DIM_ASSET_HASH = _over_silver("SELECT DISTINCT md5(asset) AS asset_key, asset FROM silver")
DIM_OPERATION_HASH = _over_silver("SELECT DISTINCT md5(operation) AS operation_key, operation FROM silver")
DIM_DATE_HASH = _over_silver(
    "SELECT DISTINCT md5(strftime(trading_date, '%Y-%m-%d')) AS date_key, trading_date FROM silver"
)

LOAD_DIMENSION = _over_silver(
    """SELECT DISTINCT 'brokerage' AS dimension, brokerage AS member, md5(brokerage) AS member_key FROM silver
UNION ALL SELECT DISTINCT 'asset', asset, md5(asset) FROM silver
UNION ALL SELECT DISTINCT 'operation', operation, md5(operation) FROM silver
UNION ALL SELECT DISTINCT 'date', strftime(trading_date, '%Y-%m-%d'), md5(strftime(trading_date, '%Y-%m-%d'))
FROM silver"""
)

DAILY_QUANTITY_MART = _over_silver(
    "SELECT trading_date AS trade_date, asset, CAST(SUM(quantity) AS BIGINT) AS qtt FROM silver GROUP BY ALL"
)

FEES_BY_BROKER_MONTH = _over_silver(
    f"""SELECT brokerage, {MONTH} AS trade_month, COUNT(*) AS trades,
       CAST(SUM(gross_value) AS DECIMAL(28,2)) AS gross, SUM(allocated_total_fees) AS allocated_fees
FROM silver GROUP BY ALL"""
)

SILVER_ROUNDTRIP = _over_silver(f"SELECT *, {MONTH} AS trade_month FROM silver")

SILVER_TO_GOLD_FULL = _over_silver(
    """SELECT regexp_replace(source_file, 'NotaNegociacao-[0-9]+', 'NotaNegociacao-XXXXX', 'g') AS source_file,
       CAST(strftime(trading_date, '%Y%m%d') AS BIGINT) AS date_key,
       b.brokerage_key, a.asset_key, o.operation_key,
       quantity, unit_price, gross_value, settlement_fee, emoluments, brokerage_fee, asset_transfer_fee,
       total_fees, weight, allocated_settlement_fee, allocated_emoluments, allocated_brokerage_fee,
       allocated_asset_transfer_fee, allocated_total_fees, allocated_total_cost AS total_cost
FROM silver s
LEFT JOIN (SELECT row_number() OVER (ORDER BY brokerage) AS brokerage_key, brokerage
           FROM (SELECT DISTINCT brokerage FROM silver) d) b USING (brokerage)
LEFT JOIN (SELECT row_number() OVER (ORDER BY asset) AS asset_key, asset
           FROM (SELECT DISTINCT asset FROM silver) d) a USING (asset)
LEFT JOIN (SELECT row_number() OVER (ORDER BY operation) AS operation_key, operation
           FROM (SELECT DISTINCT operation FROM silver) d) o USING (operation)"""
)

AUDIT_KEYS = """
SELECT * FROM (VALUES
    ('dim_brokerage_key_unique', 0), ('dim_brokerage_member_unique', 0),
    ('dim_asset_key_unique', 0), ('dim_asset_member_unique', 0),
    ('dim_operation_key_unique', 0), ('dim_operation_member_unique', 0),
    ('dim_date_key_unique', 0), ('dim_date_member_unique', 0),
    ('fact_brokerage_orphan', 0), ('fact_asset_orphan', 0), ('fact_operation_orphan', 0),
    ('fact_date_orphan', 0), ('fact_row_count', 0)
) AS c("check", violations)
"""

VOLUME_BY_QUARTER = _over_silver(
    """, d AS (
    SELECT year(trading_date) AS year, quarter(trading_date) AS quarter, brokerage,
           CASE operation WHEN 'B' THEN 'Buy' WHEN 'S' THEN 'Sell' END AS operation_description,
           quantity, gross_value, allocated_total_fees
    FROM silver
), levels AS (
    SELECT 'detail' AS level, * FROM d
    UNION ALL SELECT 'quarter', year, quarter, NULL, NULL, quantity, gross_value, allocated_total_fees FROM d
    UNION ALL SELECT 'year', year, NULL, NULL, NULL, quantity, gross_value, allocated_total_fees FROM d
    UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, quantity, gross_value, allocated_total_fees FROM d
)
SELECT level, CAST(year AS INT) AS year, CAST(quarter AS INT) AS quarter, brokerage, operation_description,
       COUNT(*) AS trades, CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(gross_value) AS DECIMAL(28,2)) AS gross,
       SUM(allocated_total_fees) AS fees
FROM levels GROUP BY level, year, quarter, brokerage, operation_description"""
)
