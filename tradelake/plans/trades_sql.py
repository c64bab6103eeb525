"""Reference SQL (DuckDB dialect) that states what the trade-feed jobs return.

Each constant is a query over the input tables registered as views under
their table names (``note_trades``, ``note_texts``, ``pdf_files``,
``note_pages``). Tests run them in DuckDB and compare with the Spark jobs.
They share no code with the jobs: silver is restated here from its rules.
"""

# Silver rules: one row per (source_file, trade_seq); null brokerage fee is 0;
# weight is gross over the note's gross as doubles, null for a zero total.
SILVER = """
WITH t AS (
    SELECT DISTINCT source_file, trade_seq, trading_date, brokerage, operation, asset, quantity,
           unit_price, gross_value, settlement_fee, emoluments,
           CAST(COALESCE(brokerage_fee, 0) AS DECIMAL(18,2)) AS brokerage_fee,
           asset_transfer_fee
    FROM note_trades
), n AS (
    SELECT source_file, SUM(gross_value) AS g FROM t GROUP BY source_file
), w AS (
    SELECT t.*,
           CAST(settlement_fee + emoluments + brokerage_fee + asset_transfer_fee AS DECIMAL(18,2)) AS total_fees,
           CASE WHEN n.g <> 0 THEN CAST(gross_value AS DOUBLE) / CAST(n.g AS DOUBLE) END AS weight
    FROM t JOIN n USING (source_file)
), a AS (
    SELECT w.*,
           CAST(settlement_fee AS DOUBLE) * weight AS allocated_settlement_fee,
           CAST(emoluments AS DOUBLE) * weight AS allocated_emoluments,
           CAST(brokerage_fee AS DOUBLE) * weight AS allocated_brokerage_fee,
           CAST(asset_transfer_fee AS DOUBLE) * weight AS allocated_asset_transfer_fee
    FROM w
), f AS (
    SELECT a.*,
           allocated_settlement_fee + allocated_emoluments + allocated_brokerage_fee
               + allocated_asset_transfer_fee AS allocated_total_fees
    FROM a
)
SELECT source_file, trade_seq, trading_date, brokerage, operation, asset, quantity, unit_price,
       gross_value, settlement_fee, emoluments, brokerage_fee, asset_transfer_fee, total_fees, weight,
       allocated_settlement_fee, allocated_emoluments, allocated_brokerage_fee,
       allocated_asset_transfer_fee, allocated_total_fees,
       CASE WHEN weight IS NULL THEN NULL
            WHEN operation = 'B' THEN CAST(gross_value AS DOUBLE) + allocated_total_fees
            ELSE CAST(gross_value AS DOUBLE) - allocated_total_fees END AS allocated_total_cost
FROM f
"""


def _over_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER})\n{body}"


ACCOUNT = "NULLIF(regexp_extract(source_file, 'NotaNegociacao-([0-9]+)-', 1), '')"
MONTH = "strftime(trading_date, '%Y-%m')"

SILVER_TRANSACTIONS = SILVER

NOTE_TOTALS = """
WITH t AS (SELECT DISTINCT source_file, trade_seq, gross_value FROM note_trades)
SELECT source_file, CAST(SUM(gross_value) AS DECIMAL(28,2)) AS gross_total, COUNT(*) AS trade_count
FROM t GROUP BY source_file
"""

TRADE_WEIGHTS = _over_silver("SELECT source_file, trade_seq, gross_value, weight FROM silver")

ALLOCATE_FEES = _over_silver(
    """SELECT source_file, trade_seq, operation, allocated_settlement_fee, allocated_emoluments,
       allocated_brokerage_fee, allocated_asset_transfer_fee, allocated_total_fees, allocated_total_cost
FROM silver"""
)

ORDER_BY_ASSET = _over_silver(
    """SELECT source_file, trade_seq, trading_date, asset,
       row_number() OVER (ORDER BY trading_date, source_file, asset, trade_seq) AS row_rank
FROM silver"""
)

ORDER_BY_VALUE = _over_silver(
    """SELECT source_file, trade_seq, trading_date, gross_value,
       row_number() OVER (ORDER BY trading_date, source_file, gross_value DESC, trade_seq) AS row_rank
FROM silver"""
)

LATEST_TRADES = _over_silver(
    """SELECT CAST(row_number() OVER (ORDER BY trading_date DESC, gross_value DESC, source_file, trade_seq) AS INT)
           AS row_rank, source_file, trade_seq, trading_date, asset, gross_value
FROM silver
QUALIFY row_rank <= 10"""
)

POSITIONS = _over_silver(
    f"""SELECT account, asset, trading_date, day_net,
       CAST(SUM(day_net) OVER (PARTITION BY account, asset ORDER BY trading_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS position
FROM (
    SELECT {ACCOUNT} AS account, asset, trading_date,
           CAST(SUM(CASE WHEN operation = 'B' THEN quantity ELSE -quantity END) AS BIGINT) AS day_net
    FROM silver GROUP BY ALL
) d"""
)

CASH_FLOW = _over_silver(
    f"""SELECT account, trading_date, day_cash,
       SUM(day_cash) OVER (PARTITION BY account ORDER BY trading_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cash
FROM (
    SELECT {ACCOUNT} AS account, trading_date,
           COALESCE(SUM(CASE WHEN operation = 'B' THEN -allocated_total_cost ELSE allocated_total_cost END), 0.0)
               AS day_cash
    FROM silver GROUP BY ALL
) d"""
)

ASSET_MONTHLY_TURNOVER = _over_silver(
    f"""SELECT asset, {MONTH} AS trade_month, COUNT(*) AS trades, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(COALESCE(SUM(CASE WHEN operation = 'B' THEN gross_value END), 0) AS DECIMAL(28,2)) AS buy_gross,
       CAST(COALESCE(SUM(CASE WHEN operation <> 'B' THEN gross_value END), 0) AS DECIMAL(28,2)) AS sell_gross
FROM silver GROUP BY ALL"""
)

TOP_ASSETS_BY_MONTH = _over_silver(
    f"""SELECT trade_month, CAST(row_number() OVER (PARTITION BY trade_month ORDER BY gross DESC, asset) AS INT)
           AS rank, asset, gross
FROM (SELECT {MONTH} AS trade_month, asset, CAST(SUM(gross_value) AS DECIMAL(28,2)) AS gross
      FROM silver GROUP BY ALL) m
QUALIFY rank <= 10"""
)

ACCOUNT_ACTIVITY = _over_silver(
    f"""SELECT {ACCOUNT} AS account, {MONTH} AS trade_month, COUNT(DISTINCT source_file) AS notes,
       COUNT(*) AS trades, CAST(SUM(gross_value) AS DECIMAL(28,2)) AS gross, SUM(allocated_total_fees) AS fees
FROM silver GROUP BY ALL"""
)

BROKER_FEE_RATES = _over_silver(
    f"""SELECT brokerage, trade_month, COUNT(*) AS notes, CAST(SUM(f) AS DECIMAL(28,2)) AS fees,
       CAST(SUM(g) AS DECIMAL(28,2)) AS gross,
       CAST(SUM(f) AS DOUBLE) * 10000.0 / CAST(SUM(g) AS DOUBLE) AS fee_bps
FROM (SELECT source_file, any_value(brokerage) AS brokerage, any_value({MONTH}) AS trade_month,
             MAX(total_fees) AS f, SUM(gross_value) AS g
      FROM silver GROUP BY source_file) n
WHERE g <> 0
GROUP BY brokerage, trade_month"""
)

ASSET_FIRST_LAST_TRADE = _over_silver(
    """SELECT asset, MIN(trading_date) AS first_date, MAX(trading_date) AS last_date, COUNT(*) AS trades,
       COUNT(DISTINCT source_file) AS notes
FROM silver GROUP BY asset"""
)

AUDIT_GROSS = _over_silver(
    """SELECT source_file, trade_seq, quantity, unit_price, gross_value,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS expected_gross,
       CAST(gross_value - CAST(quantity * unit_price AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS difference
FROM silver
WHERE gross_value <> CAST(quantity * unit_price AS DECIMAL(38,2))"""
)

AUDIT_FEE_CONSERVATION = _over_silver(
    """SELECT source_file, total_fees, allocated_sum, weight_sum,
       CASE WHEN n_weights = 0 THEN 'zero_gross'
            WHEN abs(allocated_sum - CAST(total_fees AS DOUBLE)) > 1e-6 + 1e-9 * CAST(total_fees AS DOUBLE)
                THEN 'mismatch'
            ELSE 'ok' END AS status
FROM (SELECT source_file, MAX(total_fees) AS total_fees, SUM(allocated_total_fees) AS allocated_sum,
             SUM(weight) AS weight_sum, COUNT(weight) AS n_weights
      FROM silver GROUP BY source_file) n"""
)

LATE_NOTES = """
SELECT source_file, trading_date, ingested_at, lag_days
FROM (SELECT DISTINCT source_file, trading_date, ingested_at,
             CAST(date_diff('day', trading_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INT) AS lag_days
      FROM note_trades) d
WHERE lag_days > 7
"""

FEED_REPEATS = """
SELECT source_file, COUNT(*) AS trades, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows
FROM (SELECT source_file, trade_seq, COUNT(*) AS n FROM note_trades GROUP BY ALL) c
GROUP BY source_file
HAVING SUM(n - 1) > 0
"""

REDELIVERED_NOTES = """
SELECT source_file, COUNT(*) AS file_count,
       (COUNT(text) = 0 OR (COUNT(text) = COUNT(*) AND MIN(text) = MAX(text))) AS identical,
       (list(file_path ORDER BY modified_at DESC, file_path DESC))[1] AS latest_path,
       MIN(modified_at) AS first_modified, MAX(modified_at) AS last_modified
FROM note_texts
GROUP BY source_file
HAVING COUNT(*) >= 2
"""

DUPLICATE_NOTE_TEXTS = """
SELECT file_path, MIN(file_path) OVER (PARTITION BY text) AS group_first,
       COUNT(*) OVER (PARTITION BY text) AS group_size
FROM note_texts
WHERE text IS NOT NULL AND text <> ''
QUALIFY group_size >= 2
"""

_SOURCE_NAMES = """
(SELECT source_file FROM note_texts UNION SELECT source_file FROM note_trades) s
WHERE source_file IS NOT NULL
"""

MASK_SOURCES = (
    "SELECT source_file, regexp_replace(source_file, 'NotaNegociacao-[0-9]+', 'NotaNegociacao-XXXXX', 'g') "
    "AS masked FROM " + _SOURCE_NAMES
)

HASH_SOURCES = "SELECT source_file, md5(source_file) AS source_file_hash FROM " + _SOURCE_NAMES

# Every year end is looked up among the trades themselves, without running totals.
_HOLDINGS = f""", years AS (
    SELECT CAST(unnest(range(min(year(trading_date)), max(year(trading_date)) + 1)) AS INT) AS year FROM silver
), held AS (
    SELECT {ACCOUNT} AS account, asset, years.year,
           CAST(SUM(CASE WHEN operation = 'B' THEN quantity ELSE -quantity END) AS BIGINT) AS position
    FROM silver JOIN years ON year(trading_date) <= years.year GROUP BY ALL
), last_day AS (
    SELECT asset, years.year, MAX(trading_date) AS price_date
    FROM silver JOIN years ON year(trading_date) <= years.year GROUP BY ALL
), priced AS (
    SELECT asset, trading_date AS price_date,
           CAST(SUM(quantity * unit_price) AS DOUBLE) / NULLIF(SUM(quantity), 0) AS price
    FROM silver GROUP BY ALL
), holdings AS (
    SELECT account, asset, year, position, price_date, price, position * price AS value
    FROM held JOIN last_day USING (asset, year) JOIN priced USING (asset, price_date) WHERE position <> 0
)"""

YEAR_END_HOLDINGS = _over_silver(f"{_HOLDINGS}\nSELECT * FROM holdings")

ACCOUNT_YEAR_RESULTS = _over_silver(
    f"""{_HOLDINGS}, firsts AS (
    SELECT {ACCOUNT} AS account, min(year(trading_date)) AS first FROM silver GROUP BY ALL
), sums AS (
    SELECT account, year,
           COALESCE((SELECT SUM(value) FROM holdings h
                     WHERE h.account IS NOT DISTINCT FROM f.account AND h.year = y.year), 0) AS closing_value,
           COALESCE((SELECT SUM(value) FROM holdings h
                     WHERE h.account IS NOT DISTINCT FROM f.account AND h.year = y.year - 1), 0) AS opening_value,
           COALESCE((SELECT SUM(CASE WHEN operation = 'B' THEN -allocated_total_cost ELSE allocated_total_cost END)
                     FROM silver WHERE {ACCOUNT} IS NOT DISTINCT FROM f.account
                         AND year(trading_date) = y.year), 0) AS net_cash
    FROM firsts f JOIN years y ON y.year >= f.first
)
SELECT account, year, opening_value, closing_value, net_cash, closing_value - opening_value + net_cash AS result
FROM sums"""
)
