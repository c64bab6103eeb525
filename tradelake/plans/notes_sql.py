"""Reference SQL (DuckDB dialect) that states what the note-text jobs return.

The rules are restated line by line over a table of numbered lines, with
joins and aggregates instead of the jobs' per-note arrays, so the two share
no logic. Queries run over ``note_texts`` registered as a view.
"""

from tradelake.plans.ingest_sql import INGEST_PDF_LANDING

# Unicode white space plus U+001C..U+001F, the characters a strip removes.
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

MARKERS = "('@', '@#', 'N1', 'N2', 'NM', 'ED', 'EDJ', 'EJ')"


def _amount(x: str) -> str:
    """A Brazilian amount: dots deleted, comma to point, at most 16 integer digits, cents half up."""
    plain = f"replace(replace({x}, '.', ''), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({plain}, '-?([0-9]{{1,16}}(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(TRY_CAST({plain} AS DECIMAL(38,18)) AS DECIMAL(18,2)) END"
    )


def _date(x: str) -> str:
    """d/M/yyyy as a real calendar date, else null."""
    iso = (
        f"regexp_extract({x}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 3) || '-' || "
        f"lpad(regexp_extract({x}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({x}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 1), 2, '0')"
    )
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST({iso} AS DATE) END"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _fee(col: str) -> str:
    """The fee whose label sits at ``{col}_pos``: 0 when absent, on the first line or empty."""
    value = _strip(f"translate({col}_line.line, 'DC', '')")
    return (
        f"CASE WHEN h.{col}_pos IS NULL OR h.{col}_pos <= 1 OR {value} = '' THEN CAST(0 AS DECIMAL(18,2)) "
        f"ELSE {_amount(value)} END"
    )


def _fee_line(col: str) -> str:
    return f"LEFT JOIN lines {col}_line ON {col}_line.file_path = h.file_path AND {col}_line.pos = h.{col}_pos - 1"


def _lines(source: str) -> str:
    return f"""
lines AS (
    SELECT file_path, CAST(pos AS INT) AS pos, {_strip('raw')} AS line
    FROM (
        SELECT file_path, unnest(parts) AS raw, generate_subscripts(parts, 1) AS pos
        FROM (SELECT file_path,
                     string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
              FROM {source} WHERE text IS NOT NULL AND text <> '') s
    ) u
)"""


def _headers(source: str) -> str:
    return f"""
counts AS (
    SELECT t.file_path, t.source_file, CAST(COUNT(l.pos) AS INT) AS line_count,
           bool_or(contains(l.line, 'RICO')) AS has_broker,
           MAX(CASE WHEN contains(l.line, 'Data pregão') THEN l.pos END) AS label_pos,
           COUNT(CASE WHEN contains(l.line, 'Data pregão') THEN 1 END) AS labels,
           MAX(CASE WHEN contains(l.line, 'Taxa de liquidação') THEN l.pos END) AS settlement_pos,
           MAX(CASE WHEN contains(l.line, 'Emolumentos') THEN l.pos END) AS emoluments_pos,
           MAX(CASE WHEN contains(l.line, 'Taxa de Transf. de Ativos') THEN l.pos END) AS transfer_pos
    FROM {source} t LEFT JOIN lines l USING (file_path)
    GROUP BY t.file_path, t.source_file
), headers AS (
    SELECT c.file_path, c.source_file, CASE WHEN c.has_broker THEN 'RICO' END AS brokerage,
           d.line AS date_text, {_date('d.line')} AS trading_date, c.line_count, c.labels,
           c.settlement_pos, c.emoluments_pos, c.transfer_pos
    FROM counts c LEFT JOIN lines d ON d.file_path = c.file_path AND d.pos = c.label_pos + 1
)"""


LINES = _lines("note_texts")
HEADERS = _headers("note_texts")

FEES = f"""
fees AS (
    SELECT h.file_path,
           {_fee('settlement')} AS settlement_fee,
           {_fee('emoluments')} AS emoluments,
           CAST(0 AS DECIMAL(18,2)) AS brokerage_fee,
           {_fee('transfer')} AS asset_transfer_fee
    FROM headers h {_fee_line('settlement')} {_fee_line('emoluments')} {_fee_line('transfer')}
    WHERE h.brokerage = 'RICO'
)"""

CANDIDATES = f"""
anchors AS (
    SELECT l.file_path, l.pos AS anchor_pos,
           (SELECT MIN(d.pos) FROM lines d
            WHERE d.file_path = l.file_path AND d.pos > l.pos AND regexp_full_match(d.line, '[0-9]+')) AS first_digit
    FROM lines l JOIN headers h USING (file_path)
    WHERE h.brokerage = 'RICO' AND l.line IN ('VISTA', 'FRACIONARIO')
), located AS (
    SELECT a.file_path, a.anchor_pos,
           CASE WHEN a.first_digit + 3 <= h.line_count THEN a.first_digit END AS qty_pos
    FROM anchors a JOIN headers h USING (file_path)
), candidates AS (
    SELECT c.file_path, c.anchor_pos, c.qty_pos,
           q.line AS qty_text, p.line AS price_text, g.line AS gross_text, i.line AS indicator,
           (SELECT s.line FROM lines s WHERE s.file_path = c.file_path AND s.pos = (
                SELECT MAX(m.pos) FROM lines m WHERE m.file_path = c.file_path AND m.pos >= c.anchor_pos
                AND m.pos < c.qty_pos AND m.line NOT IN {MARKERS})) AS asset_text
    FROM located c
    LEFT JOIN lines q ON q.file_path = c.file_path AND q.pos = c.qty_pos
    LEFT JOIN lines p ON p.file_path = c.file_path AND p.pos = c.qty_pos + 1
    LEFT JOIN lines g ON g.file_path = c.file_path AND g.pos = c.qty_pos + 2
    LEFT JOIN lines i ON i.file_path = c.file_path AND i.pos = c.qty_pos + 3
)"""

TRADES = f"""
emitted AS (
    SELECT c.*, {_amount('c.price_text')} AS unit_price, {_amount('c.gross_text')} AS gross_value
    FROM candidates c WHERE c.qty_pos IS NOT NULL
), reasons AS (
    SELECT h.file_path, h.source_file,
           CASE WHEN h.brokerage IS NULL THEN 'no_brokerage'
                WHEN h.labels = 0 THEN 'no_date'
                WHEN h.date_text IS NULL OR h.trading_date IS NULL THEN 'bad_date'
                WHEN EXISTS (SELECT 1 FROM emitted e WHERE e.file_path = h.file_path
                             AND (e.unit_price IS NULL OR e.gross_value IS NULL))
                  OR f.settlement_fee IS NULL OR f.emoluments IS NULL OR f.asset_transfer_fee IS NULL
                  THEN 'bad_number' END AS reason
    FROM headers h LEFT JOIN fees f USING (file_path)
), trades AS (
    SELECT e.file_path, h.source_file,
           CAST(row_number() OVER (PARTITION BY e.file_path ORDER BY e.anchor_pos) AS INT) AS trade_seq,
           h.trading_date, h.brokerage,
           CASE WHEN e.indicator = 'D' THEN 'B' ELSE 'S' END AS operation,
           {_strip(f"regexp_replace(e.asset_text, '{WS}+', ' ', 'g')")} AS asset,
           TRY_CAST(e.qty_text AS BIGINT) AS quantity, e.unit_price, e.gross_value,
           f.settlement_fee, f.emoluments, f.brokerage_fee, f.asset_transfer_fee
    FROM emitted e JOIN headers h USING (file_path) JOIN fees f USING (file_path)
    JOIN reasons r USING (file_path)
    WHERE r.reason IS NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


NOTE_LINES = _with(LINES) + "\nSELECT file_path, pos, line FROM lines"

NOTE_HEADERS = (
    _with(LINES, HEADERS)
    + "\nSELECT file_path, source_file, brokerage, date_text, trading_date, line_count FROM headers"
)

BR_DATES = (
    _with(LINES, HEADERS)
    + "\nSELECT DISTINCT date_text, trading_date FROM headers WHERE date_text IS NOT NULL"
)

BR_AMOUNTS = (
    _with(LINES)
    + f"\nSELECT line, {_amount('line')} AS amount FROM (SELECT DISTINCT line FROM lines "
    + "WHERE regexp_matches(line, '[0-9]')) d"
)

NOTE_FEES = _with(LINES, HEADERS, FEES) + "\nSELECT * FROM fees"

TRADE_CANDIDATES = _with(LINES, HEADERS, CANDIDATES) + "\nSELECT * FROM candidates"

NORMALIZE_ASSETS = (
    _with(LINES, HEADERS, CANDIDATES)
    + f"\nSELECT asset_text, {_strip(f"regexp_replace(asset_text, '{WS}+', ' ', 'g')")} AS asset "
    + "FROM (SELECT DISTINCT asset_text FROM candidates WHERE asset_text IS NOT NULL) d"
)

REJECTED_NOTES = (
    _with(LINES, HEADERS, FEES, CANDIDATES, TRADES)
    + "\nSELECT file_path, source_file, reason FROM reasons WHERE reason IS NOT NULL"
)

PARSE_NOTES = _with(LINES, HEADERS, FEES, CANDIDATES, TRADES) + "\nSELECT * FROM trades"

# Each file is its own note; weight is gross over the file's gross, as doubles.
TEXT_TO_SILVER = (
    _with(LINES, HEADERS, FEES, CANDIDATES, TRADES)
    + """,
n AS (SELECT file_path, SUM(gross_value) AS g FROM trades GROUP BY file_path),
w AS (
    SELECT t.*,
           CAST(settlement_fee + emoluments + brokerage_fee + asset_transfer_fee AS DECIMAL(18,2)) AS total_fees,
           CASE WHEN n.g <> 0 THEN CAST(gross_value AS DOUBLE) / CAST(n.g AS DOUBLE) END AS weight
    FROM trades t JOIN n USING (file_path)
), a AS (
    SELECT w.*,
           CAST(settlement_fee AS DOUBLE) * weight AS allocated_settlement_fee,
           CAST(emoluments AS DOUBLE) * weight AS allocated_emoluments,
           CAST(brokerage_fee AS DOUBLE) * weight AS allocated_brokerage_fee,
           CAST(asset_transfer_fee AS DOUBLE) * weight AS allocated_asset_transfer_fee
    FROM w
), f AS (
    SELECT a.*, allocated_settlement_fee + allocated_emoluments + allocated_brokerage_fee
                + allocated_asset_transfer_fee AS allocated_total_fees
    FROM a
)
SELECT file_path, source_file, trade_seq, trading_date, brokerage, operation, asset, quantity, unit_price,
       gross_value, settlement_fee, emoluments, brokerage_fee, asset_transfer_fee, total_fees, weight,
       allocated_settlement_fee, allocated_emoluments, allocated_brokerage_fee, allocated_asset_transfer_fee,
       allocated_total_fees,
       CASE WHEN weight IS NULL THEN NULL
            WHEN operation = 'B' THEN CAST(gross_value AS DOUBLE) + allocated_total_fees
            ELSE CAST(gross_value AS DOUBLE) - allocated_total_fees END AS allocated_total_cost
FROM f"""
)

# Accepted notes with at least one layout flag; a missing flag is false.
AUDIT_NOTES = (
    _with(LINES, HEADERS, FEES, CANDIDATES, TRADES)
    + """,
flags AS (
    SELECT h.file_path,
           h.labels > 1 AS multiple_dates,
           EXISTS (SELECT 1 FROM emitted e JOIN lines l
                     ON l.file_path = e.file_path AND l.pos > e.anchor_pos AND l.pos < e.qty_pos
                   WHERE e.file_path = h.file_path
                     AND regexp_full_match(l.line, '[0-9]{1,3}(\\.[0-9]{3})+')) AS thousands_quantity,
           EXISTS (SELECT 1 FROM emitted e WHERE e.file_path = h.file_path
                   GROUP BY e.qty_pos HAVING COUNT(*) > 1) AS shared_quantity,
           EXISTS (SELECT 1 FROM trades t WHERE t.file_path = h.file_path
                   AND (t.asset = '' OR t.asset IN ('VISTA', 'FRACIONARIO')
                        OR NOT regexp_matches(t.asset, '[\\p{L}\\p{N}]'))) AS odd_asset,
           COALESCE((SELECT COUNT(*) > 0 AND SUM(t.gross_value) = 0 FROM trades t
                     WHERE t.file_path = h.file_path), false) AS zero_gross
    FROM headers h JOIN reasons r USING (file_path)
    WHERE r.reason IS NULL
)
SELECT * FROM flags
WHERE multiple_dates OR thousands_quantity OR shared_quantity OR odd_asset OR zero_gross"""
)


# Trades of bronze texts and of landed PDFs (parsed by the same rules, over
# one source keyed by file path), then every feed row as stored.
COMBINE_BATCHES = (
    "WITH "
    + f"""landed AS ({INGEST_PDF_LANDING}),
sources AS (
    SELECT file_path, source_file, text, 'text' AS origin FROM note_texts
    UNION ALL
    SELECT pdf_path, source_file, text, 'pdf' FROM landed WHERE status = 'ok'
),"""
    + ",".join([_lines("sources"), _headers("sources"), FEES, CANDIDATES, TRADES])
    + """
SELECT s.origin, t.file_path AS file_ref, t.source_file, t.trade_seq, t.trading_date, t.brokerage, t.operation,
       t.asset, t.quantity, t.unit_price, t.gross_value, t.settlement_fee, t.emoluments, t.brokerage_fee,
       t.asset_transfer_fee
FROM trades t JOIN sources s USING (file_path)
UNION ALL
SELECT 'feed', NULL, source_file, trade_seq, trading_date, brokerage, operation, asset, quantity, unit_price,
       gross_value, settlement_fee, emoluments, brokerage_fee, asset_transfer_fee
FROM note_trades"""
)
