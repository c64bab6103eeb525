"""Reference SQL (DuckDB dialect) that states what the bronze jobs return."""

SCAN_NOTES = """
SELECT file_path, source_file, text, CASE WHEN text IS NULL THEN 'unreadable' ELSE 'ok' END AS status
FROM note_texts
WHERE suffix(source_file, '.txt')
"""

# Landed files directly in the landing folder; pages in order, each ending in LF.
INGEST_PDF_LANDING = """
WITH f AS (
    SELECT pdf_path, file_name FROM pdf_files
    WHERE regexp_extract(pdf_path, '^(.*)/[^/]*$', 1) = '/lake/landing/notes'
      AND lower(file_name) LIKE '%.pdf'
), p AS (
    SELECT DISTINCT pdf_path, page_no, page_text FROM note_pages
    WHERE page_text IS NOT NULL AND page_text <> ''
), t AS (
    SELECT pdf_path, string_agg(page_text || chr(10), '' ORDER BY page_no) AS text FROM p GROUP BY pdf_path
)
SELECT f.pdf_path, regexp_replace(f.file_name, '(?i)\\.pdf$', '.txt') AS source_file,
       CASE WHEN t.text IS NOT NULL AND t.text <> '' THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN t.text IS NOT NULL AND t.text <> '' THEN t.text END AS text
FROM f LEFT JOIN t USING (pdf_path)
"""
