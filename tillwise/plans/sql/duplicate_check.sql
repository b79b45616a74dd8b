-- Surplus whole-row copies and repeated (InvoiceNo, StockCode) pairs.
WITH n AS (SELECT count(*) AS total FROM invoice_lines),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM invoice_lines)),
p AS (SELECT count(*) AS pairs FROM (
        SELECT InvoiceNo, StockCode FROM invoice_lines GROUP BY ALL HAVING count(*) > 1)),
l AS (
  SELECT 'full_row' AS "check", total - distinct_rows AS duplicate_count, total FROM n, d UNION ALL
  SELECT 'invoice_stock', pairs, total FROM n, p)
SELECT "check", duplicate_count,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * duplicate_count / total, 2) END AS duplicate_pct,
       total AS total_rows
FROM l
