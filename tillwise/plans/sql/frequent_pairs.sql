-- Unordered product pairs bought together in at least 2% of all baskets.
WITH valid AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, Quantity
  FROM invoice_lines
  WHERE regexp_replace(trim(CustomerID), '\.0$', '') IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
baskets AS (
  SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM valid GROUP BY InvoiceNo
),
n AS (SELECT count(*) AS N FROM baskets),
pairs AS (
  SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(DISTINCT a.InvoiceNo) AS pair_count
  FROM (SELECT DISTINCT InvoiceNo, StockCode FROM valid) a
  JOIN (SELECT DISTINCT InvoiceNo, StockCode FROM valid) b
    ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY 1, 2)
SELECT item_a, item_b, pair_count, pair_count / N AS support
FROM pairs, n WHERE pair_count / N >= 0.02
