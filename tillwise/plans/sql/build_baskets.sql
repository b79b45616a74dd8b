-- Per-invoice baskets of distinct product codes, at least two codes.
WITH valid AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, Quantity
  FROM invoice_lines
  WHERE regexp_replace(trim(CustomerID), '\.0$', '') IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
baskets AS (
  SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM valid GROUP BY InvoiceNo
)
SELECT InvoiceNo, items, CAST(len(items) AS INTEGER) AS n_items FROM baskets WHERE len(items) >= 2
