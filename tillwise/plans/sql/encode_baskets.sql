-- Sparse presence vectors over the code-point-sorted vocabulary of basket codes.
WITH valid AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, Quantity
  FROM invoice_lines
  WHERE regexp_replace(trim(CustomerID), '\.0$', '') IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
baskets AS (
  SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM valid GROUP BY InvoiceNo
),
vocab AS (SELECT StockCode, CAST(row_number() OVER (ORDER BY StockCode) - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT StockCode FROM valid)),
size AS (SELECT CAST(count(*) AS INTEGER) AS vocab_size FROM vocab)
SELECT v.InvoiceNo, any_value(size.vocab_size) AS vocab_size, list_sort(list(DISTINCT vocab.idx)) AS indices
FROM valid v JOIN vocab USING (StockCode) CROSS JOIN size
GROUP BY v.InvoiceNo
