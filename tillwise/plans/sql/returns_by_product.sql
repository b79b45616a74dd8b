-- Returned and sold units per product and month, with the return rate.
WITH parsed AS (
  SELECT trim(StockCode) AS StockCode, Quantity, UnitPrice,
         coalesce(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS InvoiceDate
  FROM invoice_lines
),
m AS (
  SELECT StockCode, strftime(InvoiceDate, '%Y-%m') AS month,
         CAST(coalesce(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned_units,
         count(*) FILTER (WHERE Quantity < 0) AS return_lines,
         CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0 AND UnitPrice > 0), 0) AS BIGINT) AS sold_units
  FROM parsed WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
)
SELECT StockCode, month, returned_units, return_lines, sold_units,
       CASE WHEN sold_units = 0 THEN NULL ELSE returned_units / sold_units END AS return_rate
FROM m WHERE return_lines > 0
