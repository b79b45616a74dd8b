-- Summary statistics of quantity, price and amount over the clean lines.
WITH parsed AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, upper(trim(Description)) AS Description, Quantity,
         coalesce(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS InvoiceDate,
         UnitPrice, regexp_replace(trim(CustomerID), '\.0$', '') AS CustomerID, Country
  FROM invoice_lines
),
clean AS (
  SELECT *, Quantity * UnitPrice AS TotalAmount FROM parsed
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Quantity <= 10000
    AND UnitPrice > 0 AND UnitPrice <= 10000
),
l AS (
  SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS v FROM clean UNION ALL
  SELECT 'UnitPrice', UnitPrice FROM clean UNION ALL
  SELECT 'TotalAmount', TotalAmount FROM clean)
SELECT column_name, count(v) AS count, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       min(v) AS min, max(v) AS max, stddev_samp(v) AS std,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
FROM l GROUP BY column_name
