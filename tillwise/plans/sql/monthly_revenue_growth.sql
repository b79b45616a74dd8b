-- Monthly revenue of clean sales and growth over the previous month with sales.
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
m AS (SELECT strftime(InvoiceDate, '%Y-%m') AS month, sum(TotalAmount) AS revenue
      FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1)
SELECT month, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month) IS NULL THEN NULL
            WHEN lag(revenue) OVER (ORDER BY month) = 0 THEN 0.0
            ELSE (revenue - lag(revenue) OVER (ORDER BY month)) / lag(revenue) OVER (ORDER BY month) * 100 END
         AS growth_pct
FROM m
