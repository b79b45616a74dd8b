-- Clean sales lines: parsed fields, customer present, quantity and price in (0, 10000].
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
)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalAmount
FROM clean
