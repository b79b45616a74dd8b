-- Cleaned lines with UTC calendar fields, as written by the nightly job.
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

SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalAmount,
       CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(day(InvoiceDate) AS INTEGER) AS Day, CAST(dayofweek(InvoiceDate) + 1 AS INTEGER) AS DayOfWeek,
       CAST(hour(InvoiceDate) AS INTEGER) AS Hour, CAST(quarter(InvoiceDate) AS INTEGER) AS Quarter,
       CAST(weekofyear(InvoiceDate) AS INTEGER) AS WeekOfYear
FROM clean
