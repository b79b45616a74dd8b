-- Recency, frequency and monetary value per customer.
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
,
dated AS (SELECT * FROM clean WHERE InvoiceDate IS NOT NULL),
ref AS (SELECT CAST(max(InvoiceDate) AS DATE) + INTERVAL 1 DAY AS ref_date FROM dated),
rfm AS (
  SELECT CustomerID,
         CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), CAST(any_value(ref.ref_date) AS DATE)) AS INTEGER) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency, sum(TotalAmount) AS Monetary
  FROM dated CROSS JOIN ref GROUP BY CustomerID)
SELECT * FROM rfm WHERE Recency >= 0 AND Frequency > 0 AND Monetary > 0
