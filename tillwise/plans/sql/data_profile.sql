-- Profile of the clean lines; a null key counts as one more distinct value.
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
SELECT count(*) AS total_records,
       count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS unique_customers,
       count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END) AS unique_products,
       count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS unique_countries,
       count(DISTINCT InvoiceNo) + max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END) AS unique_invoices,
       min(InvoiceDate) AS date_min, max(InvoiceDate) AS date_max,
       sum(TotalAmount) AS total_revenue, avg(TotalAmount) AS avg_transaction_value
FROM clean
