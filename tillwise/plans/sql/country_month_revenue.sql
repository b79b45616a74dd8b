-- Country-by-month revenue matrix of clean sales.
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
d AS (SELECT Country, strftime(InvoiceDate, '%Y-%m') AS month, TotalAmount FROM clean WHERE InvoiceDate IS NOT NULL)
SELECT Country,
       sum(TotalAmount) FILTER (WHERE month = '2023-12') AS m_2023_12,
       sum(TotalAmount) FILTER (WHERE month = '2024-01') AS m_2024_01,
       sum(TotalAmount) FILTER (WHERE month = '2024-02') AS m_2024_02,
       sum(TotalAmount) FILTER (WHERE month = '2024-03') AS m_2024_03,
       sum(TotalAmount) FILTER (WHERE month = '2024-04') AS m_2024_04,
       sum(TotalAmount) FILTER (WHERE month = '2024-05') AS m_2024_05,
       sum(TotalAmount) FILTER (WHERE month = '2024-06') AS m_2024_06,
       sum(TotalAmount) FILTER (WHERE month = '2024-07') AS m_2024_07,
       sum(TotalAmount) FILTER (WHERE month = '2024-08') AS m_2024_08,
       sum(TotalAmount) FILTER (WHERE month = '2024-09') AS m_2024_09,
       sum(TotalAmount) FILTER (WHERE month = '2024-10') AS m_2024_10,
       sum(TotalAmount) FILTER (WHERE month = '2024-11') AS m_2024_11,
       sum(TotalAmount) FILTER (WHERE month = '2024-12') AS m_2024_12
FROM d GROUP BY Country
