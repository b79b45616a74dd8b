-- Country metrics in 10-minute tumbling windows.
WITH rec AS (
  SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS v, "timestamp" AT TIME ZONE 'UTC' AS kafka_timestamp
  FROM stream_records
),
dec AS (
  SELECT
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.InvoiceNo') END AS InvoiceNo,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.StockCode') END AS StockCode,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.Description') END AS Description,
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.Quantity') AS INTEGER) END AS Quantity,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.InvoiceDate') END AS InvoiceDate,
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.UnitPrice') AS DOUBLE) END AS UnitPrice,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.CustomerID') END AS CustomerID,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.Country') END AS Country,
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.TotalAmount') AS DOUBLE) END AS TotalAmount,
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.EventTime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS EventTime,
    kafka_timestamp
  FROM rec
),
lines AS (SELECT * FROM dec WHERE EventTime IS NOT NULL),
w AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart, make_timestamp(w.ws + 600000000) AS WindowEnd
  FROM lines l
  CROSS JOIN range(0, 1) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 600000000) * 600000000 - r.k * 600000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 600000000
)
SELECT WindowStart, WindowEnd, Country, sum(TotalAmount) AS CountryRevenue, count(*) AS CountryTransactions,
       count(DISTINCT CustomerID) AS CountryCustomers, count(DISTINCT StockCode) AS UniqueProducts,
       avg(TotalAmount) AS AvgOrderValue,
       CASE WHEN count(DISTINCT CustomerID) = 0 THEN NULL ELSE sum(TotalAmount) / count(DISTINCT CustomerID) END AS RevenuePerCustomer
FROM w GROUP BY WindowStart, WindowEnd, Country
