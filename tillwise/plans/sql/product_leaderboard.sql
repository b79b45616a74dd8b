-- Top ten recent products by revenue with their share of the ten.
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
w10 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart, make_timestamp(w.ws + 600000000) AS WindowEnd
  FROM lines l
  CROSS JOIN range(0, 5) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 120000000) * 120000000 - r.k * 120000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 600000000
),
products AS (
  SELECT WindowStart, WindowEnd, StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
         sum(TotalAmount) AS TotalRevenue, count(*) AS TransactionCount
  FROM w10 GROUP BY WindowStart, WindowEnd, StockCode, Description
),
recent_products AS (
  SELECT * FROM products WHERE WindowStart >= (SELECT max(WindowStart) FROM products) - INTERVAL 10 MINUTE
), per AS (
  SELECT StockCode, Description, sum(TotalRevenue) AS revenue, CAST(sum(TotalQuantity) AS BIGINT) AS quantity,
         CAST(sum(TransactionCount) AS BIGINT) AS lines
  FROM recent_products GROUP BY StockCode, Description
  ORDER BY revenue DESC, StockCode, Description LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, StockCode, Description) AS INTEGER) AS rank,
       StockCode, Description, revenue, quantity, lines, 100.0 * revenue / sum(revenue) OVER () AS share_pct
FROM per
