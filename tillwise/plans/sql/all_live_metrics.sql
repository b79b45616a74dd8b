-- Row counts of the five live metric tables maintained from one stream.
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
w5 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart
  FROM lines l
  CROSS JOIN range(0, 5) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 60000000) * 60000000 - r.k * 60000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 300000000
),
w10 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart
  FROM lines l
  CROSS JOIN range(0, 5) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 120000000) * 120000000 - r.k * 120000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 600000000
),
w15 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart
  FROM lines l
  CROSS JOIN range(0, 3) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 300000000) * 300000000 - r.k * 300000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 900000000
),
w60 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart
  FROM lines l
  CROSS JOIN range(0, 1) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 3600000000) * 3600000000 - r.k * 3600000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 3600000000
),
w10t AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart
  FROM lines l
  CROSS JOIN range(0, 1) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 600000000) * 600000000 - r.k * 600000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 600000000
)
SELECT 'revenue_metrics' AS metric, (SELECT count(*) FROM (SELECT DISTINCT WindowStart, Country FROM w5)) AS row_count
UNION ALL SELECT 'product_metrics', (SELECT count(*) FROM (SELECT DISTINCT WindowStart, StockCode, Description FROM w10))
UNION ALL SELECT 'customer_metrics', (SELECT count(*) FROM (SELECT DISTINCT WindowStart, CustomerID, Country FROM w15))
UNION ALL SELECT 'hourly_trends', (SELECT count(*) FROM (SELECT DISTINCT WindowStart FROM w60))
UNION ALL SELECT 'country_metrics', (SELECT count(*) FROM (SELECT DISTINCT WindowStart, Country FROM w10t))
