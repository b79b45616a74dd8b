-- The ten latest alerts with severity, quantity, percent over average and age.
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
w15 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart, make_timestamp(w.ws + 900000000) AS WindowEnd
  FROM lines l
  CROSS JOIN range(0, 3) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 300000000) * 300000000 - r.k * 300000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 900000000
),
w30 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart, make_timestamp(w.ws + 1800000000) AS WindowEnd
  FROM lines l
  CROSS JOIN range(0, 1) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 1800000000) * 1800000000 - r.k * 1800000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 1800000000
),
w20 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart, make_timestamp(w.ws + 1200000000) AS WindowEnd
  FROM lines l
  CROSS JOIN range(0, 1) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 1200000000) * 1200000000 - r.k * 1200000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 1200000000
),
w60 AS (
  SELECT l.*, make_timestamp(w.ws) AS WindowStart, make_timestamp(w.ws + 3600000000) AS WindowEnd
  FROM lines l
  CROSS JOIN range(0, 1) AS r(k)
  CROSS JOIN LATERAL (SELECT (epoch_us(l.EventTime) // 3600000000) * 3600000000 - r.k * 3600000000 AS ws) AS w
  WHERE epoch_us(l.EventTime) >= w.ws AND epoch_us(l.EventTime) < w.ws + 3600000000
),
high_demand AS (
  SELECT 'HIGH_DEMAND' AS AlertType, WindowStart, StockCode, NULL AS CustomerID,
         'Product experiencing unusually high demand' AS Message,
         CAST(sum(Quantity) AS BIGINT) AS CurrentQuantity, avg(Quantity) AS AvgQuantity,
         CAST(sum(Quantity) AS DOUBLE) / avg(Quantity) - 1 AS DemandIncreasePct
  FROM w15 GROUP BY WindowStart, WindowEnd, StockCode, Description
  HAVING sum(Quantity) > avg(Quantity) * 2.5
),
sell_rate AS (
  SELECT 'HIGH_SELL_RATE' AS AlertType, WindowStart, StockCode, NULL AS CustomerID,
         'Product selling at high rate - check inventory' AS Message,
         CAST(NULL AS BIGINT) AS CurrentQuantity, CAST(NULL AS DOUBLE) AS AvgQuantity, CAST(NULL AS DOUBLE) AS DemandIncreasePct
  FROM w30 GROUP BY WindowStart, StockCode, Description HAVING sum(Quantity) / 0.5 > 100
),
price AS (
  SELECT 'PRICE_ANOMALY' AS AlertType, WindowStart, StockCode, NULL AS CustomerID,
         'Unusual price variation detected' AS Message,
         CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM w20 GROUP BY WindowStart, StockCode, Description
  HAVING max(UnitPrice) > avg(UnitPrice) * 1.5 OR min(UnitPrice) < avg(UnitPrice) * 0.5
),
suspicious AS (
  SELECT 'SUSPICIOUS_ACTIVITY' AS AlertType, WindowStart, NULL AS StockCode, CustomerID,
         'Unusual customer activity detected' AS Message,
         CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM w60 GROUP BY WindowStart, CustomerID, Country
  HAVING max(TotalAmount) > 5 * avg(TotalAmount) OR count(*) > 50 OR sum(TotalAmount) > 10000
),
alerts AS (
  SELECT * FROM high_demand UNION ALL SELECT * FROM sell_rate UNION ALL SELECT * FROM price
  UNION ALL SELECT * FROM suspicious
),
as_of AS (SELECT max(WindowStart) AS t FROM alerts)
SELECT CAST(row_number() OVER (ORDER BY WindowStart DESC, AlertType NULLS FIRST, StockCode NULLS FIRST, CustomerID NULLS FIRST) AS INTEGER) AS rank,
       AlertType, StockCode, CustomerID,
       CASE WHEN AlertType IN ('HIGH_DEMAND', 'HIGH_DEMAND_ALERT') THEN 'error'
            WHEN AlertType = 'STOCK_OUT_RISK' THEN 'warning' ELSE 'info' END AS severity,
       CAST(coalesce(CurrentQuantity, 0) AS BIGINT) AS quantity,
       CASE WHEN AvgQuantity > 0 THEN (CurrentQuantity / AvgQuantity - 1) * 100 END AS pct_over_avg,
       (epoch_us(as_of.t) - epoch_us(WindowStart)) / 3.6e9 AS age_hours
FROM alerts, as_of
ORDER BY WindowStart DESC, AlertType NULLS FIRST, StockCode NULLS FIRST, CustomerID NULLS FIRST LIMIT 10
