-- Top products still selling within 30 days of the latest sale.
WITH lines AS (
  SELECT trim(StockCode) AS StockCode, Quantity, UnitPrice,
         coalesce(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS InvoiceDate
  FROM invoice_lines
  WHERE Quantity > 0 AND UnitPrice > 0
),
daily AS (
  SELECT StockCode, CAST(InvoiceDate AS DATE) AS Date, CAST(sum(Quantity) AS BIGINT) AS Quantity,
         sum(Quantity * UnitPrice) AS Revenue
  FROM lines WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
),
top AS (
  SELECT StockCode FROM daily GROUP BY StockCode ORDER BY sum(Quantity) DESC, StockCode LIMIT 50
),
top_series AS (SELECT * FROM daily WHERE StockCode IN (SELECT StockCode FROM top)),
active AS (
  SELECT * FROM top_series WHERE StockCode IN (
    SELECT StockCode FROM top_series GROUP BY StockCode
    HAVING max(Date) >= (SELECT max(Date) FROM top_series) - INTERVAL 30 DAY)
),
spans AS (
  SELECT StockCode, min(Date) AS a, max(Date) AS b FROM active GROUP BY StockCode HAVING count(*) >= 10
),
filled AS (
  SELECT s.StockCode, CAST(g.d AS DATE) AS Date, CAST(coalesce(x.Quantity, 0) AS BIGINT) AS Quantity,
         coalesce(x.Revenue, 0.0) AS Revenue
  FROM spans s, LATERAL generate_series(s.a, s.b, INTERVAL 1 DAY) AS g(d)
  LEFT JOIN active x ON x.StockCode = s.StockCode AND x.Date = CAST(g.d AS DATE)
),
wprof AS (
  SELECT StockCode, dayofweek(Date) AS dow, avg(Quantity) AS yhat,
         CAST(min(Quantity) AS DOUBLE) AS yhat_lower, CAST(max(Quantity) AS DOUBLE) AS yhat_upper
  FROM filled GROUP BY 1, 2
),
wfc AS (
  SELECT s.StockCode, CAST(g.d AS DATE) AS ds, p.yhat, p.yhat_lower, p.yhat_upper
  FROM spans s, LATERAL generate_series(s.b + INTERVAL 1 DAY, s.b + INTERVAL 30 DAY, INTERVAL 1 DAY) AS g(d)
  JOIN wprof p ON p.StockCode = s.StockCode AND p.dow = dayofweek(CAST(g.d AS DATE))
),
ss AS (
  SELECT StockCode, avg(yhat) AS yhat, max(yhat_upper) AS yhat_upper, min(yhat_lower) AS yhat_lower,
         (max(yhat_upper) - min(yhat_lower)) / 4.0 AS std_demand
  FROM wfc GROUP BY StockCode
),
safety AS (
  SELECT StockCode, yhat, yhat_upper, yhat_lower, std_demand,
         1.6448536269514722 * std_demand AS safety_stock,
         1.6448536269514722 * std_demand
           + CASE WHEN yhat < 1 OR std_demand > yhat THEN 0.8 * yhat_upper ELSE yhat END AS reorder_point
  FROM ss
)
SELECT * FROM active
