-- One long validation report: missing, duplicate-pair, type and range checks.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE InvoiceNo IS NULL) AS c1, count(*) FILTER (WHERE StockCode IS NULL) AS c2,
  count(*) FILTER (WHERE Description IS NULL) AS c3, count(*) FILTER (WHERE Quantity IS NULL) AS c4,
  count(*) FILTER (WHERE InvoiceDate IS NULL) AS c5, count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)) AS c6,
  count(*) FILTER (WHERE CustomerID IS NULL) AS c7, count(*) FILTER (WHERE Country IS NULL) AS c8,
  count(*) FILTER (WHERE Quantity < 0 OR Quantity > 10000) AS rq,
  count(*) FILTER (WHERE UnitPrice < 0 OR UnitPrice > 10000) AS rp
  FROM invoice_lines),
p AS (SELECT count(*) AS pairs FROM (SELECT InvoiceNo, StockCode FROM invoice_lines GROUP BY ALL HAVING count(*) > 1)),
l AS (
  SELECT 'missing' AS "check", 'InvoiceNo' AS column_name, c1 AS value, n FROM t UNION ALL
  SELECT 'missing', 'StockCode', c2, n FROM t UNION ALL
  SELECT 'missing', 'Description', c3, n FROM t UNION ALL
  SELECT 'missing', 'Quantity', c4, n FROM t UNION ALL
  SELECT 'missing', 'InvoiceDate', c5, n FROM t UNION ALL
  SELECT 'missing', 'UnitPrice', c6, n FROM t UNION ALL
  SELECT 'missing', 'CustomerID', c7, n FROM t UNION ALL
  SELECT 'missing', 'Country', c8, n FROM t UNION ALL
  SELECT 'duplicate', 'InvoiceNo,StockCode', pairs, n FROM t, p UNION ALL
  SELECT 'range', 'Quantity', rq, n FROM t WHERE rq > 0 UNION ALL
  SELECT 'range', 'UnitPrice', rp, n FROM t WHERE rp > 0),
r AS (
  SELECT "check", column_name, value,
         CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * value / n, 2) END AS pct FROM l)
SELECT r.*, (SELECT count(*) = 0 FROM r WHERE "check" IN ('type', 'range') AND value > 0) AS passed FROM r
