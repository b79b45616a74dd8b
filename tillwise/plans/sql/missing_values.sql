-- Null (and NaN for the floating column) counts per raw column.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE InvoiceNo IS NULL) AS c1,
  count(*) FILTER (WHERE StockCode IS NULL) AS c2,
  count(*) FILTER (WHERE Description IS NULL) AS c3,
  count(*) FILTER (WHERE Quantity IS NULL) AS c4,
  count(*) FILTER (WHERE InvoiceDate IS NULL) AS c5,
  count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)) AS c6,
  count(*) FILTER (WHERE CustomerID IS NULL) AS c7,
  count(*) FILTER (WHERE Country IS NULL) AS c8
  FROM invoice_lines),
l AS (
  SELECT 'InvoiceNo' AS column_name, c1 AS missing_count, n FROM t UNION ALL
  SELECT 'StockCode', c2, n FROM t UNION ALL
  SELECT 'Description', c3, n FROM t UNION ALL
  SELECT 'Quantity', c4, n FROM t UNION ALL
  SELECT 'InvoiceDate', c5, n FROM t UNION ALL
  SELECT 'UnitPrice', c6, n FROM t UNION ALL
  SELECT 'CustomerID', c7, n FROM t UNION ALL
  SELECT 'Country', c8, n FROM t)
SELECT column_name, missing_count,
       CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * missing_count / n, 2) END AS missing_pct,
       n AS total_rows
FROM l
