-- Raw quantities and prices outside [0, 10000]; clean columns are left out.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE Quantity < 0) AS qb, count(*) FILTER (WHERE Quantity > 10000) AS qa,
  count(*) FILTER (WHERE UnitPrice < 0) AS pb, count(*) FILTER (WHERE UnitPrice > 10000) AS pa
  FROM invoice_lines),
l AS (
  SELECT 'Quantity' AS column_name, qb AS below_min, qa AS above_max, n FROM t UNION ALL
  SELECT 'UnitPrice', pb, pa, n FROM t)
SELECT column_name, below_min, above_max, below_min + above_max AS violation_count,
       round(100.0 * (below_min + above_max) / n, 2) AS violation_pct
FROM l WHERE below_min + above_max > 0
