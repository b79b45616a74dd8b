-- Invoice lines whose trimmed product code has no stock record, per code.
WITH c AS (SELECT trim(StockCode) AS StockCode FROM invoice_lines),
n AS (SELECT count(*) AS total FROM c)
SELECT c.StockCode, count(*) AS orphan_lines, round(100.0 * count(*) / any_value(n.total), 2) AS orphan_pct
FROM c CROSS JOIN n
WHERE c.StockCode IS NULL OR c.StockCode NOT IN (SELECT StockCode FROM stock_levels WHERE StockCode IS NOT NULL)
GROUP BY c.StockCode
