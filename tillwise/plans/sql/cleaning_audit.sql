-- Raw lines removed by cleaning, charged to the first rule each fails.
WITH r AS (
  SELECT CASE
    WHEN regexp_replace(trim(CustomerID), '\.0$', '') IS NULL THEN 'null_customer'
    WHEN Quantity IS NULL OR UnitPrice IS NULL OR Quantity <= 0 OR UnitPrice <= 0 THEN 'invalid'
    WHEN Quantity > 10000 OR UnitPrice > 10000 THEN 'outlier'
  END AS reason
  FROM invoice_lines
), c AS (
  SELECT count(*) AS initial_count,
         count(*) FILTER (WHERE reason = 'null_customer') AS null_customer,
         count(*) FILTER (WHERE reason = 'invalid') AS invalid,
         count(*) FILTER (WHERE reason = 'outlier') AS outlier,
         count(*) FILTER (WHERE reason IS NULL) AS final_count
  FROM r
)
SELECT initial_count, null_customer, invalid, outlier, final_count,
       initial_count - final_count AS removed,
       CASE WHEN initial_count = 0 THEN 0.0
            ELSE round(100.0 * (initial_count - final_count) / initial_count, 2) END AS removed_pct
FROM c
