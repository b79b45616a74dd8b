-- Result counts of the mining settings.
WITH RECURSIVE
x_valid AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, Quantity
  FROM invoice_lines
  WHERE regexp_replace(trim(CustomerID), '\.0$', '') IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
    AND TRUE
),
x_baskets AS (
  SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM x_valid GROUP BY InvoiceNo 
),
x_n AS (SELECT count(*) AS N, ceil(CAST(0.02 AS DOUBLE) * count(*)) AS m FROM x_baskets),
x_bi AS (SELECT InvoiceNo, unnest(items) AS item FROM x_baskets),
x_occ(InvoiceNo, items) AS (
  SELECT InvoiceNo, [item] FROM (SELECT InvoiceNo, item, count(*) OVER (PARTITION BY item) AS f FROM x_bi) b,
       x_n n WHERE b.f >= n.m
  UNION ALL
  SELECT e.InvoiceNo, e.items FROM (
    SELECT o.InvoiceNo, list_append(o.items, x.item) AS items,
           count(*) OVER (PARTITION BY list_append(o.items, x.item)) AS f
    FROM x_occ o JOIN x_bi x ON x.InvoiceNo = o.InvoiceNo AND x.item > o.items[-1]) e,
    x_n n WHERE e.f >= n.m
),
x_sets AS (SELECT items, count(*) AS freq FROM x_occ GROUP BY items),
x_multi AS (SELECT items, freq, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT) - 1)) AS mask
                   FROM x_sets WHERE len(items) >= 2),
x_splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent, freq
  FROM x_multi
),
x_lift AS (
  SELECT s.antecedent, s.consequent, a.freq / n.N AS antecedent_support, c.freq / n.N AS consequent_support,
         s.freq / n.N AS support, s.freq / a.freq AS confidence, (s.freq / a.freq) / (c.freq / n.N) AS lift
  FROM x_splits s JOIN x_sets a ON a.items = s.antecedent JOIN x_sets c ON c.items = s.consequent
  CROSS JOIN x_n n
),
y_valid AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, Quantity
  FROM invoice_lines
  WHERE regexp_replace(trim(CustomerID), '\.0$', '') IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
    AND TRUE
),
y_baskets AS (
  SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM y_valid GROUP BY InvoiceNo 
),
y_n AS (SELECT count(*) AS N, ceil(CAST(0.01 AS DOUBLE) * count(*)) AS m FROM y_baskets),
y_bi AS (SELECT InvoiceNo, unnest(items) AS item FROM y_baskets),
y_occ(InvoiceNo, items) AS (
  SELECT InvoiceNo, [item] FROM (SELECT InvoiceNo, item, count(*) OVER (PARTITION BY item) AS f FROM y_bi) b,
       y_n n WHERE b.f >= n.m
  UNION ALL
  SELECT e.InvoiceNo, e.items FROM (
    SELECT o.InvoiceNo, list_append(o.items, x.item) AS items,
           count(*) OVER (PARTITION BY list_append(o.items, x.item)) AS f
    FROM y_occ o JOIN y_bi x ON x.InvoiceNo = o.InvoiceNo AND x.item > o.items[-1]) e,
    y_n n WHERE e.f >= n.m
),
y_sets AS (SELECT items, count(*) AS freq FROM y_occ GROUP BY items),
y_multi AS (SELECT items, freq, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT) - 1)) AS mask
                   FROM y_sets WHERE len(items) >= 2),
y_splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent, freq
  FROM y_multi
),
y_lift AS (
  SELECT s.antecedent, s.consequent, a.freq / n.N AS antecedent_support, c.freq / n.N AS consequent_support,
         s.freq / n.N AS support, s.freq / a.freq AS confidence, (s.freq / a.freq) / (c.freq / n.N) AS lift
  FROM y_splits s JOIN y_sets a ON a.items = s.antecedent JOIN y_sets c ON c.items = s.consequent
  CROSS JOIN y_n n
),
pair_valid AS (SELECT DISTINCT InvoiceNo, StockCode FROM x_valid),
pairs AS (
  SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS pair_count
  FROM pair_valid a JOIN pair_valid b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2)
SELECT 'rules_support_0.02' AS setting, (SELECT count(*) FROM x_lift WHERE lift >= 1.0) AS result_count
UNION ALL SELECT 'rules_support_0.01', (SELECT count(*) FROM y_lift WHERE lift >= 1.0)
UNION ALL SELECT 'pairs_support_0.02', (SELECT count(*) FROM pairs, x_n WHERE pair_count / x_n.N >= 0.02)
