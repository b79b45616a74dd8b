-- Association rules with a single-item consequent from baskets of two or more codes.
WITH RECURSIVE
r_valid AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, Quantity
  FROM invoice_lines
  WHERE regexp_replace(trim(CustomerID), '\.0$', '') IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
    AND TRUE
),
r_baskets AS (
  SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM r_valid GROUP BY InvoiceNo HAVING count(DISTINCT StockCode) >= 2
),
r_n AS (SELECT count(*) AS N, ceil(CAST(0.01 AS DOUBLE) * count(*)) AS m FROM r_baskets),
r_bi AS (SELECT InvoiceNo, unnest(items) AS item FROM r_baskets),
r_occ(InvoiceNo, items) AS (
  SELECT InvoiceNo, [item] FROM (SELECT InvoiceNo, item, count(*) OVER (PARTITION BY item) AS f FROM r_bi) b,
       r_n n WHERE b.f >= n.m
  UNION ALL
  SELECT e.InvoiceNo, e.items FROM (
    SELECT o.InvoiceNo, list_append(o.items, x.item) AS items,
           count(*) OVER (PARTITION BY list_append(o.items, x.item)) AS f
    FROM r_occ o JOIN r_bi x ON x.InvoiceNo = o.InvoiceNo AND x.item > o.items[-1]) e,
    r_n n WHERE e.f >= n.m
),
r_sets AS (SELECT items, count(*) AS freq FROM r_occ GROUP BY items),
r_split AS (
  SELECT items, freq, unnest(items) AS c FROM r_sets WHERE len(items) >= 2
),
r_rules0 AS (
  SELECT list_filter(s.items, lambda x: x <> s.c) AS antecedent, [s.c] AS consequent,
         s.freq / a.freq AS confidence, (s.freq / a.freq) / (cf.freq / n.N) AS lift, s.freq / n.N AS support
  FROM r_split s
  JOIN r_sets a ON a.items = list_filter(s.items, lambda x: x <> s.c)
  JOIN r_sets cf ON cf.items = [s.c]
  CROSS JOIN r_n n
  WHERE s.freq / a.freq >= 0.3
),
r_rules AS (
  SELECT sha1(array_to_string(antecedent, ',') || ' -> ' || array_to_string(consequent, ',')) AS rule_id,
         antecedent, consequent, array_to_string(antecedent, ', ') AS antecedent_str,
         array_to_string(consequent, ', ') AS consequent_str, confidence, lift, support
  FROM r_rules0
)
SELECT rule_id, antecedent, consequent, antecedent_str, consequent_str, confidence, lift, support FROM r_rules
