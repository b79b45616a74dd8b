-- Size and mean RFM of each stand-in cluster (R_Score - 1).
WITH parsed AS (
  SELECT InvoiceNo, trim(StockCode) AS StockCode, upper(trim(Description)) AS Description, Quantity,
         coalesce(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS InvoiceDate,
         UnitPrice, regexp_replace(trim(CustomerID), '\.0$', '') AS CustomerID, Country
  FROM invoice_lines
),
clean AS (
  SELECT *, Quantity * UnitPrice AS TotalAmount FROM parsed
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Quantity <= 10000
    AND UnitPrice > 0 AND UnitPrice <= 10000
)
,
dated AS (SELECT * FROM clean WHERE InvoiceDate IS NOT NULL),
ref AS (SELECT CAST(max(InvoiceDate) AS DATE) + INTERVAL 1 DAY AS ref_date FROM dated),
rfm AS (
  SELECT CustomerID,
         CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), CAST(any_value(ref.ref_date) AS DATE)) AS INTEGER) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency, sum(TotalAmount) AS Monetary
  FROM dated CROSS JOIN ref GROUP BY CustomerID),
kept AS (SELECT * FROM rfm WHERE Recency >= 0 AND Frequency > 0 AND Monetary > 0),
scored AS (
  SELECT *, CAST(6 - ntile(5) OVER (ORDER BY Recency, CustomerID) AS INTEGER) AS R_Score,
         CAST(ntile(5) OVER (ORDER BY Frequency, CustomerID) AS INTEGER) AS F_Score,
         CAST(ntile(5) OVER (ORDER BY round(Monetary, 2), CustomerID) AS INTEGER) AS M_Score
  FROM kept),
seg AS (
  SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
         CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
         CASE WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
              WHEN R_Score >= 3 AND F_Score >= 3 THEN 'Loyal Customers'
              WHEN R_Score >= 4 AND F_Score <= 2 THEN 'Potential Loyalists'
              WHEN R_Score >= 3 AND M_Score >= 4 THEN 'Big Spenders'
              WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At Risk'
              WHEN R_Score <= 2 AND F_Score <= 2 THEN 'Lost Customers'
              ELSE 'Others' END AS Segment
  FROM scored),
stats AS (SELECT avg(Recency) AS mr, stddev_samp(Recency) AS sr, avg(Frequency) AS mf, stddev_samp(Frequency) AS sf,
                 avg(Monetary) AS mm, stddev_samp(Monetary) AS sm FROM kept),
z AS (
  SELECT CustomerID,
         CASE WHEN sr IS NULL OR sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS RecencyZ,
         CASE WHEN sf IS NULL OR sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS FrequencyZ,
         CASE WHEN sm IS NULL OR sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS MonetaryZ
  FROM kept, stats),
members AS (SELECT CustomerID, CAST(R_Score - 1 AS INTEGER) AS Cluster FROM seg),
cstats AS (
  SELECT m.Cluster, count(*) AS CustomerCount, avg(k.Recency) AS AvgRecency, avg(k.Frequency) AS AvgFrequency,
         avg(k.Monetary) AS AvgMonetary
  FROM members m JOIN kept k USING (CustomerID) GROUP BY m.Cluster),
labels AS (
  SELECT m.CustomerID, m.Cluster,
         CASE WHEN c.Cluster IS NULL THEN 'Unknown'
              WHEN AvgRecency < 50 AND AvgFrequency > 10 AND AvgMonetary > 1000 THEN 'VIP Customers'
              WHEN AvgRecency < 100 AND AvgFrequency > 5 THEN 'Loyal Customers'
              WHEN AvgRecency < 50 AND AvgFrequency <= 5 THEN 'New Customers'
              WHEN AvgRecency > 200 AND AvgFrequency > 5 THEN 'At Risk'
              WHEN AvgRecency > 300 THEN 'Lost Customers'
              ELSE 'Regular Customers' END AS ClusterLabel
  FROM members m LEFT JOIN cstats c USING (Cluster))
SELECT * FROM cstats
