-- Health of the live feed: copies, re-sent messages, undecodable records.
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
pos AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value(key) AS key, any_value(value) AS value
  FROM stream_records GROUP BY 1, 2, 3
),
msg AS (SELECT key, value, count(*) AS positions FROM pos GROUP BY key, value)
SELECT (SELECT sum(copies) FROM pos) AS total_records,
       (SELECT count(*) FROM pos) AS distinct_positions,
       (SELECT count(*) FROM msg) AS distinct_messages,
       (SELECT sum(copies) - count(*) FROM pos) AS copy_rows,
       (SELECT sum(positions - 1) FROM msg) AS resent_records,
       (SELECT count(*) FROM dec WHERE InvoiceNo IS NULL) AS undecodable,
       (SELECT count(*) FROM dec WHERE InvoiceNo IS NOT NULL AND EventTime IS NULL) AS missing_event_time
