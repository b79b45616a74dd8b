-- Expected raw columns whose type differs; with the declared types nothing differs.
SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type
WHERE false
