WITH winners AS (
    SELECT fields[1] AS store, fields[2] AS period, fields[3] AS category,
           try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS units,
           try_cast(regexp_extract(fields[5], '^[+-]?\d+(\.\d\d?0*)?$') AS DECIMAL(20, 2)) AS revenue,
           try_cast(regexp_extract(fields[6], '^[+-]?\d+(\.\d\d?0*)?$') AS DECIMAL(20, 2)) AS avg_price, file_id
    FROM csv_records
    WHERE feed = 'drivers' AND len(fields) = 6 AND store IS NOT NULL AND category IS NOT NULL
      AND regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])') AND (units IS NULL) = (fields[4] IS NULL)
      AND (revenue IS NULL) = (fields[5] IS NULL) AND (avg_price IS NULL) = (fields[6] IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY store, period, category ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1)
SELECT winners.*, stored.store IS NULL AS is_new
FROM winners LEFT JOIN actual_drivers stored USING (store, period, category)
UNION ALL
SELECT *, NULL, false FROM actual_drivers ANTI JOIN winners USING (store, period, category)
