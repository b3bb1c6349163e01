WITH converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(digits, '[+-]?\d{1,18}(\.\d\d?)?') THEN digits::DECIMAL(20, 2) END AS amount,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-[A-Za-z]{3}-\d{4}')
                     AND NOT contains(day_text, '0000')
                THEN try_strptime(day_text, ['%Y-%m-%d', '%d/%m/%Y', '%d-%b-%Y'])::DATE END AS posting_day,
           left(posting_day::VARCHAR, 7) AS period
    FROM (SELECT *,
                 replace(regexp_replace(amount_vnd, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ',', '') AS digits,
                 regexp_replace(posting_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS day_text
          FROM ledger_csv_ingest))
SELECT file_id, count(record_no) AS records, count(reject_reason) AS rejected_records,
       count(line_id) - count(posting_day) AS bad_dates, count(amount_vnd) - count(amount) AS bad_amounts,
       count(*) FILTER (period > '2026-09') AS after_close, max(period) AS latest_period,
       rejected_records + bad_dates + bad_amounts + after_close = 0 AS accepted
FROM csv_files LEFT JOIN converted USING (file_id)
WHERE feed = 'ledger'
GROUP BY file_id
