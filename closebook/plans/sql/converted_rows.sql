-- Every raw ledger row, duplicates included, with its cleaned values.
SELECT * EXCLUDE (cost_center, code, digits, day_text),
       cost_center AS raw_cost_center,
       coalesce(nullif(regexp_replace(code, '^ST-(\d)$', 'ST-0\1'), ''), 'UNASSIGNED') AS cost_center,
       CASE WHEN regexp_full_match(digits, '[+-]?\d{1,18}(\.\d\d?)?') THEN digits::DECIMAL(20, 2) END AS amount,
       CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-[A-Za-z]{3}-\d{4}')
                 AND NOT contains(day_text, '0000')
            THEN try_strptime(day_text, ['%Y-%m-%d', '%d/%m/%Y', '%d-%b-%Y'])::DATE END AS posting_day,
       left(posting_day::VARCHAR, 7) AS period
FROM (SELECT *,
             regexp_replace(cost_center, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
             replace(regexp_replace(amount_vnd, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ',', '') AS digits,
             regexp_replace(posting_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS day_text
      FROM gl_raw LEFT JOIN account_spellings USING (account_name))
