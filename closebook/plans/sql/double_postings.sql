SELECT line_id, lag(line_id) OVER charge AS previous_line_id, cost_center, account, amount, posting_day,
       (posting_day - lag(posting_day) OVER charge)::INT AS days_apart,
       coalesce(document_no = lag(document_no) OVER charge, false) AS same_document
FROM clean_lines
WHERE account IS NOT NULL AND posting_day IS NOT NULL AND amount <> 0
WINDOW charge AS (PARTITION BY cost_center, account, amount ORDER BY posting_day, line_id)
QUALIFY days_apart <= 7
