SELECT line_id, posting_day, try_cast(strftime(posting_day, '%Y-%d-%m') AS DATE) AS swapped_day,
       period, strftime(swapped_day, '%Y-%m') AS swapped_period, entered_at, amount
FROM clean_lines
WHERE contains(posting_date, '/')
  AND entered_at::DATE - swapped_day BETWEEN 0 AND 7
  AND entered_at::DATE - posting_day NOT BETWEEN 0 AND 7
