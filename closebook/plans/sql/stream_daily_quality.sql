SELECT entered_at::DATE AS entry_day, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) - count(posting_day) AS bad_dates, count(*) - count(amount) AS bad_amounts,
       count(*) FILTER (pnl_group = 'UNMAPPED') AS unmapped_lines,
       count(*) FILTER (cost_center = 'UNASSIGNED') AS unassigned_lines,
       count(*) FILTER (posting_day > entered_at::DATE) AS future_dated
FROM mapped_lines
GROUP BY entry_day
