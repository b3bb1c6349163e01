SELECT raw.*, kept.* EXCLUDE (period)
FROM (SELECT period, count(*) AS raw_rows, coalesce(sum(amount), 0) AS raw_amount,
             count(*) FILTER (line_id <> kept_line_id) AS duplicate_rows,
             coalesce(sum(amount) FILTER (line_id <> kept_line_id), 0) AS duplicate_amount
      FROM copy_sets GROUP BY period) raw
JOIN (SELECT period, count(*) - count(amount) AS null_amount_rows,
             -2 * coalesce(sum(amount) FILTER (pnl_group = 'Revenue'), 0) AS sign_adjustment,
             count(*) AS fact_rows, coalesce(sum(signed), 0) AS fact_amount
      FROM mapped_lines GROUP BY period) kept
ON raw.period IS NOT DISTINCT FROM kept.period
