SELECT period, pnl_group, count(*) AS lines, count(*) FILTER (entered_at >= locked) AS late_lines,
       coalesce(sum(signed) FILTER (entered_at < locked), 0) AS amount_at_lock,
       coalesce(sum(signed) FILTER (entered_at >= locked), 0) AS late_amount,
       coalesce(sum(signed), 0) AS amount_now,
       (max(entered_at::DATE - locked::DATE) FILTER (entered_at >= locked))::INT AS max_days_late
FROM (SELECT *, (period || '-06')::DATE + INTERVAL 1 MONTH AS locked FROM mapped_lines WHERE period IS NOT NULL)
GROUP BY period, pnl_group
