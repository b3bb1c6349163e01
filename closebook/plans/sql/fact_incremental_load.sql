SELECT period, pnl_group,
       count(*) FILTER (entered_at < '2026-09-01') AS rows_before,
       coalesce(sum(signed) FILTER (entered_at < '2026-09-01'), 0) AS amount_before,
       count(*) AS rows_after,
       coalesce(sum(signed), 0) AS amount_after,
       max(max(entered_at)) OVER (PARTITION BY period) >= '2026-09-01' AS period_touched
FROM mapped_lines
GROUP BY period, pnl_group
