SELECT *, 100 * (amount - last_month) / nullif(abs(last_month), 0) AS month_pct,
       100 * (amount - last_year) / nullif(abs(last_year), 0) AS year_pct
FROM (SELECT account, pnl_group, coalesce(sum(signed) FILTER (period = '2026-09'), 0) AS amount,
             coalesce(sum(signed) FILTER (period = '2026-08'), 0) AS last_month,
             coalesce(sum(signed) FILTER (period = '2025-09'), 0) AS last_year
      FROM mapped_lines WHERE period IN ('2026-09', '2026-08', '2025-09') GROUP BY account, pnl_group)
