SELECT cost_center, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS months,
       sum(variance) AS shortfall, first(period ORDER BY variance, period) AS worst_period,
       max(period) = '2026-09' AS ongoing
FROM (SELECT *, year * 12 + month - row_number() OVER (PARTITION BY cost_center ORDER BY period) AS streak
      FROM store_variances JOIN dim_date USING (period)
      WHERE period <= '2026-09' AND budget > 0 AND variance < 0)
GROUP BY cost_center, streak
HAVING count(*) >= 3
