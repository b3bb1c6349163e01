SELECT account, count(*) AS lines, coalesce(sum(signed), 0) AS amount, count(DISTINCT cost_center) AS cost_centers,
       min(period) AS first_period, max(period) AS last_period, bool_or(in_chart) AS in_chart
FROM mapped_lines
WHERE pnl_group = 'UNMAPPED'
GROUP BY account
