WITH watched AS (
    SELECT period, cost_center, pnl_group, sum(budget) AS budget
    FROM fact_measures WHERE in_ebit = -1 GROUP BY ALL HAVING sum(budget) > 0),
spending AS (
    SELECT *, sum(signed) OVER (PARTITION BY period, cost_center, pnl_group ORDER BY entered_at) AS spend
    FROM mapped_lines JOIN watched USING (period, cost_center, pnl_group))
SELECT period, cost_center, pnl_group, budget, min(entered_at) FILTER (spend > budget) AS first_over_at,
       first(spend ORDER BY entered_at) FILTER (spend > budget) AS spend_then,
       sum(signed) AS spend_now, sum(signed) > budget AS still_over
FROM spending
GROUP BY period, cost_center, pnl_group, budget
HAVING bool_or(spend > budget)
