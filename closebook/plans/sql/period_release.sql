SELECT period, status IS NOT DISTINCT FROM 'tied' AS released,
       CASE WHEN released THEN NULL WHEN period IS NULL THEN 'no_period'
            ELSE coalesce(status, 'no_revenue') END AS reason,
       if(released, fact_rows, 0) AS published_rows, if(released, 0, fact_rows) AS held_rows
FROM (SELECT period, count(*) AS fact_rows FROM pnl_fact GROUP BY period HAVING bool_or(scenario = 'Actual'))
LEFT JOIN revenue_tie_out USING (period)
