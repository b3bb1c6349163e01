WITH sums AS (
    SELECT period, sum(budget * in_ebit) AS start, sum((actual - budget) * in_revenue) AS revenue_var,
           [sum(if(pnl_group = 'COGS', budget - actual, 0)), sum(if(pnl_group = 'Store Opex', budget - actual, 0)),
            sum(if(pnl_group = 'G&A', budget - actual, 0)), sum(if(pnl_group = 'UNMAPPED', budget - actual, 0)),
            sum(if(pnl_group = 'D&A', budget - actual, 0))] AS savings
    FROM fact_measures GROUP BY period HAVING count(DISTINCT scenario) = 2),
steps AS (
    SELECT period, unnest(range(1, 10))::INT AS step_no,
           unnest(['Budget EBIT', 'Volume', 'Price', 'Other revenue',
                   'COGS', 'Store Opex', 'G&A', 'UNMAPPED', 'D&A']) AS step,
           unnest([start, coalesce(volume_effect, 0), coalesce(price_effect, 0),
                   revenue_var - coalesce(volume_effect + price_effect, 0)] || savings) AS amount
    FROM sums LEFT JOIN (SELECT * FROM bridge_summary WHERE is_total) USING (period))
SELECT *, sum(amount) OVER (PARTITION BY period ORDER BY step_no) AS running_total FROM steps
