-- Every fact row with what it adds to each measure; 0 where it adds nothing.
SELECT *,
       if(scenario = 'Actual', coalesce(amount, 0), 0) AS actual,
       if(scenario = 'Budget', coalesce(amount, 0), 0) AS budget,
       if(pnl_group = 'Revenue', 1, 0) AS in_revenue,
       CASE pnl_group WHEN 'Revenue' THEN 1 WHEN 'COGS' THEN -1 ELSE 0 END AS in_gross_profit,
       CASE WHEN pnl_group = 'Revenue' THEN 1
            WHEN pnl_group IN ('COGS', 'Store Opex', 'G&A', 'D&A', 'UNMAPPED') THEN -1 ELSE 0 END AS in_ebit
FROM pnl_fact
