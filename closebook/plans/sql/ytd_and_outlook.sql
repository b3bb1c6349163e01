SELECT cost_center, pnl_group, through AS period,
       sum(if(posted <= through, actual, 0)) AS ytd_actual, sum(if(posted <= through, budget, 0)) AS ytd_budget,
       ytd_actual - ytd_budget AS ytd_variance, sum(budget) AS year_budget,
       sum(if(posted <= through, actual, budget)) AS outlook
FROM (SELECT cost_center, pnl_group, period AS posted, actual, budget, '2026-0' || unnest(range(1, 10)) AS through
      FROM fact_measures WHERE period LIKE '2026%')
GROUP BY cost_center, pnl_group, through
