WITH figures(section, period, item, measure, value, item_order, store_name) AS (
    SELECT 'statement', period, pnl_group, unnest(['actual', 'budget', 'variance']),
           round_even(unnest([actual, budget, variance]) / 1000000, 0), line_order, NULL
    FROM pnl_statement
    UNION ALL
    SELECT 'headline', period,
           unnest(['revenue', 'revenue', 'revenue', 'revenue', 'gross_margin', 'gross_margin',
                   'ebit', 'ebit', 'ebit']),
           unnest(['actual', 'budget', 'variance', 'variance_pct', 'actual_pct', 'budget_pct',
                   'actual', 'budget', 'variance']),
           unnest([revenue_actual_m, revenue_budget_m, revenue_var_m, revenue_var_pct, margin_actual_pct,
                   margin_budget_pct, ebit_actual_m, ebit_budget_m, ebit_var_m]), NULL, NULL
    FROM rounded_headlines WHERE level = 'chain'
    UNION ALL
    SELECT 'stores', period, cost_center, 'variance', round_even(variance / 1000000, 0), store_rank, store_name
    FROM store_variance_ranking
    UNION ALL
    SELECT if(is_total, 'bridge', 'categories'), period, if(is_total, 'total', category),
           unnest(['budget_revenue', 'volume_effect', 'price_effect', 'actual_revenue']),
           round_even(unnest([budget_revenue, volume_effect, price_effect, actual_revenue]) / 1000000, 0),
           NULL, NULL
    FROM bridge_summary
    UNION ALL
    SELECT 'bridge', period, 'total', 'residual', round_even(residual / 100000, 0) / 10, NULL, NULL
    FROM bridge_summary WHERE is_total)
SELECT section, item, measure, value::DECIMAL(38, 1) AS value, item_order, store_name
FROM figures
WHERE period = '2026-09'
