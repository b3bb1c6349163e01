SELECT period, category, grouping(category) = 1 AS is_total, sum(budget_revenue) AS budget_revenue,
       sum(volume_effect) AS volume_effect, sum(price_effect) AS price_effect, sum(revenue) AS actual_revenue,
       sum(revenue - budget_revenue - volume_effect - price_effect) AS residual
FROM bridge_effects
GROUP BY period, ROLLUP (category)
