WITH sums AS (
    SELECT period, cost_center, sum(budget * in_gross_profit) AS gross_profit_budget,
           sum(actual * in_gross_profit) AS gross_profit_actual,
           (100 * sum((actual - budget) * in_revenue))::HUGEINT * (100 * gross_profit_budget)::HUGEINT AS product,
           nullif(100 * sum(budget * in_revenue), 0)::HUGEINT AS divisor
    FROM fact_measures WHERE period IS NOT NULL AND in_gross_profit <> 0 GROUP BY period, cost_center),
quotients AS (
    SELECT *, abs(product) // abs(divisor) AS cut,
           2 * (abs(product) - cut * abs(divisor)) + cut % 2 > abs(divisor) AS goes_up
    FROM sums)
SELECT period, cost_center, gross_profit_budget,
       (coalesce(sign(product) * sign(divisor) * (cut + goes_up::INT), 0)::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2)
           AS sales_effect,
       gross_profit_actual - gross_profit_budget - sales_effect AS margin_effect, gross_profit_actual
FROM quotients
