SELECT *, (units - budget_units) * budget_price::DECIMAL(38, 2) AS volume_effect,
       (avg_price - budget_price)::DECIMAL(38, 2) * units AS price_effect
FROM (SELECT store, period, category,
             CASE WHEN planned.store IS NULL THEN 'actual_only' WHEN sold.store IS NULL THEN 'budget_only'
                  ELSE 'both' END AS found_in,
             coalesce(units, 0) AS units, coalesce(avg_price, 0) AS avg_price, coalesce(revenue, 0) AS revenue,
             coalesce(budget_units, 0) AS budget_units, coalesce(budget_price, 0) AS budget_price,
             coalesce(budget_revenue, 0) AS budget_revenue
      FROM actual_drivers sold FULL JOIN budget_drivers planned USING (store, period, category))
