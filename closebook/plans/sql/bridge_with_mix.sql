WITH sums AS (
    SELECT store, period, sum(units)::BIGINT AS units, sum(budget_units)::BIGINT AS budget_units,
           sum(volume_effect) AS volume_effect, sum(price_effect) AS price_effect,
           (sum(units) - sum(budget_units)) * sum(budget_units * (budget_price * 100)::HUGEINT) AS hundredths
    FROM bridge_effects GROUP BY store, period),
quotients AS (
    SELECT *, abs(hundredths) // abs(nullif(budget_units, 0)) AS cut,
           2 * (abs(hundredths) - cut * abs(budget_units)) + cut % 2 > abs(budget_units) AS goes_up
    FROM sums)
SELECT store, period, units, budget_units, volume_effect,
       (coalesce(sign(hundredths) * sign(budget_units) * (cut + goes_up::INT), 0)::DECIMAL(35, 0) * 0.01)
           ::DECIMAL(38, 2) AS quantity_effect,
       volume_effect - quantity_effect AS mix_effect, price_effect
FROM quotients
