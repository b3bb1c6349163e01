WITH monthly AS (
    SELECT cost_center, account, pnl_group, period, coalesce(sum(signed), 0) AS amount
    FROM mapped_lines WHERE period IS NOT NULL GROUP BY ALL),
expected AS (
    SELECT cost_center, account, strftime((period || '-01')::DATE + to_months(unnest([1, 2, 3])), '%Y-%m') AS period,
           pnl_group, amount
    FROM monthly WHERE account IS NOT NULL AND pnl_group <> 'Revenue')
SELECT cost_center, account, period, pnl_group, list(amount ORDER BY amount)[2] AS proposed_amount
FROM expected
ANTI JOIN monthly booked USING (cost_center, account, period)
SEMI JOIN monthly active USING (cost_center, period)
GROUP BY cost_center, account, period, pnl_group
HAVING count(*) = 3
