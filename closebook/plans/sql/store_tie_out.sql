WITH gaps AS (
    SELECT cost_center, period, coalesce(booked, 0) AS ledger_revenue, coalesce(taken, 0) AS driver_revenue,
           ledger_revenue - driver_revenue AS gap, try_cast(period || '-01' AS DATE) AS start
    FROM (SELECT cost_center, period, sum(signed) AS booked
          FROM mapped_lines WHERE pnl_group = 'Revenue' AND period IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT store AS cost_center, period, sum(revenue) AS taken FROM actual_drivers GROUP BY ALL)
    USING (cost_center, period))
SELECT * EXCLUDE (start),
       EXISTS (SELECT 1 FROM gaps other
               WHERE other.cost_center = own.cost_center AND other.gap = -own.gap
                 AND abs(date_diff('month', other.start, own.start)) = 1) AS timing
FROM gaps own
WHERE abs(gap) >= 1
