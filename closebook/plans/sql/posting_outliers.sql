WITH centred AS (
    SELECT *, quantile_disc(abs(amount), 0.5) OVER (PARTITION BY cost_center, account) AS median_size
    FROM clean_lines WHERE account IS NOT NULL AND amount IS NOT NULL)
SELECT line_id, cost_center, account, amount, median_size,
       (quantile_disc(abs(abs(amount) - median_size), 0.5) OVER peers)::DECIMAL(20, 2) AS median_deviation,
       count(*) OVER peers AS group_lines
FROM centred
WINDOW peers AS (PARTITION BY cost_center, account)
QUALIFY group_lines >= 10 AND median_deviation > 0 AND abs(amount) - median_size > 15 * median_deviation
