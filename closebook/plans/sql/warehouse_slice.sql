SELECT * FROM pnl_fact
WHERE left(period, 4) = '2026' AND scenario = 'Actual' AND pnl_group IN ('Revenue', 'UNMAPPED')
