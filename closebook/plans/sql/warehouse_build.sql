SELECT (SELECT count(*) FROM gl_raw) AS raw_rows, actual_rows, budget_rows,
       (SELECT count(*) FROM gl_raw) - actual_rows AS duplicates_removed,
       unmapped_rows, periods, accounts, cost_centers, latest_period, actual_total, budget_total,
       (SELECT count(*) FROM dim_account) AS dim_account_rows,
       (SELECT count(*) FROM dim_costcenter) AS dim_costcenter_rows,
       (SELECT count(*) FROM dim_date) AS dim_date_rows
FROM load_profile
WHERE latest_period = '2026-09'
