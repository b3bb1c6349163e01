SELECT fact.*, sub_group, pnl_order, group_order, store_name, region, format, open_date, year, month_name, quarter
FROM pnl_fact fact
LEFT JOIN dim_account USING (account)
LEFT JOIN dim_costcenter USING (cost_center)
LEFT JOIN dim_date USING (period)
