SELECT *,
       list_position(['Revenue', 'COGS', 'Store Opex', 'G&A', 'D&A', 'UNMAPPED', 'Below EBIT'], pnl_group)
           AS group_order
FROM (SELECT * FROM chart_rows
      UNION ALL
      SELECT account, 'UNMAPPED', account,
             ((SELECT coalesce(max(pnl_order), 0) FROM chart_of_accounts)
              + row_number() OVER (ORDER BY account))::INT
      FROM (SELECT account FROM pnl_fact WHERE account IS NOT NULL EXCEPT SELECT account FROM chart_rows))
