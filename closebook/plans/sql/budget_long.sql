SELECT cost_center, account, strftime(strptime(label, '%b_%y'), '%Y-%m') AS period, amount
FROM (SELECT * FROM budget_wide
      UNPIVOT INCLUDE NULLS (amount FOR label IN (COLUMNS(* EXCLUDE (cost_center, account_name)))))
LEFT JOIN account_spellings USING (account_name)
