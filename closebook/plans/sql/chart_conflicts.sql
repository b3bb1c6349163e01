SELECT DISTINCT account, coalesce(used.pnl_group, 'UNMAPPED') AS pnl_group,
       coalesce(listed.pnl_group, 'UNMAPPED') AS overruled_group,
       coalesce(actual, 0) AS actual, coalesce(budget, 0) AS budget
FROM chart_of_accounts listed
JOIN account_spellings USING (account_name)
JOIN chart_rows used USING (account)
LEFT JOIN (SELECT account, sum(actual) AS actual, sum(budget) AS budget FROM fact_measures GROUP BY account)
USING (account)
WHERE overruled_group <> coalesce(used.pnl_group, 'UNMAPPED')
