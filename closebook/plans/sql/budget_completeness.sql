SELECT cost_center, account, months_present, len(filled)::INT AS months_filled,
       [printf('2026-%02d', m) FOR m IN range(1, 13) IF NOT list_contains(filled, printf('2026-%02d', m))]
           AS missing_periods,
       actual_lines,
       CASE WHEN months_present = 0 THEN 'unbudgeted' WHEN len(filled) = 12 THEN 'complete'
            ELSE 'incomplete' END AS status
FROM (SELECT cost_center, account,
             (count(DISTINCT period) FILTER (scenario = 'Budget'))::INT AS months_present,
             coalesce(list(DISTINCT period) FILTER (scenario = 'Budget' AND amount IS NOT NULL), []) AS filled,
             count(*) FILTER (scenario = 'Actual') AS actual_lines
      FROM pnl_fact
      WHERE period LIKE '2026%' AND cost_center IS NOT NULL AND account IS NOT NULL
      GROUP BY cost_center, account)
