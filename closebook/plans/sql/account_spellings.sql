-- Every raw account name with its cleaned form.
SELECT account_name,
       replace(array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
               regexp_replace(account_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '\pL+|\PL+')],
           ''), 'Cogs', 'COGS') AS account
FROM (SELECT account_name FROM gl_raw
      UNION SELECT account_name FROM budget_wide
      UNION SELECT account_name FROM chart_of_accounts)
