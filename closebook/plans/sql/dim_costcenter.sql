SELECT store_code AS cost_center, store_name, region, format, open_date FROM store_master
UNION ALL
SELECT *
FROM (VALUES ('HQ', 'Head Office', 'HQ', 'HQ', NULL),
             ('UNASSIGNED', 'Unassigned', 'Unknown', 'Unknown', NULL)) other(code)
WHERE code NOT IN (SELECT store_code FROM store_master)
