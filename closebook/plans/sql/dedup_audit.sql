SELECT count(*) AS rows_before, count(DISTINCT kept_line_id) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM copy_sets
