SELECT period FROM mapped_lines WHERE pnl_group = 'Revenue'
INTERSECT
SELECT period FROM actual_drivers
