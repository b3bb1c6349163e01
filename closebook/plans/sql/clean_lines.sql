-- The rows that survive deduplication, with both their raw and their cleaned values.
SELECT * FROM copy_sets WHERE line_id = kept_line_id
