WITH RECURSIVE links AS (
    SELECT document_no, min(regexp_extract(memo, 'ref:(JV[0-9]+)', 1)) AS parent_no
    FROM gl_raw WHERE document_no IS NOT NULL AND regexp_matches(memo, 'ref:JV[0-9]') GROUP BY document_no),
walks AS (
    SELECT document_no, [parent_no] AS path FROM links
    UNION ALL
    SELECT walks.document_no, list_append(path, parent_no)
    FROM walks JOIN links ON links.document_no = path[-1] WHERE NOT list_contains(path, parent_no))
SELECT document_no, parent_no, path[-1] AS root_no, len(path)::INT AS depth,
       CASE WHEN path IS NULL THEN 'cycle' WHEN path[-1] IN (SELECT document_no FROM gl_raw) THEN 'resolved'
            ELSE 'dangling' END AS status
FROM links
LEFT JOIN (SELECT * FROM walks WHERE path[-1] NOT IN (SELECT document_no FROM links)) USING (document_no)
