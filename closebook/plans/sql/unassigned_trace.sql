SELECT line_id, document_no, period, account, amount, coalesce(len(others), 0) AS candidates,
       CASE candidates WHEN 0 THEN 'untraced' WHEN 1 THEN 'traced' ELSE 'ambiguous' END AS status,
       if(candidates = 1, others[1], NULL) AS suggested_cost_center
FROM clean_lines
LEFT JOIN (SELECT document_no, list(DISTINCT cost_center) AS others
           FROM clean_lines WHERE cost_center <> 'UNASSIGNED' GROUP BY document_no) USING (document_no)
WHERE cost_center = 'UNASSIGNED'
