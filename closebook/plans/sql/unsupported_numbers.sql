SELECT suspect.*,
       (SELECT first(a.value ORDER BY abs(a.value - suspect.value), a.value)
        FROM payload_allowed_numbers a WHERE a.payload_id = suspect.payload_id) AS nearest_allowed,
       CASE WHEN NOT EXISTS (SELECT 1 FROM payload_allowed_numbers a WHERE a.payload_id = suspect.payload_id)
            THEN 'no_payload'
            WHEN EXISTS (SELECT 1 FROM payload_allowed_numbers a
                         WHERE a.payload_id = suspect.payload_id AND abs(-suspect.value - a.value) <= 0.15)
            THEN 'wrong_sign'
            WHEN EXISTS (SELECT 1 FROM payload_allowed_numbers a JOIN payload_allowed_numbers b USING (payload_id)
                         WHERE a.payload_id = suspect.payload_id AND 0 <= a.value AND a.value < b.value
                           AND least(abs(abs(suspect.value) - (a.value + b.value)),
                                     abs(abs(suspect.value) - (b.value - a.value))) <= 0.15)
            THEN 'derived'
            ELSE 'unexplained' END AS cause
FROM suspect_figures suspect
