WITH RECURSIVE names AS (
    SELECT account, lower(account) AS text, count(line_id) AS lines, bool_or(line_id IS NULL) AS in_chart,
           [text[:i - 1] || text[i + 1:] FOR i IN range(1, len(text) + 1)] AS shortened
    FROM (SELECT account, line_id FROM clean_lines UNION ALL SELECT account, NULL FROM chart_rows)
    WHERE account <> '' GROUP BY account),
links AS (
    SELECT a.account, b.account AS other
    FROM names a JOIN names b
      ON list_contains(a.shortened, b.text) OR list_contains(b.shortened, a.text)
      OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)], true)),
reach AS (
    SELECT account, other FROM links
    UNION
    SELECT reach.account, links.other FROM reach JOIN links ON links.account = reach.other)
SELECT own.account, own.lines, own.in_chart,
       first(member.account ORDER BY member.lines DESC, member.account) AS cluster_name, count(*) AS cluster_size,
       if(count(*) FILTER (member.in_chart) = 1, max(member.account) FILTER (member.in_chart), NULL)
           AS suggested_account
FROM names own JOIN reach ON reach.account = own.account JOIN names member ON member.account = reach.other
GROUP BY own.account, own.lines, own.in_chart
