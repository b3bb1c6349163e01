SELECT DISTINCT payload_id, unnest([number, abs(number)]) AS value
FROM (SELECT payload_id, leaf.value::DOUBLE AS number
      FROM (SELECT * FROM payload_files WHERE json_valid(content)), json_tree(content) leaf
      WHERE leaf.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'))
