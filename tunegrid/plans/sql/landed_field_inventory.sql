-- landed_field_inventory: every value below the root of each whole JSON object
WITH documents AS (
  SELECT * FROM landed_files WHERE json_valid(content) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'OBJECT'
), found AS (
  SELECT file_id, landed_at, t.type AS kind,
    regexp_replace(regexp_replace(t.fullkey, '\[\d+\]', '[]', 'g'), '^\$\.', '') AS path
  FROM documents, json_tree(content) t WHERE t.fullkey <> '$'
)
SELECT replace(path, '"', '') AS path,
  CASE kind WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
  count(*) AS occurrences, count(DISTINCT file_id) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM found GROUP BY 1, 2
