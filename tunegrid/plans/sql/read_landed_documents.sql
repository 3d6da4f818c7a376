-- read_landed_documents: status and item count of every landed file
SELECT file_id,
       CASE WHEN NOT json_valid(content) THEN 'unparsable'
            WHEN json_type(content, '$.items') = 'ARRAY' THEN 'ok'
            ELSE 'no_items' END AS status,
       CASE WHEN (CASE WHEN json_valid(content) THEN json_type(content, '$.items') = 'ARRAY' ELSE false END)
            THEN CAST(json_array_length(content, '$.items') AS BIGINT) END AS item_count
FROM landed_files
