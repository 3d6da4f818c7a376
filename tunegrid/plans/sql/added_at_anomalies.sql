-- added_at_anomalies: per run: missing, unparsable, placeholder and future add times
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
)
SELECT run_id, count(*) AS items,
       count(*) FILTER (WHERE item.added_at IS NULL) AS missing,
       count(*) FILTER (WHERE item.added_at IS NOT NULL AND (CASE WHEN regexp_matches(item.added_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(item.added_at AS TIMESTAMPTZ) END) IS NULL) AS unparsable,
       count(*) FILTER (WHERE epoch_us(CASE WHEN regexp_matches(item.added_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(item.added_at AS TIMESTAMPTZ) END) = 0) AS placeholder,
       count(*) FILTER (WHERE (CASE WHEN regexp_matches(item.added_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(item.added_at AS TIMESTAMPTZ) END) > fetched_at) AS future
FROM items GROUP BY run_id
