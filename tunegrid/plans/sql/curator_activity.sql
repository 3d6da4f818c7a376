-- curator_activity: per adding user: entries, playlists and add-date range
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
),
walks AS (
  SELECT run_id, min(playlist_id) AS playlist_id, count(*) AS pages,
         coalesce(sum(len(items)), 0) AS item_count,
         (min(page_no) = 0 AND count(*) = max(page_no) + 1
          AND count(*) FILTER (WHERE next_url IS NULL) = 1
          AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)) AS complete
  FROM first_pages GROUP BY run_id
),
latest AS (
  SELECT w.playlist_id, w.run_id FROM walks w JOIN fetch_runs r USING (run_id) WHERE w.complete
  QUALIFY row_number() OVER (PARTITION BY w.playlist_id ORDER BY r.started_at DESC, w.run_id DESC) = 1
), cur AS (
  SELECT i.* FROM items i JOIN latest l USING (run_id)
)
SELECT item.added_by.id AS user_id, count(*) AS items, count(DISTINCT playlist_id) AS playlists,
       min(CASE WHEN regexp_matches(item.added_at, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(item.added_at, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END) AS first_added,
       max(CASE WHEN regexp_matches(item.added_at, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(item.added_at, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END) AS last_added
FROM cur WHERE item.added_by.id IS NOT NULL GROUP BY 1
