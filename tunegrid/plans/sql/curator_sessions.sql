-- curator_sessions: each user's additions split by gaps longer than thirty minutes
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
, ev AS (
  SELECT item.added_by.id AS user_id, CASE WHEN regexp_matches(item.added_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$') THEN TRY_CAST(item.added_at AS TIMESTAMPTZ) END AS ts
  FROM cur WHERE item.added_by.id IS NOT NULL
), marked AS (
  SELECT user_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                             OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS new_session
  FROM ev WHERE ts IS NOT NULL
), numbered AS (
  SELECT user_id, ts, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS items
FROM numbered GROUP BY user_id, s
