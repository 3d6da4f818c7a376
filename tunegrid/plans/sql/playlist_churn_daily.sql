-- playlist_churn_daily: daily added and removed counts per playlist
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
runs_c AS (
  SELECT w.playlist_id, w.run_id, r.started_at,
         lag(w.run_id) OVER (PARTITION BY w.playlist_id ORDER BY r.started_at, w.run_id) AS prev_run_id
  FROM walks w JOIN fetch_runs r USING (run_id) WHERE w.complete
), sets AS (
  SELECT DISTINCT run_id, item.track.id AS track_id FROM items
  WHERE item.track.id IS NOT NULL AND run_id IN (SELECT run_id FROM runs_c)
), diff AS (
  SELECT c.playlist_id, c.run_id, c.prev_run_id, s.track_id, 'added' AS change
  FROM runs_c c JOIN sets s ON s.run_id = c.run_id
  WHERE c.prev_run_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.run_id = c.prev_run_id AND p.track_id = s.track_id)
  UNION ALL
  SELECT c.playlist_id, c.run_id, c.prev_run_id, s.track_id, 'removed'
  FROM runs_c c JOIN sets s ON s.run_id = c.prev_run_id
  WHERE NOT EXISTS (SELECT 1 FROM sets n WHERE n.run_id = c.run_id AND n.track_id = s.track_id)
)
SELECT c.playlist_id, CAST(timezone('UTC', c.started_at) AS DATE) AS day, count(DISTINCT c.run_id) AS compared_runs,
       count(d.change) FILTER (WHERE d.change = 'added') AS added,
       count(d.change) FILTER (WHERE d.change = 'removed') AS removed
FROM runs_c c LEFT JOIN diff d ON d.run_id = c.run_id
WHERE c.prev_run_id IS NOT NULL GROUP BY 1, 2
