-- popularity_history: daily popularity range per song
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
),
obs AS (
  SELECT i.*, CAST(timezone('UTC', r.started_at) AS DATE) AS day
  FROM items i JOIN fetch_runs r USING (run_id)
)
SELECT item.track.id AS song_id, day, count(DISTINCT run_id) AS runs,
       min(item.track.popularity) AS popularity_min, max(item.track.popularity) AS popularity_max
FROM obs WHERE item.track.id IS NOT NULL GROUP BY 1, 2
