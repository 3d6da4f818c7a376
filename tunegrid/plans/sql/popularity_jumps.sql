-- popularity_jumps: moves of ten points or more between observed days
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
, daily AS (
  SELECT item.track.id AS song_id, day, max(item.track.popularity) AS popularity
  FROM obs WHERE item.track.id IS NOT NULL AND item.track.popularity IS NOT NULL GROUP BY 1, 2
), paired AS (
  SELECT song_id, day, lag(day) OVER (PARTITION BY song_id ORDER BY day) AS prev_day, popularity,
         lag(popularity) OVER (PARTITION BY song_id ORDER BY day) AS prev_popularity
  FROM daily
)
SELECT song_id, day, prev_day, popularity, prev_popularity, popularity - prev_popularity AS change
FROM paired WHERE abs(popularity - prev_popularity) >= 10
