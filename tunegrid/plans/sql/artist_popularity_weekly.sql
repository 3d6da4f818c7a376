-- artist_popularity_weekly: weekly average popularity per lead artist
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
SELECT item.track.artists[1].id AS artist_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
       count(*) AS observations, count(DISTINCT item.track.id) AS songs,
       avg(item.track.popularity) AS avg_popularity
FROM obs WHERE item.track.artists[1].id IS NOT NULL AND item.track.popularity IS NOT NULL GROUP BY 1, 2
