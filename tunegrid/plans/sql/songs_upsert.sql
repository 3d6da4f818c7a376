-- songs_upsert: cumulative songs dimension after merging every day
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
),
dayrows AS (
  SELECT item.track.id AS song_id, day, item.track.name AS song_name, item.track.duration_ms AS duration_ms,
         item.track.popularity AS popularity, item.track.album.id AS album_id,
         item.track.artists[1].id AS artist_id
  FROM obs WHERE item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.track.id, day ORDER BY run_id, page_no, idx) = 1
)
SELECT song_id, arg_max(song_name, day) AS song_name, arg_max(popularity, day) AS popularity,
       arg_max(album_id, day) AS album_id, arg_max(artist_id, day) AS artist_id,
       min(day) AS first_seen, max(day) AS last_seen
FROM dayrows GROUP BY song_id
