-- songs_scd2: type-2 history of song attributes across fetch days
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
, marked AS (
  SELECT *, lag(struct_pack(song_name, duration_ms, album_id, artist_id))
              OVER (PARTITION BY song_id ORDER BY day) AS prev
  FROM dayrows
), opened AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(song_name, duration_ms, album_id, artist_id)
)
SELECT song_id, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY song_id ORDER BY day) - 1 AS DATE) AS valid_to,
       song_name, duration_ms, album_id, artist_id,
       lead(day) OVER (PARTITION BY song_id ORDER BY day) IS NULL AS is_current
FROM opened
