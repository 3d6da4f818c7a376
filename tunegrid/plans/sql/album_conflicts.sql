-- album_conflicts: album ids whose items disagree on name, date text or track count
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
)
SELECT item.track.album.id AS album_id, count(DISTINCT item.track.album.name) AS names,
       count(DISTINCT item.track.album.release_date) AS release_dates,
       count(DISTINCT item.track.album.total_tracks) AS total_tracks
FROM items WHERE item.track.album.id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT item.track.album.name) > 1 OR count(DISTINCT item.track.album.release_date) > 1
    OR count(DISTINCT item.track.album.total_tracks) > 1
