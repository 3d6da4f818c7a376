-- album_coverage: songs found per album against its stated track count
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
),
albums_t AS (
  SELECT item.track.album.id AS album_id, item.track.album.name AS album_name,
         CASE WHEN regexp_matches(item.track.album.release_date, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(item.track.album.release_date, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(item.track.album.release_date, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(item.track.album.release_date, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END AS release_date,
         item.track.album.total_tracks AS total_tracks, item.track.album.external_urls.web AS url,
         item.track.album.album_type AS album_type
  FROM items
  QUALIFY row_number() OVER (PARTITION BY item.track.album.id ORDER BY run_id, page_no, idx) = 1
), credits AS (
  SELECT run_id, page_no, idx, unnest(range(len(item.track.artists))) AS credit_pos,
         unnest(item.track.artists) AS a
  FROM items WHERE item.track.artists IS NOT NULL
), artists_t AS (
  SELECT a.id AS artist_id, a.name AS artist_name, a.external_urls.web AS external_url
  FROM credits WHERE a.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY run_id, page_no, idx, credit_pos) = 1
), song_first AS (
  SELECT * FROM items WHERE item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY run_id, page_no, idx) = 1
), songs_t AS (
  SELECT item.track.id AS song_id, item.track.name AS song_name, item.track.duration_ms AS duration_ms,
         item.track.external_urls.web AS url, item.track.popularity AS popularity,
         CASE WHEN regexp_matches(item.added_at, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(item.added_at, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END AS song_added,
         item.track.album.id AS album_id, item.track.artists[1].id AS artist_id
  FROM song_first
), song_credits AS (
  SELECT item.track.id AS song_id, unnest(range(len(item.track.artists))) AS credit_pos,
         unnest(item.track.artists).id AS artist_id
  FROM song_first WHERE item.track.artists IS NOT NULL
)
SELECT a.album_id, a.total_tracks, count(s.song_id) AS songs,
       CASE WHEN a.total_tracks <> 0 THEN count(s.song_id) / a.total_tracks END AS coverage
FROM albums_t a LEFT JOIN songs_t s USING (album_id) WHERE a.album_id IS NOT NULL
GROUP BY a.album_id, a.total_tracks
