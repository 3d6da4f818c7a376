-- column_null_profile: missing values per item field
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
)
SELECT field, CAST(missing AS BIGINT) AS missing, CAST(total AS BIGINT) AS total FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE item.added_at IS NULL) AS added_at,
    count(*) FILTER (WHERE item.track IS NULL) AS track,
    count(*) FILTER (WHERE item.track.id IS NULL) AS track_id,
    count(*) FILTER (WHERE item.track.album.id IS NULL) AS album_id,
    count(*) FILTER (WHERE item.track.artists IS NULL) AS artists,
    count(*) FILTER (WHERE len(item.track.artists) = 0) AS empty_artists,
    count(*) FILTER (WHERE item.track.artists[1].id IS NULL) AS lead_artist_id,
    count(*) FILTER (WHERE (CASE WHEN regexp_matches(item.track.album.release_date, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(item.track.album.release_date, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(item.track.album.release_date, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(item.track.album.release_date, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END) IS NULL) AS release_date
  FROM items) UNPIVOT (missing FOR field IN (added_at, track, track_id, album_id, artists,
                                             empty_artists, lead_artist_id, release_date))
