-- songs: first item per non-NULL track id in (run_id, page_no, idx) order
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
), items AS (
  SELECT run_id, page_no, unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
)
SELECT item.track.id AS song_id, item.track.name AS song_name,
       item.track.duration_ms AS duration_ms, item.track.external_urls.web AS url,
       item.track.popularity AS popularity,
       CASE WHEN regexp_matches(item.added_at, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$')
            THEN TRY_CAST(regexp_extract(item.added_at, '^(\d{4})', 1) || '-' ||
                          coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-(\d{2})', 1), ''), '01') || '-' ||
                          coalesce(nullif(regexp_extract(item.added_at, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE)
       END AS song_added,
       item.track.album.id AS album_id,
       item.track.artists[1].id AS artist_id
FROM items WHERE item.track.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY run_id, page_no, idx) = 1
