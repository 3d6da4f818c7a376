-- albums: first item per album id (NULL id is one group) in (run_id, page_no, idx) order
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
), items AS (
  SELECT run_id, page_no, unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
), rows AS (
  SELECT item.track.album.id AS album_id, item.track.album.name AS album_name,
         item.track.album.release_date AS raw, item.track.album.total_tracks AS total_tracks,
         item.track.album.external_urls.web AS url, run_id, page_no, idx
  FROM items
)
SELECT album_id, album_name,
       CASE WHEN regexp_matches(raw, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$')
            THEN TRY_CAST(regexp_extract(raw, '^(\d{4})', 1) || '-' ||
                          coalesce(nullif(regexp_extract(raw, '^\d{4}-(\d{2})', 1), ''), '01') || '-' ||
                          coalesce(nullif(regexp_extract(raw, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE)
       END AS release_date,
       total_tracks, url
FROM rows
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY run_id, page_no, idx) = 1
