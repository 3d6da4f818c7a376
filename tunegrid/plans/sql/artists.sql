-- artists: first credit per non-NULL artist id in (run_id, page_no, idx, credit_pos) order
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
), items AS (
  SELECT run_id, page_no, unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
), credits AS (
  SELECT run_id, page_no, idx, unnest(range(len(item.track.artists))) AS credit_pos,
         unnest(item.track.artists) AS a
  FROM items WHERE item.track.artists IS NOT NULL
)
SELECT a.id AS artist_id, a.name AS artist_name, a.external_urls.web AS external_url
FROM credits WHERE a.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY run_id, page_no, idx, credit_pos) = 1
