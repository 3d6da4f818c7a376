-- primary_artist: lead artist id (credit index 0) of every item
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
),
page_off AS (
  SELECT run_id, page_no,
         coalesce(sum(coalesce(len(items), 0)) OVER (PARTITION BY run_id ORDER BY page_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM first_pages
), pitems AS (
  SELECT i.*, o.off + i.idx AS pos FROM items i JOIN page_off o USING (run_id, page_no)
)
SELECT run_id, CAST(pos AS BIGINT) AS pos, item.track.artists[1].id AS artist_id FROM pitems
