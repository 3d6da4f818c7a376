-- unnest_artist_credits: one row per credit, one placeholder row for items without credits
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
SELECT run_id, CAST(pos AS BIGINT) AS pos, CAST(credit_pos AS INT) AS credit_pos, a.id AS artist_id,
       a.name AS artist_name, a.external_urls.web AS external_url
FROM (SELECT run_id, pos, unnest(range(len(item.track.artists))) AS credit_pos,
             unnest(item.track.artists) AS a
      FROM pitems WHERE len(item.track.artists) > 0)
UNION ALL
SELECT run_id, CAST(pos AS BIGINT), NULL, NULL, NULL, NULL FROM pitems
WHERE item.track IS NULL OR item.track.artists IS NULL OR len(item.track.artists) = 0
