-- fetch_playlist_pages: items of complete page walks with their position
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
),
walks AS (
  SELECT run_id, min(playlist_id) AS playlist_id, count(*) AS pages,
         coalesce(sum(len(items)), 0) AS item_count,
         (min(page_no) = 0 AND count(*) = max(page_no) + 1
          AND count(*) FILTER (WHERE next_url IS NULL) = 1
          AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)) AS complete
  FROM first_pages GROUP BY run_id
)
SELECT run_id, playlist_id, page_no, CAST(pos AS BIGINT) AS pos, item.added_at AS added_at,
       item.track.id AS track_id
FROM pitems JOIN walks USING (run_id, playlist_id) WHERE walks.complete
