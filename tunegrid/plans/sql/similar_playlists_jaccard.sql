-- similar_playlists_jaccard: all pairs of current playlists with Jaccard at least one half
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
),
walks AS (
  SELECT run_id, min(playlist_id) AS playlist_id, count(*) AS pages,
         coalesce(sum(len(items)), 0) AS item_count,
         (min(page_no) = 0 AND count(*) = max(page_no) + 1
          AND count(*) FILTER (WHERE next_url IS NULL) = 1
          AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)) AS complete
  FROM first_pages GROUP BY run_id
),
latest AS (
  SELECT w.playlist_id, w.run_id FROM walks w JOIN fetch_runs r USING (run_id) WHERE w.complete
  QUALIFY row_number() OVER (PARTITION BY w.playlist_id ORDER BY r.started_at DESC, w.run_id DESC) = 1
), cur AS (
  SELECT i.* FROM items i JOIN latest l USING (run_id)
),
psets AS (
  SELECT DISTINCT playlist_id, item.track.id AS track_id FROM cur WHERE item.track.id IS NOT NULL
)
, sizes AS (SELECT playlist_id, count(*) AS n FROM psets GROUP BY 1 HAVING count(*) >= 5),
common AS (
  SELECT x.playlist_id AS a, y.playlist_id AS b, count(*) AS c
  FROM psets x JOIN psets y ON x.track_id = y.track_id AND x.playlist_id < y.playlist_id
  GROUP BY 1, 2
)
SELECT a AS playlist_a, b AS playlist_b, c AS common, c / (sa.n + sb.n - c) AS jaccard
FROM common JOIN sizes sa ON sa.playlist_id = a JOIN sizes sb ON sb.playlist_id = b
WHERE c / (sa.n + sb.n - c) >= 0.5
