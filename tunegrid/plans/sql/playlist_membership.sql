-- playlist_membership: current playlist-to-song membership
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
),
latest AS (
  SELECT w.playlist_id, w.run_id FROM walks w JOIN fetch_runs r USING (run_id) WHERE w.complete
  QUALIFY row_number() OVER (PARTITION BY w.playlist_id ORDER BY r.started_at DESC, w.run_id DESC) = 1
), cur AS (
  SELECT i.* FROM items i JOIN latest l USING (run_id)
)
SELECT p.playlist_id, p.item.track.id AS song_id, count(*) AS occurrences, CAST(min(pos) AS BIGINT) AS first_pos,
       min(CASE WHEN regexp_matches(p.item.added_at, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(p.item.added_at, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(p.item.added_at, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(p.item.added_at, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END) AS first_added
FROM pitems p JOIN latest l USING (run_id) WHERE p.item.track.id IS NOT NULL GROUP BY 1, 2
