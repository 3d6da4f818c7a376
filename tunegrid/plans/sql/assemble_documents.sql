-- assemble_documents: each run's track ids in page order
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
walks AS (
  SELECT run_id, min(playlist_id) AS playlist_id, count(*) AS pages,
         coalesce(sum(len(items)), 0) AS item_count,
         (min(page_no) = 0 AND count(*) = max(page_no) + 1
          AND count(*) FILTER (WHERE next_url IS NULL) = 1
          AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)) AS complete
  FROM first_pages GROUP BY run_id
)
, ids AS (
  SELECT run_id, list(tid ORDER BY page_no, idx) AS track_ids FROM (
    SELECT run_id, page_no, unnest(range(len(items))) AS idx, unnest(items).track.id AS tid
    FROM first_pages WHERE items IS NOT NULL) GROUP BY run_id
)
SELECT w.run_id, w.playlist_id, w.complete, CAST(w.item_count AS BIGINT) AS item_count,
       coalesce(ids.track_ids, []) AS track_ids
FROM walks w LEFT JOIN ids USING (run_id)
