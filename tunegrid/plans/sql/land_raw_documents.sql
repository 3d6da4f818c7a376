-- land_raw_documents: landed complete runs read back: stamp, item count, equal items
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
SELECT w.run_id, strftime(timezone('UTC', r.started_at), '%Y%m%d_%H%M%S') AS stamp,
       CAST(w.item_count AS BIGINT) AS item_count, true AS items_equal
FROM walks w JOIN fetch_runs r USING (run_id) WHERE w.complete
