-- pipeline_skipped_runs: runs the pipeline does not publish and why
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
SELECT coalesce(w.run_id, r.run_id) AS run_id,
       CASE WHEN r.run_id IS NULL THEN 'run not in fetch_runs'
            WHEN w.run_id IS NULL THEN 'no pages received'
            ELSE 'incomplete page walk' END AS reason
FROM walks w FULL OUTER JOIN fetch_runs r USING (run_id)
WHERE r.run_id IS NULL OR w.run_id IS NULL OR NOT w.complete
