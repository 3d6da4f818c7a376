-- runs_daily_health: daily runs by status, complete walks, pages and items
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
SELECT CAST(timezone('UTC', r.started_at) AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       count(*) FILTER (WHERE w.complete) AS complete_runs,
       CAST(coalesce(sum(w.pages), 0) AS BIGINT) AS pages,
       CAST(coalesce(sum(w.item_count), 0) AS BIGINT) AS items
FROM fetch_runs r LEFT JOIN walks w USING (run_id) GROUP BY 1
