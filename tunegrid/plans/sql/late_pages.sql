-- late_pages: page responses recorded after their run finished
SELECT DISTINCT p.run_id, p.page_no, p.fetched_at, r.finished_at,
       CAST(floor((epoch_us(p.fetched_at) - epoch_us(r.finished_at)) / 1000000) AS BIGINT) AS late_seconds
FROM api_pages p JOIN fetch_runs r USING (run_id)
WHERE r.finished_at IS NOT NULL AND p.fetched_at > r.finished_at
