-- duplicate_pages: page responses recorded more than once
SELECT run_id, page_no, count(*) AS copies, count(DISTINCT fetched_at) AS distinct_fetches,
       count(DISTINCT coalesce(CAST(items AS VARCHAR), '<null>')) = 1 AS identical_items,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM api_pages GROUP BY run_id, page_no HAVING count(*) > 1
