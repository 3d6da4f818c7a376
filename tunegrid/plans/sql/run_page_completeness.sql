-- run_page_completeness: per fetch run: pages received, expected, missing, completeness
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
, per_page AS (
  SELECT run_id, page_no, count(*) AS copies, max(CAST(ceil(total / page_limit) AS BIGINT)) AS exp
  FROM api_pages GROUP BY run_id, page_no
), per_run AS (
  SELECT run_id, sum(copies) AS page_rows, count(*) AS pages, greatest(coalesce(max(exp), 1), 1) AS expected_pages
  FROM per_page GROUP BY run_id
), below AS (
  SELECT p.run_id, count(*) AS n FROM per_page p JOIN per_run r USING (run_id)
  WHERE p.page_no < r.expected_pages GROUP BY p.run_id
)
SELECT f.run_id, f.status, CAST(coalesce(r.page_rows, 0) AS BIGINT) AS page_rows,
       coalesce(r.pages, 0) AS pages, CAST(r.expected_pages AS BIGINT) AS expected_pages,
       CAST(r.expected_pages - coalesce(b.n, 0) AS BIGINT) AS missing_pages,
       coalesce(w.complete, false) AS complete, CAST(coalesce(w.item_count, 0) AS BIGINT) AS item_count
FROM fetch_runs f LEFT JOIN per_run r USING (run_id) LEFT JOIN below b USING (run_id)
LEFT JOIN walks w USING (run_id)
