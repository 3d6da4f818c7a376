-- incomplete_walks: runs whose page walk is incomplete
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
)
SELECT run_id, playlist_id, pages, reason FROM (
  SELECT run_id, min(playlist_id) AS playlist_id, count(*) AS pages,
    CASE WHEN min(page_no) <> 0 THEN 'first page missing'
         WHEN count(*) <> max(page_no) + 1 THEN 'gap in pages'
         WHEN count(*) FILTER (WHERE next_url IS NULL) = 0 THEN 'chain does not reach its last page'
         WHEN count(*) FILTER (WHERE next_url IS NULL) > 1 THEN 'more than one last page'
         WHEN max(page_no) FILTER (WHERE next_url IS NULL) <> max(page_no) THEN 'pages after the last page'
    END AS reason
  FROM first_pages GROUP BY run_id) WHERE reason IS NOT NULL
