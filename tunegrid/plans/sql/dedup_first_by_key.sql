-- dedup_first_by_key: earliest copy of every page with its length and copy count
SELECT run_id, page_no, fetched_at, CAST(len(items) AS INT) AS item_count, copies
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, page_no) AS copies FROM api_pages
      QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1)
