-- parse_added_date: each distinct added_at text with the date as written
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
)
SELECT raw AS added_at, CASE WHEN regexp_matches(raw, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(raw, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(raw, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(raw, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END AS added_date
FROM (SELECT DISTINCT it.added_at AS raw
      FROM (SELECT unnest(items) AS it FROM api_pages WHERE items IS NOT NULL))
