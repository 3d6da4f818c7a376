-- Pages of every active watched playlist as the recorded API answered at 06:00 on
-- 2026-01-02; a walk with an error counts for nothing and is repeated at 06:05.
WITH RECURSIVE ids AS (
  SELECT DISTINCT split_part(split_part(playlist_link, '/', -1), '?', 1) AS playlist_id
  FROM watched_playlists WHERE active
), times AS (
  SELECT * FROM (VALUES (1, TIMESTAMPTZ '2026-01-02 06:00:00+00'), (2, TIMESTAMPTZ '2026-01-02 06:05:00+00')) t(attempt, asked_at)
), answers AS (
  SELECT attempt, request_url, status, body,
    status = 200 AND coalesce(json_valid(body), false)
      AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.items') = 'ARRAY', false)
      AND json_type(CASE WHEN json_valid(body) THEN body END, '$.next') IS NOT NULL AS good,
    nullif(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.next') END, '') AS next_url
  FROM recorded_responses JOIN times ON recorded_at <= asked_at
  QUALIFY row_number() OVER (PARTITION BY attempt, request_url ORDER BY recorded_at DESC, response_id DESC) = 1
), walks AS (
  SELECT attempt, playlist_id, 0 AS page_no,
    'https://api.example/v1/playlists/' || playlist_id || '/tracks?offset=0&limit=100' AS url, [] :: VARCHAR[] AS seen
  FROM ids, times WHERE playlist_id <> ''
  UNION ALL
  SELECT w.attempt, playlist_id, page_no + 1, next_url, list_append(seen, url)
  FROM walks w JOIN answers a ON a.attempt = w.attempt AND request_url = url
  WHERE good AND next_url IS NOT NULL AND NOT list_contains(seen, url)
), pages AS (
  SELECT w.*, body, coalesce(good, false) AND NOT list_contains(seen, url) AS fine,
    bool_and(coalesce(good, false) AND NOT list_contains(seen, url)) OVER (PARTITION BY w.attempt, playlist_id) AS whole
  FROM walks w LEFT JOIN answers a ON a.attempt = w.attempt AND request_url = url
)
SELECT playlist_id, page_no, url AS request_url, body
FROM pages WHERE whole QUALIFY attempt = min(attempt) OVER (PARTITION BY playlist_id)
