-- playlist_song_stays: a stay ends where the playlist's next complete fetch lacks the song
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
), walks AS (
  SELECT run_id, min(playlist_id) AS playlist_id FROM first_pages GROUP BY run_id
  HAVING min(page_no) = 0 AND count(*) = max(page_no) + 1 AND count(*) FILTER (WHERE next_url IS NULL) = 1
    AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)
), fetches AS (
  SELECT playlist_id, run_id, started_at, row_number() OVER w AS number, count(*) OVER (PARTITION BY playlist_id) AS latest
  FROM walks JOIN fetch_runs USING (run_id) WINDOW w AS (PARTITION BY playlist_id ORDER BY started_at, run_id)
), items AS (
  SELECT run_id, page_no, unnest(range(len(items))) AS idx, unnest(items) AS item FROM first_pages WHERE items IS NOT NULL
), placed AS (
  SELECT run_id, item.track.id AS song_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, idx) AS position FROM items
), seen AS (
  SELECT playlist_id, song_id, number, latest, run_id, started_at, min(position) AS position
  FROM placed JOIN fetches USING (run_id) WHERE song_id IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT *, coalesce(number > 1 + lag(number) OVER (PARTITION BY playlist_id, song_id ORDER BY number), true) AS starts FROM seen
), stays AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY playlist_id, song_id ORDER BY number) AS stay FROM starts
)
SELECT playlist_id, song_id, arg_min(run_id, number) AS first_run_id, arg_max(run_id, number) AS last_run_id,
  arg_min(started_at, number) AS entered_at, arg_max(started_at, number) AS last_seen_at, count(*) AS fetches,
  min(position) AS best_position, max(number) < any_value(latest) AS ended
FROM stays GROUP BY playlist_id, song_id, stay
