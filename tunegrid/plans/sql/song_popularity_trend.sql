-- song_popularity_trend: median slope over all pairs of a song's days in the last 56 days
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
), items AS (
  SELECT run_id, unnest(items) AS item FROM first_pages WHERE items IS NOT NULL
), daily AS (
  SELECT item.track.id AS song_id, CAST(timezone('UTC', started_at) AS DATE) AS day, max(item.track.popularity) AS p
  FROM items JOIN fetch_runs USING (run_id)
  WHERE item.track.id IS NOT NULL AND item.track.popularity IS NOT NULL GROUP BY 1, 2
), recent AS (
  SELECT * FROM daily WHERE day > (SELECT max(day) FROM daily) - 56
), trends AS (
  SELECT a.song_id, 7 * median((b.p - a.p) / (b.day - a.day)) AS trend_per_week
  FROM recent a JOIN recent b ON a.song_id = b.song_id AND a.day < b.day GROUP BY 1
)
SELECT song_id, count(*) AS days, max(day) AS last_day, arg_max(p, day) AS last_popularity, any_value(trend_per_week) AS trend_per_week
FROM recent JOIN trends USING (song_id) GROUP BY 1
