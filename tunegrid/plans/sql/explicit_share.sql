-- explicit_share: share of explicit tracks per current playlist
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
),
items AS (
  SELECT run_id, playlist_id, page_no, fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages WHERE items IS NOT NULL
),
walks AS (
  SELECT run_id, min(playlist_id) AS playlist_id, count(*) AS pages,
         coalesce(sum(len(items)), 0) AS item_count,
         (min(page_no) = 0 AND count(*) = max(page_no) + 1
          AND count(*) FILTER (WHERE next_url IS NULL) = 1
          AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)) AS complete
  FROM first_pages GROUP BY run_id
),
latest AS (
  SELECT w.playlist_id, w.run_id FROM walks w JOIN fetch_runs r USING (run_id) WHERE w.complete
  QUALIFY row_number() OVER (PARTITION BY w.playlist_id ORDER BY r.started_at DESC, w.run_id DESC) = 1
), cur AS (
  SELECT i.* FROM items i JOIN latest l USING (run_id)
)
, agg AS (
  SELECT run_id, count(*) FILTER (WHERE item.track IS NOT NULL AND item.track.explicit IS NOT NULL) AS tracks,
         count(*) FILTER (WHERE item.track.explicit) AS explicit_tracks
  FROM cur GROUP BY run_id
)
SELECT l.playlist_id, coalesce(a.tracks, 0) AS tracks, coalesce(a.explicit_tracks, 0) AS explicit_tracks,
       CASE WHEN coalesce(a.tracks, 0) > 0 THEN a.explicit_tracks / a.tracks END AS share
FROM latest l LEFT JOIN agg a USING (run_id)
