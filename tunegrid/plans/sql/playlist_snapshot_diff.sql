-- playlist_snapshot_diff: rows of each daily snapshot that differ from the one before
WITH first_pages AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
), good AS (
  SELECT run_id, epoch_ms(CAST(CAST(timezone('UTC', started_at) AS DATE) AS TIMESTAMP)) AS ms
  FROM (SELECT run_id FROM first_pages GROUP BY run_id
        HAVING min(page_no) = 0 AND count(*) = max(page_no) + 1 AND count(*) FILTER (WHERE next_url IS NULL) = 1
          AND max(page_no) FILTER (WHERE next_url IS NULL) = max(page_no)) JOIN fetch_runs USING (run_id)
), days AS (
  SELECT ms, lag(ms) OVER (ORDER BY ms) AS prev FROM (SELECT DISTINCT ms FROM good)
), items AS (
  SELECT ms, run_id, page_no, unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM first_pages JOIN good USING (run_id) WHERE items IS NOT NULL
), dated AS (
  SELECT *, item.track.album.release_date AS released_text, item.added_at AS added_text,
       CASE WHEN regexp_matches(released_text, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$')
            THEN TRY_CAST(regexp_extract(released_text, '^(\d{4})', 1) || '-' ||
                          coalesce(nullif(regexp_extract(released_text, '^\d{4}-(\d{2})', 1), ''), '01') || '-' ||
                          coalesce(nullif(regexp_extract(released_text, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END AS released,
       CASE WHEN regexp_matches(added_text, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$')
            THEN TRY_CAST(regexp_extract(added_text, '^(\d{4})', 1) || '-' ||
                          coalesce(nullif(regexp_extract(added_text, '^\d{4}-(\d{2})', 1), ''), '01') || '-' ||
                          coalesce(nullif(regexp_extract(added_text, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END AS added
  FROM items
), credits AS (
  SELECT ms, run_id, page_no, idx, unnest(range(len(item.track.artists))) AS pos, unnest(item.track.artists) AS a
  FROM items WHERE item.track.artists IS NOT NULL
), versions AS (
  SELECT ms, 'albums' AS table_name, item.track.album.id AS id,
    [item.track.album.name, CAST(released AS VARCHAR),
     CAST(item.track.album.total_tracks AS VARCHAR), item.track.album.external_urls.web] AS cells,
    ['album_name', 'release_date', 'total_tracks', 'url'] AS names
  FROM dated QUALIFY row_number() OVER (PARTITION BY ms, item.track.album.id ORDER BY run_id, page_no, idx) = 1
  UNION ALL
  SELECT ms, 'artists', a.id, [a.name, a.external_urls.web], ['artist_name', 'external_url'] FROM credits
  WHERE a.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ms, a.id ORDER BY run_id, page_no, idx, pos) = 1
  UNION ALL
  SELECT ms, 'songs', item.track.id,
    [item.track.name, CAST(item.track.duration_ms AS VARCHAR), item.track.external_urls.web,
     CAST(item.track.popularity AS VARCHAR), CAST(added AS VARCHAR), item.track.album.id,
     item.track.artists[1].id],
    ['song_name', 'duration_ms', 'url', 'popularity', 'song_added', 'album_id', 'artist_id']
  FROM dated WHERE item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ms, item.track.id ORDER BY run_id, page_no, idx) = 1
), later AS (
  SELECT v.*, prev FROM versions v JOIN days USING (ms) WHERE prev IS NOT NULL
), earlier AS (
  SELECT v.* REPLACE (d.ms AS ms), prev FROM versions v JOIN days d ON v.ms = d.prev
), compared AS (
  SELECT coalesce(l.ms, e.ms) AS snapshot_ms, coalesce(l.prev, e.prev) AS prev_snapshot_ms,
    coalesce(l.table_name, e.table_name) AS table_name, coalesce(l.id, e.id) AS entity_id,
    CASE WHEN e.ms IS NULL THEN 'added' WHEN l.ms IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter(list_zip(l.names, l.cells, e.cells), lambda x: x[2] IS DISTINCT FROM x[3]) AS differing
  FROM later l FULL JOIN earlier e ON l.ms = e.ms AND l.table_name = e.table_name AND l.id IS NOT DISTINCT FROM e.id
)
SELECT snapshot_ms, prev_snapshot_ms, table_name, entity_id, change,
  CASE WHEN change = 'changed' THEN array_to_string(list_transform(differing, lambda x: x[1]), ',') END AS changed_columns
FROM compared WHERE change <> 'changed' OR len(differing) > 0
