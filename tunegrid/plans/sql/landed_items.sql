-- landed_items: one row per entry of every valid landed document
WITH valid AS (
  SELECT file_id, file_path, landed_at,
         json_transform(content, '{"items": [{"added_at": "VARCHAR", "added_by": {"id": "VARCHAR"}, "is_local": "BOOLEAN", "track": {"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "BIGINT", "popularity": "BIGINT", "explicit": "BOOLEAN", "track_number": "BIGINT", "external_urls": {"web": "VARCHAR"}, "album": {"id": "VARCHAR", "name": "VARCHAR", "album_type": "VARCHAR", "release_date": "VARCHAR", "release_date_precision": "VARCHAR", "total_tracks": "BIGINT", "external_urls": {"web": "VARCHAR"}}, "artists": [{"id": "VARCHAR", "name": "VARCHAR", "external_urls": {"web": "VARCHAR"}}]}}]}').items AS items
  FROM landed_files
  WHERE (CASE WHEN json_valid(content) THEN json_type(content, '$.items') = 'ARRAY' ELSE false END)
), ditems AS (
  SELECT file_id, file_path, landed_at, unnest(range(len(items))) AS pos, unnest(items) AS item
  FROM valid
)
SELECT file_id, CAST(pos AS BIGINT) AS pos, item.added_at AS added_at, item.track.id AS track_id,
       item.track.album.id AS album_id, item.track.artists[1].id AS lead_artist_id
FROM ditems
