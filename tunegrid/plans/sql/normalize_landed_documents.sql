-- normalize_landed_documents: the three tables from valid landed documents
WITH valid AS (
  SELECT file_id, file_path, landed_at,
         json_transform(content, '{"items": [{"added_at": "VARCHAR", "added_by": {"id": "VARCHAR"}, "is_local": "BOOLEAN", "track": {"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "BIGINT", "popularity": "BIGINT", "explicit": "BOOLEAN", "track_number": "BIGINT", "external_urls": {"web": "VARCHAR"}, "album": {"id": "VARCHAR", "name": "VARCHAR", "album_type": "VARCHAR", "release_date": "VARCHAR", "release_date_precision": "VARCHAR", "total_tracks": "BIGINT", "external_urls": {"web": "VARCHAR"}}, "artists": [{"id": "VARCHAR", "name": "VARCHAR", "external_urls": {"web": "VARCHAR"}}]}}]}').items AS items
  FROM landed_files
  WHERE (CASE WHEN json_valid(content) THEN json_type(content, '$.items') = 'ARRAY' ELSE false END)
), ditems AS (
  SELECT file_id, file_path, landed_at, unnest(range(len(items))) AS pos, unnest(items) AS item
  FROM valid
),
ent_albums AS (
  SELECT item.track.album.id AS entity_id, item.track.album.name AS entity_name FROM ditems
  QUALIFY row_number() OVER (PARTITION BY item.track.album.id ORDER BY file_id, pos) = 1
), ent_credits AS (
  SELECT file_id, pos, unnest(range(len(item.track.artists))) AS credit_pos, unnest(item.track.artists) AS a
  FROM ditems WHERE item.track.artists IS NOT NULL
), ent_artists AS (
  SELECT a.id AS entity_id, a.name AS entity_name FROM ent_credits WHERE a.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY file_id, pos, credit_pos) = 1
), ent_songs AS (
  SELECT item.track.id AS entity_id, item.track.name AS entity_name FROM ditems
  WHERE item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY file_id, pos) = 1
), entities AS (
  SELECT 'albums' AS table_name, entity_id, entity_name FROM ent_albums
  UNION ALL SELECT 'artists', entity_id, entity_name FROM ent_artists
  UNION ALL SELECT 'songs', entity_id, entity_name FROM ent_songs
)
SELECT table_name, entity_id, entity_name FROM entities
