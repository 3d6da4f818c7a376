-- require_items_column: which tables have a top-level items column
SELECT * FROM (VALUES ('api_pages', true, NULL), ('landed_files', false, 'items'),
                      ('fetch_runs', false, 'items'), ('watched_playlists', false, 'items'))
  AS t(table_name, accepted, missing)
