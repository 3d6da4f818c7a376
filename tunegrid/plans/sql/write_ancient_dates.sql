-- write_ancient_dates: distinct album ids with release dates as text
SELECT DISTINCT it.track.album.id AS album_id, CASE WHEN (CASE WHEN regexp_matches(it.track.album.release_date, '^(\d{4})(-(\d{2})(-(\d{2}))?)?([T ](?s:.*))?$') THEN TRY_CAST(regexp_extract(it.track.album.release_date, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(it.track.album.release_date, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(it.track.album.release_date, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') AS DATE) END) IS NOT NULL THEN regexp_extract(it.track.album.release_date, '^(\d{4})', 1) || '-' || coalesce(nullif(regexp_extract(it.track.album.release_date, '^\d{4}-(\d{2})', 1), ''), '01') || '-' || coalesce(nullif(regexp_extract(it.track.album.release_date, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01') END AS release_date
FROM (SELECT unnest(items) AS it FROM api_pages WHERE items IS NOT NULL)
