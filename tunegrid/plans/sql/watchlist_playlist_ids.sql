-- watchlist_playlist_ids: distinct playlist ids of active watched links
SELECT playlist_id, count(*) AS link_count, min(added_at) AS first_added_at
FROM (SELECT split_part(string_split(playlist_link, '/')[-1], '?', 1) AS playlist_id, added_at
      FROM watched_playlists WHERE active)
WHERE playlist_id <> '' GROUP BY 1
