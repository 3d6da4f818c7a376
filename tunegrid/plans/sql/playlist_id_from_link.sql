-- playlist_id_from_link: playlist id of each watched link
SELECT link_id, playlist_link,
       split_part(string_split(playlist_link, '/')[-1], '?', 1) AS playlist_id
FROM watched_playlists
