"""Field access on playlist items (the ``items`` element struct)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunegrid.functions.dates import parse_date_text


def lead_artist_id(artists: Column) -> Column:
    """Id of the credit at index 0; NULL for a NULL or empty list or a NULL id there.

    ``get`` returns NULL out of bounds in every ANSI mode, unlike ``a[0]``.
    """
    return F.get(artists, 0).getField("id")


def album_fields(item: Column) -> list[Column]:
    """The five album columns of an item, named as in the albums table."""
    album = item["track"]["album"]
    return [
        album["id"].alias("album_id"),
        album["name"].alias("album_name"),
        parse_date_text(album["release_date"]).alias("release_date"),
        album["total_tracks"].alias("total_tracks"),
        album["external_urls"]["web"].alias("url"),
    ]


def song_fields(item: Column) -> list[Column]:
    """The eight song columns of an item, named as in the songs table."""
    track = item["track"]
    return [
        track["id"].alias("song_id"),
        track["name"].alias("song_name"),
        track["duration_ms"].alias("duration_ms"),
        track["external_urls"]["web"].alias("url"),
        track["popularity"].alias("popularity"),
        parse_date_text(item["added_at"]).alias("song_added"),
        track["album"]["id"].alias("album_id"),
        lead_artist_id(track["artists"]).alias("artist_id"),
    ]


def artist_fields(credit: Column) -> list[Column]:
    """The three artist columns of one credit, named as in the artists table."""
    return [
        credit["id"].alias("artist_id"),
        credit["name"].alias("artist_name"),
        credit["external_urls"]["web"].alias("external_url"),
    ]
