"""The three entity tables built from playlist items: albums, artists and songs.

Each builder takes a DataFrame with an ``item`` column (the item struct) and
the columns named by ``order``, which fix which duplicate wins: the first
item per key in ``order`` gives the whole row. All three are one partial
aggregate, one shuffle on the entity key and one final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegrid.functions.items import album_fields, artist_fields, song_fields
from tunegrid.operators import first_by_key
from tunegrid.schema import require_columns

# The item leaf behind each column; passing them to the reader prunes the scan.
PATHS = {
    "albums": {"album_id": "track.album.id", "album_name": "track.album.name",
               "release_date": "track.album.release_date", "total_tracks": "track.album.total_tracks",
               "url": "track.album.external_urls"},
    "artists": {"artist_id": "track.artists.id", "artist_name": "track.artists.name",
                "external_url": "track.artists.external_urls"},
    "songs": {"song_id": "track.id", "song_name": "track.name", "duration_ms": "track.duration_ms",
              "url": "track.external_urls", "popularity": "track.popularity", "song_added": "added_at",
              "album_id": "track.album.id", "artist_id": "track.artists.id"},
}
ALBUM_PATHS, ARTIST_PATHS, SONG_PATHS = ([*PATHS[name].values()] for name in ("albums", "artists", "songs"))
ALL_PATHS = sorted(set(ALBUM_PATHS + ARTIST_PATHS + SONG_PATHS))


def _chosen(name: str, fields, columns: Sequence[str] | None) -> list:
    """The fields of table ``name`` that ``columns`` lists, or all."""
    return [field for column, field in zip(PATHS[name], fields) if columns is None or column in columns]


def _ordered(items: DataFrame, order: Sequence[str], fields, by: Sequence[str] = ()) -> DataFrame:
    require_columns(items, ["item", *order, *by])
    return items.select(*by, F.struct(*order).alias("__order"), *fields)


def _carried(by: Sequence[str], parts: str | None) -> list[str]:
    return [*by] if parts is None else [*by, parts]


def _first(rows: DataFrame, key: str, by: Sequence[str], parts: str | None, tasks: int | None) -> DataFrame:
    """The first row per ``by`` and ``key``; with ``parts``, rows are dealt out as described in build_tables."""
    keys = [*by, key]
    if parts is not None:
        rows = rows.withColumn("__part", F.pmod(F.xxhash64(key), parts)).drop(parts)
        rows = rows.repartition(*([] if tasks is None else [tasks]), *by, "__part")
        keys.append("__part")
    return first_by_key(rows, keys, ["__order"]).drop("__order", "__part")


def build_albums(items: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                 columns: Sequence[str] | None = None, parts: str | None = None,
                 tasks: int | None = None) -> DataFrame:
    """One row per album id (one NULL-id row when an item lacks a track or album id).

    With ``by`` (e.g. a snapshot id) the table is built independently per value.
    ``columns`` (the key among them) leaves out the others and the item fields
    they need; both hold for all three builders.
    """
    rows = _ordered(items, order, _chosen("albums", album_fields(F.col("item")), columns), _carried(by, parts))
    return _first(rows, "album_id", by, parts, tasks)


def credits(items: DataFrame, order: Sequence[str], keep_empty: bool = False,
            by: Sequence[str] = ()) -> DataFrame:
    """One row per credited artist: order columns, ``credit_pos``, ``credit`` struct.

    With ``keep_empty`` an item whose list is NULL or empty (or whose track is
    NULL) gives one row with NULL ``credit_pos`` and ``credit``.
    """
    require_columns(items, ["item", *order, *by])
    gen = F.posexplode_outer if keep_empty else F.posexplode
    return items.select(*by, *order,
                        gen(F.col("item")["track"]["artists"]).alias("credit_pos", "credit"))


def build_artists(items: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                  columns: Sequence[str] | None = None, parts: str | None = None,
                  tasks: int | None = None) -> DataFrame:
    """One row per non-NULL artist id credited at any position."""
    carried = _carried(by, parts)
    rows = credits(items, order, by=carried).where(F.col("credit")["id"].isNotNull())
    rows = rows.select(*carried, F.struct(*order, "credit_pos").alias("__order"),
                       *_chosen("artists", artist_fields(F.col("credit")), columns))
    return _first(rows, "artist_id", by, parts, tasks)


def build_songs(items: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                columns: Sequence[str] | None = None, parts: str | None = None,
                tasks: int | None = None) -> DataFrame:
    """One row per non-NULL track id, with its album and lead artist."""
    require_columns(items, ["item", *order, *by])
    rows = _ordered(items.where(F.col("item")["track"]["id"].isNotNull()), order,
                    _chosen("songs", song_fields(F.col("item")), columns), _carried(by, parts))
    return _first(rows, "song_id", by, parts, tasks)


def build_tables(items: DataFrame, order: Sequence[str], by: Sequence[str] = (), parts: str | None = None,
                 tasks: int | None = None) -> dict:
    """All three tables from one items DataFrame (persist it first if it is costly).

    ``parts`` names a column with the number of parts that each value of ``by`` is cut into.
    Then the rows of one value lie together and can be written as they are, which saves a
    second shuffle; without it they are spread by key, and copies are dropped before the shuffle.
    All parts together are dealt out to so many ``tasks``, or to as many as the session usually has.
    """
    return {name: build(items, order, by, parts=parts, tasks=tasks) for name, build in BUILDERS.items()}


BUILDERS = {"albums": build_albums, "artists": build_artists, "songs": build_songs}

# Which column names each table's rows in the compact (table, id, name) form.
ENTITY_COLUMNS = {
    "albums": ("album_id", "album_name"),
    "artists": ("artist_id", "artist_name"),
    "songs": ("song_id", "song_name"),
}


def as_entities(table_name: str, table: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``(table_name, entity_id, entity_name)`` view of one entity table."""
    key, name = ENTITY_COLUMNS[table_name]
    return table.select(*extra, F.lit(table_name).alias("table_name"),
                        F.col(key).alias("entity_id"), F.col(name).alias("entity_name"))
