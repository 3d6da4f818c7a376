"""Fixed schemas of the playlist data model and helpers to narrow them.

Every reader in the package uses these schemas instead of inference: an
inferred schema costs an extra pass over the input and changes shape with the
data (an empty playlist infers ``items`` as ``array<string>``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_URLS = T.StructType([T.StructField("web", T.StringType())])

ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", _URLS),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("release_date_precision", T.StringType()),
    T.StructField("total_tracks", T.LongType()),
    T.StructField("external_urls", _URLS),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("track_number", T.LongType()),
    T.StructField("external_urls", _URLS),
    T.StructField("album", ALBUM),
    T.StructField("artists", T.ArrayType(ARTIST)),
])

# One playlist entry as the API sends it.
ITEM = T.StructType([
    T.StructField("added_at", T.StringType()),
    T.StructField("added_by", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("is_local", T.BooleanType()),
    T.StructField("track", TRACK),
])

# A landed playlist document: ``{"items": [...]}``.
DOCUMENT = T.StructType([T.StructField("items", T.ArrayType(ITEM))])

API_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("item_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("playlist_link", T.StringType()),
    T.StructField("trigger_kind", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
])

WATCHED_PLAYLISTS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("playlist_link", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

RECORDED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Output tables. Column names, order and types are fixed for each table.
ALBUMS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("total_tracks", T.LongType()),
    T.StructField("url", T.StringType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("external_url", T.StringType()),
])

SONGS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("song_added", T.DateType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
])

ENTITY_SCHEMAS = {"albums": ALBUMS, "artists": ARTISTS, "songs": SONGS}


def prune(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """Keep only the fields named by dotted ``paths`` (arrays are walked through).

    ``prune(ITEM, ["track.id", "track.album"])`` keeps ``track.id`` and the whole
    album struct. Passing the narrow schema to a Parquet or JSON reader makes it
    read only those leaves, whatever the optimizer manages to prune.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
        node.clear()
        node[None] = True  # marks "keep the whole subtree"

    def walk(dtype: T.DataType, node: dict) -> T.DataType:
        if None in node:
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(walk(dtype.elementType, node), dtype.containsNull)
        if not isinstance(dtype, T.StructType):
            return dtype
        fields = []
        for field in dtype.fields:
            if field.name in node:
                fields.append(T.StructField(field.name, walk(field.dataType, node[field.name]),
                                            field.nullable))
        unknown = set(node) - {f.name for f in dtype.fields}
        if unknown:
            raise KeyError(f"unknown field(s) {sorted(unknown)} in {dtype.simpleString()}")
        return T.StructType(fields)

    return walk(schema, tree)


def pages_schema(item_paths: Iterable[str] | None = None) -> T.StructType:
    """``api_pages`` schema whose ``items`` keep only ``item_paths`` (all if None)."""
    if item_paths is None:
        return API_PAGES
    item = prune(ITEM, item_paths)
    return T.StructType([
        f if f.name != "items" else T.StructField("items", T.ArrayType(item))
        for f in API_PAGES.fields
    ])


def require_columns(df: DataFrame, names: Iterable[str] = ("items",)) -> DataFrame:
    """Reject ``df`` unless it has every top-level column in ``names``.

    The check is on top-level names only and is case-sensitive, so a nested
    field or a column called ``Items`` does not count. It starts no Spark job.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"the input has no column {', '.join(missing)}; it has {', '.join(sorted(present))}")
    return df


def missing_columns(columns: Iterable[str], names: Iterable[str] = ("items",)) -> list[str]:
    """The names in ``names`` that are not among ``columns`` (case-sensitive)."""
    present = set(columns)
    return [n for n in names if n not in present]
