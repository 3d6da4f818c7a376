"""Column -> Column helpers: dates, links, item fields and text normalisation."""

from tunegrid.functions.dates import (
    day_start_epoch_ms,
    is_date_text,
    parse_date_text,
    parse_instant,
    stamp_to_epoch_ms,
    utc_date,
    utc_stamp,
    utc_wall_clock,
    week_monday,
)
from tunegrid.functions.items import album_fields, artist_fields, lead_artist_id, song_fields
from tunegrid.functions.links import playlist_id_from_link
from tunegrid.functions.text import normalise, normalised_text

__all__ = [
    "album_fields", "artist_fields", "day_start_epoch_ms", "is_date_text", "lead_artist_id",
    "normalise", "normalised_text", "parse_date_text", "parse_instant", "playlist_id_from_link",
    "song_fields", "stamp_to_epoch_ms", "utc_date", "utc_stamp", "utc_wall_clock", "week_monday",
]
