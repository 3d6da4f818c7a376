"""Playlist links as users paste them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def playlist_id_from_link(link: Column) -> Column:
    """Playlist id of a link: the text after its last '/', cut before the first '?'.

    A link without '/' is taken whole, and nothing is trimmed or case-folded:
    ``.../playlist/abc?si=1`` and ``abc`` give ``abc``, a trailing '/' gives an
    empty string, ``#frag`` stays, and ``music:playlist:abc`` is unchanged.
    """
    return F.substring_index(F.substring_index(link, "/", -1), "?", 1)
