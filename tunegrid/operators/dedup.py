"""Keyed deduplication with an explicit winner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                 count_as: str | None = None) -> DataFrame:
    """Keep one whole row per ``keys``: the one with the smallest ``order`` tuple.

    The winner is picked with one ``min_by`` over a struct of every non-key
    column, so columns of different duplicates never mix. NULL keys form one
    group, as in ``GROUP BY``. Spark plans this as a partial aggregate before
    the shuffle, so a key held by a large share of the rows (a hot album, a
    page recorded many times) is collapsed map-side and never lands whole in
    one task. Without ``order`` any one row per key is kept. ``count_as`` adds
    the number of rows that shared the key.

    Output columns: ``keys`` then the remaining columns in input order; the
    ``order`` columns are kept unless they are keys.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if order is None:
        if count_as is None:
            return df.dropDuplicates(keys).select(*keys, *payload)
        order = payload[:1]
    ranking = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.struct(*[F.col(c) for c in payload]), ranking).alias("__row")]
    if count_as is not None:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("__row")[c].alias(c) for c in payload]
    if count_as is not None:
        cols.append(F.col(count_as))
    return out.select(*cols)
