"""Named jobs over a folder of the service's tables, and a small command line.

Every job is a function ``(spark, tables_dir) -> DataFrame``. Run one with::

    python -m tunegrid.jobs songs /data/tables /data/out/songs

and the whole pipeline, from recorded pages to snapshots published in a lasting folder, with::

    python -m tunegrid.jobs publish /data/tables /data/music
"""

from __future__ import annotations

import sys

from tunegrid.plans import (catalog, changes, entities, inventory, models, observations, playlists,
                            publishing, quality, similarity, stays, trends, watchlist)
from tunegrid.sources.tables import read_pages, read_runs

JOBS = {
    "albums": catalog.albums_table,
    "artists": catalog.artists_table,
    "songs": catalog.songs_table,
    "unnest_items": catalog.unnest_items,
    "unnest_artist_credits": catalog.unnest_artist_credits,
    "primary_artist": catalog.primary_artist,
    "parse_release_date": catalog.parse_release_date,
    "parse_added_date": catalog.parse_added_date,
    "song_artist_credits": catalog.song_artist_credits,
    "dedup_first_by_key": quality.dedup_first_by_key,
    "duplicate_pages": quality.duplicate_pages,
    "late_pages": quality.late_pages,
    "run_page_completeness": quality.run_page_completeness,
    "runs_daily_health": quality.runs_daily_health,
    "added_at_anomalies": quality.added_at_anomalies,
    "column_null_profile": quality.column_null_profile,
    "album_conflicts": quality.album_conflicts,
    "artist_name_variants": quality.artist_name_variants,
    "assemble_documents": quality.assemble_documents,
    "fetch_playlist_pages": quality.fetch_playlist_pages,
    "incomplete_walks": quality.incomplete_walks,
    "require_items_column": quality.require_items_column,
    "pipeline_skipped_runs": publishing.pipeline_skipped_runs,
    "playlist_summary": playlists.playlist_summary,
    "playlist_membership": playlists.playlist_membership,
    "explicit_share": playlists.explicit_share,
    "curator_activity": playlists.curator_activity,
    "curator_sessions": playlists.curator_sessions,
    "playlist_growth": playlists.playlist_growth,
    "release_to_add_lag": playlists.release_to_add_lag,
    "top_songs_by_reach": playlists.top_songs_by_reach,
    "top_artists_by_reach": playlists.top_artists_by_reach,
    "approx_duration_quantiles": playlists.approx_duration_quantiles,
    "playlist_diff": playlists.playlist_diff,
    "playlist_churn_daily": playlists.playlist_churn_daily,
    "popularity_history": observations.popularity_history,
    "popularity_jumps": observations.popularity_jumps,
    "artist_popularity_weekly": observations.artist_popularity_weekly,
    "approx_distinct_songs_daily": observations.approx_distinct_songs_daily,
    "approx_heavy_songs": observations.approx_heavy_songs,
    "songs_scd2": observations.songs_scd2,
    "songs_upsert": observations.songs_upsert,
    "album_coverage": entities.album_coverage,
    "album_type_year_rollup": entities.album_type_year_rollup,
    "release_year_distribution": entities.release_year_distribution,
    "popularity_rank_in_album": entities.popularity_rank_in_album,
    "artist_stats": entities.artist_stats,
    "duplicate_song_candidates": entities.duplicate_song_candidates,
    "songs_resolved": entities.songs_resolved,
    "artist_collab_edges": entities.artist_collab_edges,
    "artist_components": entities.artist_components,
    "artist_pagerank": entities.artist_pagerank,
    "playlist_id_from_link": watchlist.playlist_id_from_link_job,
    "watchlist_playlist_ids": watchlist.watchlist_playlist_ids,
    "fetch_normalize_publish": publishing.fetch_normalize_publish,
    "live_fetch_pages": publishing.live_fetch_pages,
    "fetch_watchlist_publish": publishing.fetch_watchlist_publish,
    "snapshot_as_of": publishing.snapshot_as_of,
    "publish_snapshots": publishing.publish_snapshots,
    "snapshot_manifest": publishing.snapshot_manifest,
    "land_raw_documents": publishing.land_raw_documents,
    "write_table": publishing.write_table_job,
    "write_ancient_dates": publishing.write_ancient_dates,
    "read_landed_documents": publishing.read_landed_documents,
    "landed_items": publishing.landed_items,
    "normalize_landed_documents": publishing.normalize_landed_documents,
    "playlist_snapshot_diff": changes.playlist_snapshot_diff,
    "playlist_song_stays": stays.playlist_song_stays,
    "song_popularity_trend": trends.song_popularity_trend,
    "popularity_forecast": trends.popularity_forecast,
    "landed_field_inventory": inventory.landed_field_inventory,
    "similar_playlists_jaccard": similarity.similar_playlists_jaccard,
    "similar_playlists_minhash": similarity.similar_playlists_minhash,
    "song_cooccurrence": similarity.song_cooccurrence,
    "track_recommendations": models.track_recommendations,
    "song_clusters": models.song_clusters,
    "playlist_styles": models.playlist_styles,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in (*JOBS, "publish"):
        print(f"usage: python -m tunegrid.jobs <publish|{'|'.join(sorted(JOBS))}> TABLES_DIR OUT_DIR")
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tunegrid-{argv[0]}").getOrCreate()
    if argv[0] == "publish":
        publishing.run_pipeline(spark, read_pages(spark, argv[1]), read_runs(spark, argv[1]), argv[2])
        return 0
    JOBS[argv[0]](spark, argv[1]).write.mode("overwrite").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
