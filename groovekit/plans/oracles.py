"""DuckDB SQL that states what some jobs return, for testing them.

Each ``sql/<name>.sql`` file is a query over the landed tables registered as
views under their own names.  A ``{name}`` placeholder stands for the text of
``sql/name.sql`` (a stage query, or an expression such as the Latin fold), and
is replaced recursively.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")
MAX_DEPTH = 32
QUERIES = (
    "clean_charts", "null_profile", "distinct_profile", "duplicate_report", "rating_quantiles",
    "rating_rank_curve", "trim_low_tail", "genre_rating_summary", "ascii_profile", "prune_rare_genres",
    "genre_frequencies", "describe_ratings", "rating_histogram", "scaled_ratings", "half_star_classes",
    "staged_genre_mapping", "validate_audio_payloads", "validate_track_payloads", "ingest_audio_features",
    "ingest_album_tracks", "pending_audio_lookups", "audio_lookup_batches", "clean_tracks",
    "album_match_key", "artist_match_key", "validate_search_payloads", "search_candidates", "candidate_scores",
    "match_albums", "clean_albums", "pending_track_lookups", "track_lookup_batches", "lyrics_lookup_keys",
    "validate_lyrics_payloads", "lyrics_corpus", "match_score_distribution", "artist_match_coverage",
    "track_features", "track_features_mean_fill", "album_features", "usable_albums_by_class", "audio_box_stats",
    "lyrics_language_profile", "genres_by_decade", "audio_profile_by_class", "album_profile", "dataset_flat",
    "dataset_aggregated", "dataset_single", "stream_audio_ingest", "stream_latest_charts", "stream_lyrics_coverage",
    "resume_album_matching", "compare_match_snapshots", "read_training_set", "audio_rule_audit",
    "match_ledger_counts", "train_test_split", "random_baseline", "prediction_accuracy", "confusion_matrix",
    "lyrics_stats_resume", "rating_scale_histogram", "genre_map_audit", "dataset_exclusion_report",
    "refresh_rating_dataset", "lyrics_rating_dataset", "match_year_check", "rating_class_history",
    "suggest_genre_mappings", "lyrics_words_by_class",
)
NAMED = {"ingest_chart_entries": "raw_charts", "charts_csv_round_trip": "clean_charts",
         "stream_match_ledger": "match_albums",
         "album_rating_dataset": "dataset_flat"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def oracle(name: str) -> str:
    sql = _read(NAMED.get(name, name))
    for _ in range(MAX_DEPTH):
        found = {m for m in PLACEHOLDER.findall(sql) if os.path.exists(os.path.join(SQL_DIR, f"{m}.sql"))}
        if not found:
            return sql
        for stage in found:
            sql = sql.replace("{" + stage + "}", _read(stage))
    raise ValueError(f"stage placeholders of {name} nest deeper than {MAX_DEPTH}")


def oracle_queries() -> dict[str, str]:
    return {name: oracle(name) for name in (*QUERIES, *NAMED)}
