"""The resumable build writes every stage and a rerun reads them instead of recomputing."""

from __future__ import annotations

import os
import tempfile

from groovekit.plans import jobs

STAGES = ("raw_charts", "clean_charts", "ledger", "tracks", "audio", "clean_tracks", "clean_albums",
          "album_features", "track_features", "quarantine/search", "quarantine/tracks", "quarantine/audio",
          "datasets/flatten/parquet", "datasets/flatten/csv", "datasets/flatten/names")


def _rows(df):
    return sorted((r["album_id"], tuple(r["feature"]), r["rating"]) for r in df.collect())


def test_stored_build_writes_every_stage_and_resumes(spark, small):
    store = os.path.join(tempfile.mkdtemp(prefix="stored-build-"), "build")
    first = _rows(jobs.album_rating_dataset(spark, small, store_dir=store))
    for stage in STAGES:
        assert os.path.exists(os.path.join(store, stage, "_SUCCESS")), stage
    stamps = {s: os.path.getmtime(os.path.join(store, s, "_SUCCESS")) for s in STAGES}
    again = _rows(jobs.album_rating_dataset(spark, small, store_dir=store))
    assert again == first
    assert {s: os.path.getmtime(os.path.join(store, s, "_SUCCESS")) for s in STAGES} == stamps
    assert first == _rows(jobs.dataset_flat(spark, small))
