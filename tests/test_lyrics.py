"""The lyrics corpus writer: documents, coverage, and a restart that skips finished albums."""

from __future__ import annotations

import os
import tempfile

from groovekit.plans import jobs
from groovekit.plans.build import AlbumBuild


def test_lyrics_restart_appends_only_unfinished_albums(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="lyrics-test-"), "run")
    b = AlbumBuild(spark, small)
    jobs.write_lyrics_corpus(b, out)
    stats = spark.read.parquet(os.path.join(out, "lyrics_stats"))
    docs = spark.read.json(os.path.join(out, "album_lyrics"))
    n_stats, n_docs = stats.count(), docs.count()
    assert n_stats > 0 and stats.select("album_id").distinct().count() == n_stats
    kept = {r["spotify_id"] for r in b.stored_lyrics_corpus.select("spotify_id").distinct().collect()}
    assert n_docs == len(kept)
    # A restart with every album finished appends nothing.
    jobs.write_lyrics_corpus(AlbumBuild(spark, small), out, done=stats)
    assert spark.read.parquet(os.path.join(out, "lyrics_stats")).count() == n_stats
    assert spark.read.json(os.path.join(out, "album_lyrics")).count() == n_docs
