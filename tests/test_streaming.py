"""Streams restarted from their checkpoint over files landing in parts give the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from groovekit.plans import jobs
from groovekit.plans.build import AlbumBuild
from groovekit.schemas import AUDIO
from groovekit.streaming import jobs as S
from groovekit.streaming.tables import KeyedTable


def _land(df, folder, part):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part={part}"))


def _landed_folder(spark, small, name, parts):
    """A fresh landed folder whose table arrives as ``parts`` slices of ``small``."""
    root = tempfile.mkdtemp(prefix="landed-")
    src = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
    return root, src, [src.where(cond) for cond in parts]


def test_audio_stream_resumes_without_duplicates(spark, small):
    root, src, slices = _landed_folder(spark, small, "audio_responses",
                                       [F.col("response_id") % 3 == 0, F.col("response_id") % 3 != 0])
    table_dir = os.path.join(root, "audio_responses.parquet")
    out = os.path.join(root, "out")
    first, second = slices
    _land(first, table_dir, 0)
    S.run_audio_ingest(spark, root, out, max_files=1)
    # The second part also redelivers every response of the first.
    _land(second.unionByName(first), table_dir, 1)
    got = S.run_audio_ingest(spark, root, out, max_files=1).latest().select("song_id", "response_id", *AUDIO)
    want = jobs.ingest_audio_features(spark, small)
    want = want.groupBy("song_id").agg(F.min_by(F.struct("ord", *AUDIO), "ord").alias("r")).select(
        "song_id", F.shiftright("r.ord", 24).alias("response_id"), *[f"r.{c}" for c in AUDIO])
    assert sorted(got.collect()) == sorted(want.collect())


def test_latest_charts_stream_over_several_batches(spark, small):
    root, src, slices = _landed_folder(spark, small, "chart_entries",
                                       [F.col("entry_id") % 4 == k for k in range(4)])
    table_dir = os.path.join(root, "chart_entries.parquet")
    out = os.path.join(root, "out")
    for k, part in enumerate(slices[:2]):
        _land(part, table_dir, k)
    S.run_latest_charts(spark, root, out, max_files=1)
    for k, part in enumerate(slices[2:], start=2):
        _land(part, table_dir, k)
    got = S.run_latest_charts(spark, root, out, max_files=1).latest()
    lines = src.where(F.col("page") <= 25)
    want = lines.groupBy("artist", "album").agg(
        F.max_by(F.struct("entry_id", "scraped_at", "rym_rating", "ratings"), "entry_id").alias("r"),
        F.count(F.lit(1)).alias("lines")).select("artist", "album", "r.*", "lines")
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_match_ledger_stream_ignores_older_responses(spark, small):
    root, src, slices = _landed_folder(spark, small, "search_responses",
                                       [F.col("response_id") % 2 == 1, F.col("response_id") % 2 == 0])
    for name in ("chart_entries", "genre_rules"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    table_dir = os.path.join(root, "search_responses.parquet")
    out = os.path.join(root, "out")
    _land(slices[0], table_dir, 0)
    S.run_match_ledger(spark, root, out)
    _land(slices[1], table_dir, 1)
    table = S.run_match_ledger(spark, root, out)
    charts = AlbumBuild(spark, root).clean_charts.select("artist", "album")
    got = charts.join(table.latest().drop("response_id"), ["artist", "album"], "left")
    want = jobs.match_albums(spark, small)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_lyrics_coverage_resumes_without_losing_albums(spark, small):
    root, src, slices = _landed_folder(spark, small, "lyrics_responses", [F.col("response_id") % 2 == k for k in (1, 0)])
    table_dir, out = os.path.join(root, "lyrics_responses.parquet"), os.path.join(root, "out")
    _land(slices[0], table_dir, 0)
    S.run_lyrics_coverage(spark, root, out)
    _land(slices[1], table_dir, 1)
    got = S.run_lyrics_coverage(spark, root, out).latest()
    last = src.groupBy("album_id").agg(F.max_by("status", "response_id").alias("status"), F.max("response_id").alias("last_id"))
    assert sorted(got.select(*last.columns).collect()) == sorted(last.collect())


def test_keyed_table_rewrites_touched_buckets_and_drops_old_ones(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    table = KeyedTable(spark, path, "k long, v string", ["k"], buckets=8)
    row = lambda k, v: spark.createDataFrame([(k, v)], "k long, v string")
    assert table.latest().collect() == []
    table.upsert(spark.range(100).select(F.col("id").alias("k"), F.lit("a").alias("v")), 0)
    for batch in (1, 2, 3):
        table.upsert(row(7, f"b{batch}"), batch)
        files = {f for f in table.latest().inputFiles()}
        assert sum(f"/{batch:012d}-" in f for f in files) == 1  # one bucket; the others stay where they were
    table.upsert(row(7, "again"), 3)  # a batch that was entered already
    assert {r.k: r.v for r in table.latest().collect()} == {k: "b3" if k == 7 else "a" for k in range(100)}
    assert len(os.listdir(os.path.join(path, "data"))) == 3  # the first batch, and the last two
    # Another object goes on from there, with the number of buckets it finds, and removes nothing it did not write.
    other = KeyedTable(spark, path, "k long, v string", ["k"], buckets=3)
    other.upsert(row(7, "a"), 4, keep=lambda o, n: o["v"] > n["v"])
    other.upsert(row(200, "new"), 5)
    assert {r.k: r.v for r in other.latest().collect()} == {k: "b3" if k == 7 else "a" for k in range(100)} | {200: "new"}
    assert len(os.listdir(os.path.join(path, "data"))) == 5
