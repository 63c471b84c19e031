"""Stages kept current while landed responses arrive as streams.

Each stream keeps its running result in Spark's state store (a streaming
aggregate per key, emitted in ``update`` mode) and merges the changed keys into
a keyed table in ``foreachBatch``.  The checkpoint and the tables live in
one folder; calling a ``run_*`` function again with the same folder resumes
from the checkpoint without losing or repeating rows.

The ``stream_*`` jobs run a stream to the end of its landed input in a fresh
folder and return the final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit import schemas as S
from groovekit.config import new_run_dir
from groovekit.operators import linkage as L
from groovekit.plans.build import MAX_PAGE, AlbumBuild
from groovekit.sources import payloads as P
from groovekit.streaming.tables import KeyedTable, read_stream, run_available

LEDGER_DDL = (
    "album string, artist string, album_id string, spotify_album string, spotify_artist string, "
    "precision_match int"
)


def _start(df: DataFrame, out_dir: str, name: str, handler, mode: str = "update"):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoints", name))
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


# Latest chart line per album --------------------------------------------------
LATEST_CHARTS_DDL = (
    "artist string, album string, entry_id bigint, scraped_at timestamp, rym_rating double, "
    "ratings string, lines bigint"
)


def run_latest_charts(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> KeyedTable:
    """Keep, per exact (artist, album), the line with the largest entry_id
    (not the latest scrape time) and the number of lines seen."""
    table = KeyedTable(spark, os.path.join(out_dir, "latest_charts"), LATEST_CHARTS_DDL, ["artist", "album"])
    lines = read_stream(spark, tables_dir, "chart_entries", max_files).where(F.col("page") <= MAX_PAGE)
    agg = lines.groupBy("artist", "album").agg(
        F.max_by(F.struct("entry_id", "scraped_at", "rym_rating", "ratings"), F.col("entry_id")).alias("last"),
        F.count(F.lit(1)).alias("lines"),
    ).select("artist", "album", "last.*", "lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    run_available(_start(agg, out_dir, "latest_charts", handle))
    return table


def stream_latest_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest chart line per (artist, album), maintained over a stream of scraped lines."""
    return run_latest_charts(spark, tables_dir, new_run_dir(spark, "stream_latest_charts")).latest()


# Song table from audio responses ----------------------------------------------
SONGS_DDL = "song_id string, response_id bigint, " + ", ".join(
    f"{c} {'int' if c in S.AUDIO_INT else 'bigint' if c in S.AUDIO_LONG else 'double'}" for c in S.AUDIO
) + ", ord bigint"


def run_audio_ingest(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> KeyedTable:
    """Insert each song's first landed audio record (smallest ord) into the
    song table; redelivered responses are dropped and invalid ones quarantined."""
    table = KeyedTable(spark, os.path.join(out_dir, "songs"), SONGS_DDL, ["song_id"])
    responses = read_stream(spark, tables_dir, "audio_responses", max_files)
    # Redeliveries are identical rows: the first-record aggregate is unchanged
    # by them, and the quarantine drops them with its own dedup state.
    checked = P.check_audio(responses, dedupe=False)

    quarantine = P.check_audio(responses).where(~F.col("valid")).drop("payload")
    q1 = (
        quarantine.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoints", "audio_quarantine"))
        .option("path", os.path.join(out_dir, "audio_quarantine")).trigger(availableNow=True).start()
    )
    records = P.ingest_audio(checked).withColumn("response_id", P.response_of(F.col("ord")))
    first = records.groupBy("song_id").agg(
        F.min_by(F.struct("response_id", *S.AUDIO, "ord"), F.col("ord")).alias("r")
    ).select("song_id", "r.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, keep=lambda o, n: o["ord"] <= n["ord"])

    run_available(_start(first, out_dir, "songs", handle))
    run_available(q1)
    return table


def stream_audio_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per song with its first landed audio record, over a stream of audio responses."""
    table = run_audio_ingest(spark, tables_dir, new_run_dir(spark, "stream_audio_ingest"))
    return table.latest().select("song_id", "response_id", *S.AUDIO)


# Match ledger from search responses -------------------------------------------
def run_match_ledger(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> KeyedTable:
    """Keep each query's best hit from its largest-response_id valid response;
    a response older than one already seen for the query changes nothing."""
    table = KeyedTable(spark, os.path.join(out_dir, "ledger_updates"), LEDGER_DDL + ", response_id bigint", ["artist", "album"])
    checked = P.check_search(read_stream(spark, tables_dir, "search_responses", max_files))
    q1 = (
        checked.where(~F.col("valid")).drop("payload").writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoints", "search_quarantine"))
        .option("path", os.path.join(out_dir, "search_quarantine")).trigger(availableNow=True).start()
    )
    latest = L.latest_hits(checked)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = L.best_of_latest(batch, F.col("latest.response_id").alias("response_id"))
        table.upsert(rows, batch_id, keep=lambda o, n: o["response_id"] > n["response_id"])

    run_available(_start(latest, out_dir, "ledger", handle))
    run_available(q1)
    return table


def stream_match_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match ledger of the clean chart albums, kept current over a stream of search responses."""
    table = run_match_ledger(spark, tables_dir, new_run_dir(spark, "stream_match_ledger"))
    charts = AlbumBuild(spark, tables_dir).clean_charts.select("artist", "album")
    return charts.join(table.latest().drop("response_id"), ["artist", "album"], "left").select(*S.LEDGER_COLUMNS)


# Lyrics coverage --------------------------------------------------------------
COVERAGE_DDL = "album_id string, last_id bigint, status int, kept bigint"


def run_lyrics_coverage(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> KeyedTable:
    """Per album: status of its largest-response_id response and kept tracks of
    its largest-response_id valid response."""
    table = KeyedTable(spark, os.path.join(out_dir, "lyrics_stats"), COVERAGE_DDL + ", valid_id bigint", ["album_id"])
    checked = P.check_lyrics(read_stream(spark, tables_dir, "lyrics_responses", max_files))
    tracks = F.col("payload.tracks")
    kept = F.size(F.filter(tracks, lambda t: (F.coalesce(t["song"]["lyrics"], F.lit("")) != "")
                           | (F.coalesce(t["song"]["lyrics_state"], F.lit("")) == "complete")))
    per = checked.groupBy("album_id").agg(
        F.max_by(F.struct("response_id", "status"), F.col("response_id")).alias("last"),
        F.max_by(F.struct(F.col("response_id").alias("id"), kept.cast("bigint").alias("kept")),
                 F.when(F.col("valid"), F.col("response_id"))).alias("ok"),
    ).select(
        "album_id", F.col("last.response_id").alias("last_id"), F.col("last.status").alias("status"),
        F.col("ok.kept").alias("kept"), F.col("ok.id").alias("valid_id"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    run_available(_start(per, out_dir, "lyrics_stats", handle))
    return table


def stream_lyrics_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lyrics coverage of the well-matched albums, kept current over a stream of lyrics responses."""
    table = run_lyrics_coverage(spark, tables_dir, new_run_dir(spark, "stream_lyrics_coverage"))
    albums = AlbumBuild(spark, tables_dir).lyrics_albums.select("album_id")
    stats = table.latest()
    return albums.join(stats, "album_id", "left").select(
        "album_id", F.col("last_id").isNotNull().alias("looked_up"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"), F.col("status").cast("int").alias("status"),
    )
