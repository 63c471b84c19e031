"""The flat training set, kept up to date by reading newly landed rows only.

Each refresh reduces its new rows to one per key: the last chart line and the best search hit of an
album, the first listing and the first audio record of a song.  It keeps them as files of its own
beside those of earlier refreshes, so old responses are never parsed again and nothing is rewritten.
The new keys tell which catalogue albums can have changed.  Only those are built again, from the
reduced rows of all refreshes; the others are taken over from the last snapshot.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.config import new_run_dir
from groovekit.functions import rules as R
from groovekit.operators import genres as G
from groovekit.operators import linkage as L
from groovekit.operators import sequences as Q
from groovekit.operators.dedupe import drop_incomplete, keep_one
from groovekit.plans.build import MAX_PAGE, AlbumBuild, complete_line
from groovekit.sources import payloads as P
from groovekit.sources.datasets import write_dataset
from groovekit.sources.tables import target_exists, write_table

PAIR = ["artist", "album"]
PARTS = ["rating", "decade", "genres", "audio"]  # what a training row is made of; flags follow from the genres

# Rows landed before this instant make the first training set of ``refresh_rating_dataset``.
FIRST_UNTIL = "2023-07-01 00:00:00"


class Landed(NamedTuple):
    """Newly landed rows, in the columns of their tables.  Rows that landed before do no harm."""

    charts: DataFrame
    searches: DataFrame
    tracks: DataFrame
    audio: DataFrame

    def reduced(self) -> dict[str, DataFrame]:
        """One row per key, enough to find the right row of each key among all refreshes."""
        lines = self.charts.where((F.col("page") <= MAX_PAGE) & complete_line())
        hits = L.best_of_latest(L.latest_hits(P.check_search(self.searches)), F.col("latest.response_id").alias("response_id"))
        listings = P.ingest_tracks(P.check_tracks(self.tracks, dedupe=False))
        records = P.ingest_audio(P.check_audio(self.audio, dedupe=False))
        return {
            "charts": keep_one(lines, PAIR, ["entry_id"], keep="last"),
            "hits": hits,
            "listings": keep_one(listings, ["song_id"], ["ord"]),
            "records": keep_one(drop_incomplete(records), ["song_id"], ["ord"]),
        }


class ReducedBuild(AlbumBuild):
    """The build over reduced rows, of all albums or of ``albums`` (a table of ``album_id``) only."""

    def __init__(self, spark: SparkSession, maps: dict, rows: dict[str, DataFrame], albums: DataFrame | None):
        super().__init__(spark, "")
        self.maps = maps
        charts, hits, listings, records = (rows[name] for name in ("charts", "hits", "listings", "records"))
        if albums is not None:
            pairs = hits.join(albums, "album_id", "left_semi").select(*PAIR).distinct().checkpoint()
            charts, hits = (df.join(pairs, PAIR, "left_semi") for df in (charts, hits))
            songs = listings.join(albums, "album_id", "left_semi").select("song_id").distinct().checkpoint()
            listings, records = (df.join(songs, "song_id", "left_semi") for df in (listings, records))
        hits = keep_one(hits, PAIR, ["response_id"], keep="last")
        listings = keep_one(listings, ["song_id"], ["ord"])
        if albums is not None:  # a title or song may have moved to another album
            hits, listings = (df.join(albums, "album_id", "left_semi") for df in (hits, listings))
        self.chart_entries, self.best_hits = charts, hits
        self.first_listings, self.audio = listings, records

    @cached_property
    def album_parts(self) -> DataFrame:
        """Per album: rating class, decade, genres and the 208 audio values."""
        albums = self._album_rows.select(
            "album_id", R.rating_class(F.col("rating")).alias("rating"), R.decade(F.col("date")).alias("decade"), "genres")
        return albums.join(self.sequences().select("album_id", Q.flat_values(F.col("seq")).alias("audio")), "album_id")


def flat_layout(parts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Rows of the flat layout, with one flag per genre of the vocabulary."""
    flags = F.transform(G.multi_hot(F.col("genres"), vocabulary), lambda x: x.cast("double"))
    return parts.select("album_id", F.concat("audio", F.array("decade"), flags).alias("feature"), "rating")


class RatingSnapshots:
    """Snapshots of the flat training set under ``path``, each made by one refresh.

    A refresh writes to a folder of its own and is entered in the list of snapshots at its end, so a
    stopped one leaves the last snapshot in place and can simply be run again.
    """

    def __init__(self, spark: SparkSession, path: str, maps: dict):
        self.spark, self.path, self.maps = spark, path, maps
        self.list = os.path.join(path, "snapshots")

    def last(self) -> dict | None:
        """The newest snapshot: its number, the folders of all refreshes up to it, and its genre maps."""
        if not target_exists(self.spark, self.list):
            return None
        return max((json.loads(r.value) for r in self.spark.read.text(self.list).collect()), key=lambda s: s["number"])

    def read(self, folders: list[str], name: str) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.path, f, name) for f in folders])

    def touched(self, new: str, rows: dict[str, DataFrame]) -> DataFrame:
        """Albums that the rows of the newest folder can have changed: those that its titles and songs
        belong to now or belonged to before."""
        pairs = self.read([new], "charts").select(*PAIR).union(self.read([new], "hits").select(*PAIR)).distinct()
        songs = self.read([new], "listings").select("song_id").union(self.read([new], "records").select("song_id")).distinct()
        titles = rows["hits"].join(pairs, PAIR, "left_semi").select("album_id")
        return titles.union(rows["listings"].join(songs, "song_id", "left_semi").select("album_id")).dropna().distinct()

    def refresh(self, landed: Landed) -> DataFrame:
        """Brings the training set up to date and writes it as a new snapshot.

        Returns one row per album of the new or the last snapshot: ``album_id``, ``change`` (new,
        removed, changed or unchanged), ``feature`` and ``rating``; the last two are null for a removed one.
        """
        last = self.last()
        number = last["number"] + 1 if last else 0
        run = f"refresh-{number}-{uuid.uuid4().hex[:12]}"
        base, folders = os.path.join(self.path, run), [*(last["folders"] if last else []), run]
        for name, new in landed.reduced().items():
            write_table(new, os.path.join(base, name))
        rows = {name: self.read(folders, name) for name in ("charts", "hits", "listings", "records")}
        if last is None:
            write_table(ReducedBuild(self.spark, self.maps, rows, None).album_parts, os.path.join(base, "parts"))
            changes = self.read([run], "parts").select("album_id", F.lit("new").alias("change"))
        else:
            before = self.read(last["folders"][-1:], "parts")
            albums = self.touched(run, rows)
            if last["maps"] != self.maps:  # other genre rules can change any album
                albums = albums.union(before.select("album_id")).distinct()
            write_table(albums, os.path.join(base, "rebuilt"))
            albums = self.read([run], "rebuilt")
            made = ReducedBuild(self.spark, self.maps, rows, albums).album_parts.checkpoint()
            kept = before.join(albums, "album_id", "left_anti")
            write_table(kept.unionByName(made), os.path.join(base, "parts"))
            old = before.join(albums, "album_id", "left_semi").select("album_id", F.struct(*PARTS).alias("old"))
            both = old.join(made.select("album_id", F.struct(*PARTS).alias("new")), "album_id", "full")
            change = (
                F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed")
                .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed"))
            changes = both.select("album_id", change.alias("change"))
        write_table(changes, os.path.join(base, "changes"))
        parts = self.read([run], "parts")
        vocabulary = G.vocabulary(parts, "genres")
        write_dataset(flat_layout(parts, vocabulary), Q.flat_names() + ["decade"] + vocabulary, base, "flatten")
        entry = json.dumps({"number": number, "folders": folders, "maps": self.maps})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode("append").text(self.list)
        return self.read([run], "flatten/parquet").join(self.read([run], "changes"), "album_id", "full").select(
            "album_id", F.coalesce("change", F.lit("unchanged")).alias("change"), "feature", "rating")


def landed_between(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> Landed:
    """Rows of the landed tables scraped or requested from ``start`` on and before ``end`` (UTC)."""
    build = AlbumBuild(spark, tables_dir)
    tables = [build.chart_entries, build.search_responses, build._landed("track_responses"), build._landed("audio_responses")]
    for k, column in enumerate(["scraped_at", *["requested_at"] * 3]):
        for bound, after in ((start, True), (end, False)):
            if bound is not None:
                instant = F.lit(bound + "+00:00").cast("timestamp")
                tables[k] = tables[k].where(F.col(column) >= instant if after else F.col(column) < instant)
    return Landed(*tables)


def refresh_rating_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training set of the rows landed before July 2023, refreshed with the later ones: what
    changed per album, and its row in the refreshed set."""
    snapshots = RatingSnapshots(spark, new_run_dir(spark, "rating_snapshots"), AlbumBuild(spark, tables_dir).maps)
    snapshots.refresh(landed_between(spark, tables_dir, end=FIRST_UNTIL))
    return snapshots.refresh(landed_between(spark, tables_dir, start=FIRST_UNTIL))
