"""The build with every stage written: a resumable end-to-end run.

``StoredBuild`` writes each stage once to a folder and reads it back, which
cuts the lineage at every stage (a lost executor recomputes from the last
written stage, not from the landed responses) and lets a stopped run resume:
a stage whose folder holds a finished write is read instead of recomputed.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from groovekit.plans.build import AlbumBuild
from groovekit.sources import payloads as P
from groovekit.sources.datasets import write_dataset
from groovekit.sources.tables import write_table


def _finished(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class StoredBuild(AlbumBuild):
    """``AlbumBuild`` whose stages are written under ``store_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str, **kw):
        super().__init__(spark, tables_dir, **kw)
        self.store_dir = store_dir

    def _stored(self, name: str, make, order_by: list | None = None) -> DataFrame:
        path = os.path.join(self.store_dir, name)
        if not _finished(self.spark, path):
            write_table(make(), path, mode="overwrite", order_by=order_by)
        return self.spark.read.parquet(path)

    def _quarantined(self, name: str, checked: DataFrame) -> None:
        path = os.path.join(self.store_dir, "quarantine", name)
        if not _finished(self.spark, path):
            write_table(P.quarantine(checked), path, mode="overwrite")

    @cached_property
    def raw_charts(self) -> DataFrame:
        return self._stored("raw_charts", lambda: AlbumBuild.raw_charts.func(self), order_by=["rank"])

    @cached_property
    def clean_charts(self) -> DataFrame:
        return self._stored("clean_charts", lambda: AlbumBuild.clean_charts.func(self), order_by=["date", "ord"])

    @cached_property
    def ledger(self) -> DataFrame:
        self._quarantined("search", self.checked_search)
        return self._stored("ledger", lambda: AlbumBuild.ledger.func(self))

    @cached_property
    def tracks(self) -> DataFrame:
        self._quarantined("tracks", self.checked_tracks)
        return self._stored("tracks", lambda: AlbumBuild.tracks.func(self).dropDuplicates(["ord"]))

    @cached_property
    def stored_listings(self) -> DataFrame:
        """They come from the written tracks and need no checkpoint."""
        return self.first_listings

    @cached_property
    def audio(self) -> DataFrame:
        self._quarantined("audio", self.checked_audio)
        return self._stored("audio", lambda: AlbumBuild.audio.func(self).dropDuplicates(["ord"]))

    @cached_property
    def clean_tracks(self) -> DataFrame:
        return self._stored("clean_tracks", lambda: AlbumBuild.clean_tracks.func(self),
                            order_by=["album_id", "song_number"])

    @cached_property
    def clean_albums(self) -> DataFrame:
        return self._stored("clean_albums", lambda: AlbumBuild.clean_albums.func(self))

    @cached_property
    def stored_clean_tracks(self) -> DataFrame:
        """Clean tracks are already a written stage here."""
        return self.clean_tracks

    @cached_property
    def feature_albums(self) -> DataFrame:
        """The written clean albums stage with its chart rows."""
        return self.clean_albums.join(self.clean_charts, ["artist", "album"])

    @cached_property
    def vocabulary(self) -> list[str]:
        path = os.path.join(self.store_dir, "album_features_names")
        if _finished(self.spark, path):
            return json.loads(self.spark.read.text(path).collect()[0]["value"])
        vocab = AlbumBuild.vocabulary.func(self)
        self.spark.createDataFrame([(json.dumps(vocab),)], "value string").coalesce(1).write.mode(
            "overwrite").text(path)
        return vocab

    @cached_property
    def album_features(self) -> DataFrame:
        vocab = self.vocabulary
        del vocab
        return self._stored("album_features", lambda: AlbumBuild.album_features.func(self))

    @cached_property
    def track_features(self) -> DataFrame:
        return self._stored("track_features", lambda: AlbumBuild.track_features.func(self),
                            order_by=["album_id", "slot"])

    def write_layouts(self, layouts: tuple[str, ...] = ("flatten",)) -> str:
        """Write the requested dataset layouts with their names; returns the folder."""
        out = os.path.join(self.store_dir, "datasets")
        parts = {
            "flatten": (lambda: self.dataset_flat, lambda: self.dataset_flat_names),
            "agg_flatten": (lambda: self.dataset_aggregated, lambda: self.dataset_aggregated_names),
            "single": (lambda: self.dataset_single, lambda: self.dataset_single_names),
        }
        for layout in layouts:
            if not _finished(self.spark, os.path.join(out, layout, "names")):
                df, names = parts[layout]
                write_dataset(df(), names(), out, layout, mode="overwrite")
        return out
