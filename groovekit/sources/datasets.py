"""Training-set sinks and scans, and the per-album lyrics documents.

A written layout is a folder holding ``parquet/`` (album_id, feature, rating),
``csv/`` (the feature array as JSON text) and ``names/`` (one line: the JSON
list of feature names).  Reading checks every row's width against the names
with one aggregate, so a mismatched row fails the read instead of a model.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS = ("flatten", "agg_flatten", "single")
LYRICS_LAYOUT = "lyrics"  # the flat layout with the album's lyrics beside it; Parquet only


def write_dataset(df: DataFrame, names: list[str], path: str, layout: str, mode: str = "error") -> str:
    """Write one layout as Parquet, CSV and a JSON list of names; returns its folder."""
    if layout not in (*LAYOUTS, LYRICS_LAYOUT):
        raise ValueError(f"unknown layout {layout!r}")
    base = os.path.join(path, layout)
    wmode = "errorifexists" if mode == "error" else mode
    df.write.mode(wmode).parquet(os.path.join(base, "parquet"))
    spark = df.sparkSession
    if layout != LYRICS_LAYOUT:
        # The CSV copy is made from the written Parquet, so the build runs once.
        written = spark.read.parquet(os.path.join(base, "parquet"))
        (
            written.withColumn("feature", F.to_json(F.col("feature")))
            .write.mode(wmode).option("header", True).option("escape", '"').csv(os.path.join(base, "csv"))
        )
    spark.createDataFrame([(json.dumps(names),)], "value string").coalesce(1).write.mode(wmode).text(
        os.path.join(base, "names")
    )
    return base


class WidthMismatch(ValueError):
    """A training row's feature length differs from the number of names."""


def read_names(spark: SparkSession, base: str) -> list[str]:
    lines = spark.read.text(os.path.join(base, "names")).collect()
    return json.loads(lines[0]["value"]) if lines else []


def read_dataset(spark: SparkSession, path: str, layout: str) -> tuple[DataFrame, list[str]]:
    """Load a written layout and its names; fails if any row's width differs."""
    base = os.path.join(path, layout)
    names = read_names(spark, base)
    df = spark.read.parquet(os.path.join(base, "parquet"))
    bad = df.agg(F.count_if(F.size("feature") != len(names)).alias("bad")).collect()[0]["bad"]
    if bad:
        raise WidthMismatch(f"{bad} rows of {layout} do not have {len(names)} features")
    return df, names


def dataset_shape(df: DataFrame, names: list[str], layout: str) -> DataFrame:
    """One row: layout, rows, width, names and distinct non-null labels."""
    return df.agg(
        F.lit(layout).alias("layout"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max(F.size("feature")), F.lit(len(names))).cast("int").alias("width"),
        F.lit(len(names)).cast("int").alias("names"),
        F.count_distinct("rating").cast("int").alias("classes"),
    )


def album_lyrics_documents(corpus: DataFrame, albums: DataFrame) -> DataFrame:
    """One nested document per album with at least one kept track, tracks in
    their order in the lyrics response."""
    tracks = corpus.groupBy("spotify_id").agg(
        F.first("genius_id").alias("genius_id"),
        F.array_sort(F.collect_list(F.struct(
            F.col("track_pos").alias("pos"), "song_id", "song_name", "song_number", "lyrics", "lyrics_state",
            "language",
        ))).alias("_tracks"),
    )
    names = albums.select(
        F.col("album_id").alias("spotify_id"), F.col("lookup_artist").alias("artist_name"),
        F.col("lookup_album").alias("album_name"),
    )
    return tracks.join(names, "spotify_id").select(
        "spotify_id", "genius_id", "artist_name", "album_name",
        F.transform("_tracks", lambda t: t.dropFields("pos")).alias("tracks"),
    )
