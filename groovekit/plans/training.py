"""Jobs that learn from the training sets and apply what was learned."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from dataclasses import asdict
from functools import cached_property, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit.config import new_run_dir, work_root
from groovekit.functions.keys import artist_key
from groovekit.operators import models as M
from groovekit.operators.boosting import BoostedTrees, Boosting, fit_boosted, scored
from groovekit.plans.build import MIN_VOTES, AlbumBuild, latest_lines
from groovekit.plans.jobs import labelled_split, report, score_report, written
from groovekit.sources.datasets import LYRICS_LAYOUT, write_dataset
from groovekit.sources.tables import finished_copy


# Boosted trees --------------------------------------------------------------
def boosted_model(build: AlbumBuild, how: Boosting = Boosting()) -> tuple[BoostedTrees, DataFrame]:
    """The saved boosted trees of a build's aggregated layout, and its test side.

    A model is kept under a digest of its settings, feature names and training rows.  So all jobs
    on the same rows share one fit, and other rows never get its model.
    """
    spark, root = build.spark, work_root(build.spark)
    rows = M.split_sides(build.dataset_aggregated.where(F.col("rating").isNotNull())).checkpoint()
    train, test = (rows.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    content = F.sum(F.xxhash64("album_id", "feature", "rating").cast("decimal(38,0)")).cast("string")
    known = [asdict(how), build.dataset_aggregated_names, list(train.agg(F.count("*"), content).first())]
    digest = hashlib.sha256(json.dumps(known, sort_keys=True).encode()).hexdigest()
    path = os.path.join(root, "groovekit-models", f"boosted-{digest[:32]}")
    if finished_copy(spark, path) is None:
        fit_boosted(train, how).save(spark, os.path.join(path, uuid.uuid4().hex[:12]))
    return BoostedTrees.load(spark, finished_copy(spark, path)), test


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (depth 5, rate 0.1, 200 rounds, six classes) on the aggregated layout; predicted
    class and a score per class of the test albums.  Larger scores mean likelier classes."""
    model, test = boosted_model(AlbumBuild(spark, tables_dir))
    run = new_run_dir(spark, "boosted_predictions")
    preds = written(scored(model, test, ["album_id", "rating"]), spark, "predictions", run=run)
    score_report(preds, run)
    return preds


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named features of the aggregated layout, ranked by their share of the boosted trees' gain."""
    build = AlbumBuild(spark, tables_dir)
    model, _ = boosted_model(build)
    best = sorted(model.importance(build.dataset_aggregated_names), key=lambda row: (-row[1], row[0]))
    rows = [(name, share, place) for place, (name, share) in enumerate(best, 1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


class UnratedBuild(AlbumBuild):
    """The build of the chart albums whose votes are too few for the training set of ``rated``.  It
    has that set's genre flags, and shares its searches and clean tracks."""

    def __init__(self, rated: AlbumBuild):
        super().__init__(rated.spark, rated.tables_dir)
        self.maps, self.vocabulary = rated.maps, rated.vocabulary
        self.best_hits, self.stored_listings = rated.best_hits, rated.stored_listings
        self.stored_clean_tracks = rated.stored_clean_tracks

    @cached_property
    def latest_lines(self) -> DataFrame:
        return latest_lines(self.chart_entries, min_votes=0, max_votes=MIN_VOTES - 1)


def predict_unrated_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating classes that the saved boosted trees predict for catalogue albums outside the training
    set, whose chart rating rests on too few votes."""
    rated = AlbumBuild(spark, tables_dir)
    rated.best_hits = rated.best_hits.checkpoint()
    model, _ = boosted_model(rated)
    new = UnratedBuild(rated)
    names = new._album_rows.select("album_id", "artist", "album").join(rated._album_rows.select("album_id"), "album_id", "left_anti")
    rows = new.dataset_aggregated.select("album_id", "feature").join(names, "album_id")
    return written(scored(model, rows, ["album_id", "artist", "album"]), spark, "predictions")


# Lyrics beside audio --------------------------------------------------------
def _lyrics_dataset(build: AlbumBuild) -> DataFrame:
    texts = F.array_sort(F.collect_list(F.struct("track_pos", "lyrics")))
    albums = build.lyrics_corpus.where(F.col("lyrics") != "").groupBy(F.col("spotify_id").alias("album_id")).agg(texts.alias("texts"))
    return build.dataset_flat.join(albums, "album_id", "left").select(
        "album_id", "feature", F.array_join("texts.lyrics", "\n").alias("lyrics"),
        F.coalesce(F.size("texts"), F.lit(0)).alias("n_lyrics"), "rating")


def lyrics_rating_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat training set with each album's lyrics: its tracks' texts in track order, joined by
    newlines, and their number.  Albums without lyrics stay, with a null text."""
    build = AlbumBuild(spark, tables_dir)
    build.best_hits = build.best_hits.checkpoint()  # the albums with audio and those with lyrics both come from it
    out = write_dataset(_lyrics_dataset(build), build.dataset_flat_names, new_run_dir(spark, "lyrics_dataset"), LYRICS_LAYOUT)
    return spark.read.parquet(os.path.join(out, "parquet"))


VOCABULARY = 5_000  # words learned from the training lyrics, most frequent first
LEAST_ALBUMS = 5  # that a word must be in


def lyrics_classifier(with_lyrics: bool, l2: float = 0.05) -> Pipeline:
    """A linear classifier of rating classes on ``features``, and on the words of ``lyrics`` if wanted.

    Words weigh more the fewer training albums use them.  A text counts by its mix of words and not by
    its length, and one without known words, or none at all, adds nothing.
    """
    learn = LogisticRegression(family="multinomial", maxIter=100, regParam=l2)
    if not with_lyrics:
        return Pipeline(stages=[learn])
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{M}]+(?:['’][\p{L}\p{M}]+)*", gaps=False),
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=VOCABULARY, minDF=LEAST_ALBUMS),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="mix"),
        VectorAssembler(inputCols=["features", "mix"], outputCol="both"),
        learn.copy({learn.featuresCol: "both"}),
    ])


def fit_lyrics_and_audio(train: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """The classifier on lyrics and audio, and the same on audio alone."""
    return lyrics_classifier(True).fit(train), lyrics_classifier(False).fit(train)


def train_lyrics_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating classes predicted for the test albums from lyrics and audio together, and from audio
    alone.  Saves both models and reports their accuracy, which shows what the lyrics add."""
    rows = lyrics_rating_dataset(spark, tables_dir).withColumn("text", F.coalesce("lyrics", F.lit("")))
    train, test = labelled_split(rows)
    run = new_run_dir(spark, "lyrics_audio")
    out = test.select("album_id", "rating", "features", "text")
    for name, model in zip(("predicted", "predicted_audio"), fit_lyrics_and_audio(train)):
        model.save(os.path.join(run, f"model_{name}"))
        found = model.transform(out)
        out = found.select(*out.columns, F.col("prediction").cast("int").alias(name))
    preds = written(out.select("album_id", "rating", "predicted", "predicted_audio"), spark, "predictions", run=run)
    for name in ("predicted", "predicted_audio"):
        report(M.accuracy(preds.select("rating", F.col(name).alias("predicted"))), run, f"accuracy_{name}")
    return preds


# Layouts compared -----------------------------------------------------------
FOLDS = 5


def artist_folds(albums: DataFrame) -> DataFrame:
    """``album_id`` and its ``fold``, which depends only on the match key of the artist.  So no artist is in
    two folds, under whatever spelling."""
    place = M.unit_hash(M.SEED, artist_key(F.col("artist")), salt="fold")
    return albums.select("album_id", F.floor(place * FOLDS).cast("int").alias("fold"))


def classes_from_other_folds(rows: DataFrame, name: str) -> DataFrame:
    """``album_id`` and the class, as ``name``, that a classifier fitted on the other folds gives it.

    ``rows`` have a ``fold`` beside their features and label.  An album with several rows gets the class
    with the highest mean probability.  Where the other folds are empty the class is null.
    """
    def judged(fold: int) -> DataFrame:
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if train.isEmpty():
            return test.select("album_id", F.lit(None).cast("int").alias(name)).distinct()
        found = M.feedforward(iters=50).fit(train).transform(test)
        mean = F.array(*[F.avg(F.col("p")[k]) for k in range(M.NUM_CLASSES)])
        chances = found.select("album_id", vector_to_array("probability").alias("p")).groupBy("album_id").agg(mean.alias("p"))
        return chances.select("album_id", (F.array_position("p", F.array_max("p")) - 1).cast("int").alias(name))

    with ThreadPool(FOLDS) as pool:
        return reduce(DataFrame.union, pool.map(inheritable_thread_target(rows.sparkSession)(judged), range(FOLDS)))


def compare_training_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating classes predicted from each training layout by the same classifier, always for artists that it
    has not seen.  Reports the accuracy of every layout, per fold and overall."""
    build = AlbumBuild(spark, tables_dir)
    folds = artist_folds(build._album_rows).checkpoint()
    out = build.album_features.where(F.col("rating").isNotNull()).select("album_id", "rating").join(folds, "album_id")
    names = []
    for layout in ("flat", "aggregated", "single"):
        rows = M.labelled(getattr(build, f"dataset_{layout}")).join(folds, "album_id").select("album_id", "fold", "features", "label")
        names.append(f"predicted_{layout}")
        out = out.join(classes_from_other_folds(rows.checkpoint(), names[-1]), "album_id")
    run = new_run_dir(spark, "layouts_compared")
    preds = written(out.select("album_id", "fold", "rating", *names), spark, "predictions", run=run)
    shares = [F.avg((F.col(n) == F.col("rating")).cast("double")).alias(n.replace("predicted", "accuracy")) for n in names]
    report(preds.rollup("fold").agg(F.count("*").alias("albums"), *shares), run, "accuracy")  # without a fold: overall
    return preds
