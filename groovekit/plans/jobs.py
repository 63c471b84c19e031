"""Jobs over a folder of landed tables: ``job(spark, tables_dir) -> DataFrame``.

Each job returns the rows of one stage or report, in that stage's columns.
Jobs whose purpose is a written table (snapshots, quarantine tables, work
tables, exports) write it to a fresh folder under the session's work folder
and return the rows read back from it.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovekit import schemas as S
from groovekit.config import new_run_dir, work_root
from groovekit.functions import keys as K
from groovekit.operators import genres as G
from groovekit.operators import linkage as L
from groovekit.operators import models as M
from groovekit.operators.dedupe import keep_one
from groovekit.operators.ranking import batches, position
from groovekit.plans.build import LOOKUP_SCORE, AlbumBuild
from groovekit.plans.stored import StoredBuild
from groovekit.sources import payloads as P
from groovekit.sources.datasets import LAYOUTS, album_lyrics_documents, dataset_shape, read_dataset, write_dataset
from groovekit.sources.tables import check_columns, read_csv, write_csv, write_table

# Search responses landed before this instant form the first ledger of a restart.
RESUME_CUTOFF = "2023-07-01 00:00:00"

log = logging.getLogger(__name__)


def written(df: DataFrame, spark: SparkSession, name: str, order_by: list | None = None,
             run: str | None = None) -> DataFrame:
    path = os.path.join(run or new_run_dir(spark, name), name)
    write_table(df, path, mode="error", order_by=order_by)
    return spark.read.parquet(path)


def report(table: DataFrame, run: str, name: str) -> DataFrame:
    """Write a small report table (one row or a fixed grid) beside a job's
    output and log its rows; the table is bounded, so logging it is cheap."""
    out = written(table, table.sparkSession, name, run=run)
    log.info("%s: %s", name, [r.asDict() for r in out.collect()])
    return out


def score_report(preds: DataFrame, run: str) -> None:
    """Test accuracy and the 6 x 6 confusion matrix of written predictions."""
    report(M.accuracy(preds), run, "accuracy")
    report(M.confusion(preds), run, "confusion")


# Charts ---------------------------------------------------------------------
def ingest_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw charts of 1980-1990, language 'en', pages 1-25, in chart order."""
    raw = AlbumBuild(spark, tables_dir).raw_charts
    check_columns(raw.columns, [f.name for f in S.RAW_CHARTS.fields] + ["rank"], "same_set")
    out = written(raw, spark, "raw_charts", order_by=["rank"])
    return out.select("ord", "chart_year", "artist", "album", "date", "rating", "ratings_number", "genres", "rank")


def clean_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per (artist, album): date, votes and mapped genres."""
    charts = AlbumBuild(spark, tables_dir).clean_charts
    return written(charts, spark, "clean_charts", order_by=["date", "ord"]).select(
        *[f.name for f in S.CLEAN_CHARTS.fields]
    )


def staged_genre_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw tag resolved through the before, main and after stages."""
    b = AlbumBuild(spark, tables_dir)
    tags = (
        b.chart_entries.select(F.explode(G.split_tags(F.col("genres"))).alias("tag"))
        .where(F.col("tag") != "").distinct()
    )
    return tags.select("tag", G.map_genres(F.array(F.col("tag")), b.maps, staged=True).alias("mapped"))


def album_match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The album-title linkage key of every distinct chart title."""
    b = AlbumBuild(spark, tables_dir)
    albums = b.chart_entries.select("album").where(F.col("album").isNotNull()).distinct()
    return albums.select("album", K.album_key(F.col("album")).alias("album_key"))


def artist_match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias and linkage key of every distinct chart artist credit."""
    b = AlbumBuild(spark, tables_dir)
    artists = b.chart_entries.select("artist").where(F.col("artist").isNotNull()).distinct()
    return artists.select(
        "artist", K.artist_alias(F.col("artist")).alias("artist_alias"), K.artist_key(F.col("artist")).alias("artist_key")
    )


def charts_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean charts written as headered CSV and read back with declared types."""
    charts = AlbumBuild(spark, tables_dir).clean_charts
    path = os.path.join(new_run_dir(spark, "charts_csv"), "charts.csv")
    write_csv(charts, path, mode="error", order_by=["date", "ord"])
    return read_csv(spark, path, S.CLEAN_CHARTS, contract="ordered")


# Payloads -------------------------------------------------------------------
def _checked_once(checked: DataFrame, spark: SparkSession, run: str) -> DataFrame:
    """Writes the checks, so that bodies are parsed once, and the quarantine of the invalid ones.
    The body is kept for those only."""
    checks = written(checked.withColumn("body", F.when(~F.col("valid"), F.col("body"))), spark, "checks", run=run)
    write_table(P.quarantine(checks), os.path.join(run, "quarantine"))
    return checks


def _validation(checked: DataFrame, spark: SparkSession, name: str, cols: list[str]) -> DataFrame:
    return _checked_once(checked.drop("payload"), spark, new_run_dir(spark, name)).select(*cols)


def validate_search_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check of every search response; invalid ones are quarantined."""
    b = AlbumBuild(spark, tables_dir)
    return _validation(b.checked_search, spark, "search", ["response_id", "valid", "reason", "n_items"])


def validate_track_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check of every distinct album-track response; invalid ones are quarantined."""
    b = AlbumBuild(spark, tables_dir)
    return _validation(b.checked_tracks, spark, "tracks", ["response_id", "valid", "reason", "n_albums"]).dropDuplicates(["response_id"])


def validate_audio_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check of every distinct audio response; invalid ones are quarantined."""
    b = AlbumBuild(spark, tables_dir)
    return _validation(b.checked_audio, spark, "audio", ["response_id", "valid", "reason", "n_features"]).dropDuplicates(["response_id"])


def validate_lyrics_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check of every lyrics response; invalid ones are quarantined."""
    b = AlbumBuild(spark, tables_dir)
    return _validation(b.checked_lyrics, spark, "lyrics", ["response_id", "album_id", "valid", "reason", "n_tracks"])


def ingest_album_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track listing of the valid album-track responses (appended to the tracks table)."""
    b = AlbumBuild(spark, tables_dir)
    run = new_run_dir(spark, "tracks")
    rows = P.ingest_tracks(_checked_once(b.checked_tracks, spark, run)).dropDuplicates(["ord"])
    write_table(rows, os.path.join(run, "tracks"), mode="append")
    return spark.read.parquet(os.path.join(run, "tracks")).select(*S.TRACKS)


def ingest_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per audio record of the valid audio responses (appended to the audio table)."""
    b = AlbumBuild(spark, tables_dir)
    run = new_run_dir(spark, "audio")
    rows = P.ingest_audio(_checked_once(b.checked_audio, spark, run)).dropDuplicates(["ord"])
    write_table(rows, os.path.join(run, "audio"), mode="append")
    return spark.read.parquet(os.path.join(run, "audio")).select(*S.AUDIO_TABLE)


def search_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of each query's latest valid search response, queries without hits kept."""
    return P.search_candidates(AlbumBuild(spark, tables_dir).checked_search)


def candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four match flags and the 0-4 score of every search hit."""
    return L.candidate_scores(P.search_candidates(AlbumBuild(spark, tables_dir).checked_search))


# Linkage --------------------------------------------------------------------
def match_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match ledger: each clean chart album's best hit and score, written as a new snapshot."""
    b = AlbumBuild(spark, tables_dir)
    run = new_run_dir(spark, "ledger")
    ledger = written(b.ledger_rows(), spark, "ledger", run=run)
    report(L.ledger_counts(ledger), run, "ledger_counts")
    return ledger.select(*S.LEDGER_COLUMNS)


def _resume(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    first_build = AlbumBuild(spark, tables_dir, search_before=RESUME_CUTOFF)
    run = new_run_dir(spark, "ledger")
    first_path = os.path.join(run, "snapshot-0")
    write_table(first_build.ledger_rows(), first_path)
    first = spark.read.parquet(first_path)
    full = AlbumBuild(spark, tables_dir)
    updated_path = os.path.join(run, "snapshot-1")
    write_table(L.update_ledger(full.clean_charts, first, L.best_matches(full.checked_search)), updated_path)
    return first, spark.read.parquet(updated_path)


def resume_album_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first ledger from responses landed before the cutoff, updated with all
    responses: settled rows keep their values, pending rows are filled."""
    _, updated = _resume(spark, tables_dir)
    return updated.select(*S.LEDGER_COLUMNS, "settled_before")


def compare_match_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each ledger row changed between the first and the updated snapshot."""
    first, updated = _resume(spark, tables_dir)
    return L.compare_snapshots(first, updated.drop("settled_before"))


def match_ledger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done (scored) and pending ledger rows of the first snapshot (responses
    landed before the cutoff) and of the updated one, as a restart reports them."""
    first, updated = _resume(spark, tables_dir)
    return (
        L.ledger_counts(first).select(F.lit("first").alias("snapshot"), "done", "pending")
        .unionByName(L.ledger_counts(updated).select(F.lit("updated").alias("snapshot"), "done", "pending"))
    )


# Tracks and albums ----------------------------------------------------------
def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 16 valid tracks per album that has at least 4."""
    ct = AlbumBuild(spark, tables_dir).clean_tracks
    return written(ct, spark, "clean_tracks", order_by=["album_id", "song_number"]).select(*S.CLEAN_TRACKS)


def clean_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-matched catalogue albums with their listed and clean track counts."""
    return written(AlbumBuild(spark, tables_dir).clean_albums, spark, "clean_albums").select(*S.CLEAN_ALBUMS)


def _pending_albums(b: AlbumBuild) -> DataFrame:
    rows = b.ledger.where((F.col("precision_match") >= LOOKUP_SCORE) & F.col("album_id").isNotNull())
    first = rows.groupBy("album_id").agg(F.min(F.struct("date", "ord")).alias("_o"))
    done = (
        b.checked_tracks.where("valid")
        .select(F.explode(F.col("payload.albums")).alias("al"))
        .select(F.col("al.id").alias("album_id")).where(F.col("album_id").isNotNull())
    )
    pending = first.join(done, "album_id", "left_anti").select("album_id", F.col("_o.date").alias("date"),
                                                             F.col("_o.ord").alias("ord"))
    return position(pending, ["date"], "ord", name="seq").select("album_id", "seq")


def pending_track_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched albums (score 2 or more) whose track listing has not landed, in chart order."""
    return _pending_albums(AlbumBuild(spark, tables_dir))


def _pending_songs(b: AlbumBuild) -> DataFrame:
    songs = b.first_listings.where(F.col("song_id").isNotNull()).select("song_id", "ord")
    done = b.audio.select("song_id").where(F.col("song_id").isNotNull())
    pending = songs.join(done, "song_id", "left_anti")
    return position(pending, [], "ord", name="seq").select("song_id", "seq")


def pending_audio_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed songs whose audio features have not landed, in listing order."""
    return _pending_songs(AlbumBuild(spark, tables_dir))


def track_lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending album lookups in request batches of 20 (written as a work table)."""
    out = batches(_pending_albums(AlbumBuild(spark, tables_dir)), "album_id", "seq", 20)
    return written(out, spark, "track_batches", order_by=["batch"]).select("batch", "ids", "n")


def audio_lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending song lookups in request batches of 100 (written as a work table)."""
    out = batches(_pending_songs(AlbumBuild(spark, tables_dir)), "song_id", "seq", 100)
    return written(out, spark, "audio_batches", order_by=["batch"]).select("batch", "ids", "n")


# Features and datasets ------------------------------------------------------
def album_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per album: rating class, decade and genre flags (the vocabulary is written as flag names)."""
    b = AlbumBuild(spark, tables_dir)
    run = new_run_dir(spark, "album_features")
    write_table(b.album_features, os.path.join(run, "album_features"))
    spark.createDataFrame([(json.dumps(b.vocabulary),)], "value string").coalesce(1).write.text(
        os.path.join(run, "flag_names"))
    return spark.read.parquet(os.path.join(run, "album_features")).select("album_id", "rating", "decade", "genre_flags")


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled audio, padded to 16 slots per album by repeating its tracks."""
    tf = AlbumBuild(spark, tables_dir).track_features
    return written(tf, spark, "track_features", order_by=["album_id", "slot"]).select(*S.TRACK_FEATURES)


def track_features_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled audio, padded to 16 slots per album with the album's mean values."""
    return AlbumBuild(spark, tables_dir).track_features_mean.select(*S.TRACK_FEATURES)


def _dataset_job(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    b = AlbumBuild(spark, tables_dir)
    df, names = {
        "flatten": (b.dataset_flat, lambda: b.dataset_flat_names),
        "agg_flatten": (b.dataset_aggregated, lambda: b.dataset_aggregated_names),
        "single": (b.dataset_single, lambda: b.dataset_single_names),
    }[layout]
    out = write_dataset(df, names(), new_run_dir(spark, "dataset"), layout)
    return spark.read.parquet(os.path.join(out, "parquet"))


def dataset_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat layout: 16 slots x 13 scaled audio values, decade and genre flags."""
    return _dataset_job(spark, tables_dir, "flatten").select("album_id", "feature", "rating")


def dataset_aggregated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregated layout: per-album means, minimums, maximums and deviations, decade and flags."""
    return _dataset_job(spark, tables_dir, "agg_flatten").select("album_id", "feature", "rating")


def dataset_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-slot layout: one vector per track slot with decade and flags; unlabelled albums dropped."""
    return _dataset_job(spark, tables_dir, "single").select("album_id", "slot", "feature", "rating")


def album_rating_dataset(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole build with every stage written; a rerun with the same
    ``store_dir`` resumes from the stages already written."""
    b = StoredBuild(spark, tables_dir, store_dir or new_run_dir(spark, "album_rating_dataset"))
    b.raw_charts
    b.track_features
    out = b.write_layouts(("flatten",))
    return spark.read.parquet(os.path.join(out, "flatten", "parquet")).select("album_id", "feature", "rating")


def read_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three layouts, read them back and report their shapes."""
    b = StoredBuild(spark, tables_dir, new_run_dir(spark, "training_sets"))
    out = b.write_layouts(LAYOUTS)
    shapes = [dataset_shape(*read_dataset(spark, out, layout), layout) for layout in LAYOUTS]
    result = shapes[0]
    for s in shapes[1:]:
        result = result.unionByName(s)
    return result


def usable_albums_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating class: labelled albums, their clean tracks and mean repaired tempo."""
    b = AlbumBuild(spark, tables_dir)
    albums = b.album_features.where(F.col("rating").isNotNull()).select("album_id", "rating")
    per_album = b.stored_clean_tracks.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tempo").alias("tempo_sum"))
    j = albums.join(per_album, "album_id", "left")
    return j.groupBy("rating").agg(
        F.count(F.lit(1)).alias("albums"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tracks"),
        F.try_divide(F.sum("tempo_sum"), F.sum("n").cast("double")).alias("mean_tempo"),
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 sides of the flat training set's albums (seed 42)."""
    return M.split_sides(AlbumBuild(spark, tables_dir).dataset_flat.select("album_id")).select("album_id", "side")


# Lyrics ---------------------------------------------------------------------
def lyrics_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and artist strings for looking up the lyrics of well-matched albums."""
    return AlbumBuild(spark, tables_dir).lyrics_albums.select("album_id", "lookup_album", "lookup_artist")


def lyrics_stats(b: AlbumBuild) -> DataFrame:
    """Kept lyric tracks per looked-up album, 0 when none."""
    looked = b.stored_lyrics_albums.join(b.lyrics_responses.select("album_id").distinct(), "album_id", "left_semi")
    kept = b.stored_lyrics_corpus.groupBy(F.col("spotify_id").alias("album_id")).agg(
        F.count(F.lit(1)).alias("number_of_fetched_lyrics"))
    return looked.join(kept, "album_id", "left").select(
        "album_id", F.col("lookup_album").alias("spotify_album"), F.col("lookup_artist").alias("spotify_artist"),
        F.coalesce("number_of_fetched_lyrics", F.lit(0)).cast("bigint").alias("number_of_fetched_lyrics"),
    )


def write_lyrics_corpus(b: AlbumBuild, out_dir: str, done: DataFrame | None = None) -> None:
    """Write the per-album lyrics documents and lyrics_stats.  Albums already in
    ``done`` (an earlier lyrics_stats) are skipped, so a restart appends only
    the albums that were not finished."""
    albums = b.stored_lyrics_albums
    if done is not None:
        albums = albums.join(done.select("album_id"), "album_id", "left_anti")
    corpus = b.stored_lyrics_corpus.join(albums.select(F.col("album_id").alias("spotify_id")), "spotify_id", "left_semi")
    write_table(album_lyrics_documents(corpus, albums), os.path.join(out_dir, "album_lyrics"), mode="append",
                fmt="json")
    stats = lyrics_stats(b).join(albums.select("album_id"), "album_id", "left_semi")
    write_table(stats, os.path.join(out_dir, "lyrics_stats"), mode="append")


def lyrics_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-track lyrics of well-matched albums from their latest valid lyrics response."""
    b = AlbumBuild(spark, tables_dir)
    run = new_run_dir(spark, "lyrics")
    write_lyrics_corpus(b, run)
    return b.stored_lyrics_corpus.select(
        "spotify_id", "genius_id", "song_id", "song_name", "song_number", "lyrics", "lyrics_state", "language"
    )


def lyrics_stats_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lyrics coverage after a restart: albums that the stopped run had finished keep their count, the
    others are looked up in the landed responses.  Those without an answer stay pending and have no row.
    Writes the updated coverage, a document per new album with lyrics, and how many albums were to do."""
    b = AlbumBuild(spark, tables_dir)
    run = new_run_dir(spark, "lyrics_resumed")
    before = keep_one(spark.read.parquet(os.path.join(tables_dir, "lyrics_stats_before.parquet")), ["album_id"], ["stat_id"])
    to_do = b.lyrics_albums.join(before, "album_id", "left_anti").checkpoint()
    report(to_do.agg(F.count(F.lit(1)).alias("to_look_up")), run, "to_do")
    answers = b.checked_lyrics.where(F.col("valid") | (F.col("status") == 404)).drop("body")
    answers = answers.join(to_do.select("album_id"), "album_id", "left_semi").checkpoint()
    corpus = P.ingest_lyrics(answers).checkpoint()
    write_table(album_lyrics_documents(corpus, to_do), os.path.join(run, "album_lyrics"), fmt="json")
    kept = corpus.groupBy(F.col("spotify_id").alias("album_id")).agg(F.count(F.lit(1)).alias("kept"))
    found = answers.select("album_id").distinct().join(kept, "album_id", "left").select(
        "album_id", F.coalesce("kept", F.lit(0)).cast("int").alias("number_of_fetched_lyrics"), F.lit(True).alias("resumed"))
    earlier = before.select("album_id", "number_of_fetched_lyrics", F.lit(False).alias("resumed"))
    return written(earlier.unionByName(found), spark, "lyrics_stats", run=run)


# Models ---------------------------------------------------------------------
def labelled_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test sides, each checkpointed to the shared checkpoint folder:
    iterative fitting then starts from written rows, not from the build's
    lineage, and a lost executor recomputes from the checkpoint."""
    work_root(df.sparkSession)
    sided = M.split_sides(M.labelled(df))
    train = sided.where(F.col("side") == "train").checkpoint(eager=True)
    test = sided.where(F.col("side") == "test").checkpoint(eager=True)
    return train, test


def train_feedforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense classifier (linear, as its layers have no activation) on the
    flat layout; predicted class of test albums."""
    b = AlbumBuild(spark, tables_dir)
    train, test = labelled_split(b.dataset_flat)
    model = M.feedforward().fit(train)
    run = new_run_dir(spark, "feedforward_predictions")
    preds = written(M.predictions(model, test, with_scores=False), spark, "predictions", run=run)
    score_report(preds, run)
    return preds


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default classifiers fitted on one split of the flat layout, with test scores."""
    b = AlbumBuild(spark, tables_dir)
    train, test = labelled_split(b.dataset_flat)
    rows = M.fit_leaderboard(train, test)
    return spark.createDataFrame(
        rows, "model string, accuracy double, balanced_accuracy double, weighted_f1 double, fit_seconds double")


def _rule_predictions(b: AlbumBuild) -> DataFrame:
    """Test albums of the aggregated layout with a fixed rule as predictor:
    the true class when the album id ends in a digit, else the next class."""
    test = M.split_sides(b.dataset_aggregated.where(F.col("rating").isNotNull())).where(F.col("side") == "test")
    digit = F.substring(F.col("album_id"), -1, 1).rlike("^[0-9]$")
    return test.select(
        "album_id", "rating",
        F.when(digit, F.col("rating")).otherwise(F.pmod(F.col("rating") + 1, F.lit(6))).cast("int").alias("predicted"),
    )


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions over the test side."""
    return M.accuracy(_rule_predictions(AlbumBuild(spark, tables_dir)))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions counted by actual and predicted class, all 36 cells."""
    return M.confusion(_rule_predictions(AlbumBuild(spark, tables_dir)))


def random_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class 3 or 4 guessed for each test album, the baseline models must beat."""
    b = AlbumBuild(spark, tables_dir)
    test = M.split_sides(b.dataset_aggregated.where(F.col("rating").isNotNull())).where(F.col("side") == "test")
    return M.random_guess(test)
