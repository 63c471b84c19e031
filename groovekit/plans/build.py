"""The album-rating build: landed tables to clean stages, features and datasets.

``AlbumBuild`` names every stage of the build as a lazy DataFrame over one
folder of landed tables.  A stage is defined once and reused by the stages
after it, so a job that asks for a late stage gets one Catalyst plan for the
whole chain.  Only two values are ever collected: the genre rule table (a
small, bounded rule set) and the genre vocabulary (one entry per genre).

Shuffles follow the keys of the data: chart lines by (artist, album),
responses by query or response id, songs by song_id and tracks by album_id.
The album-level steps (top 16, at least 4, padding, layouts) share the
album_id partitioning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from groovekit.config import work_root
from groovekit.functions import keys as K
from groovekit.functions import rules as R
from groovekit.operators import genres as G
from groovekit.operators import linkage as L
from groovekit.operators import sequences as Q
from groovekit.operators.dedupe import drop_incomplete, keep_one
from groovekit.operators.ranking import position, top_n
from groovekit.schemas import AUDIO, CLEAN_ALBUMS, LEDGER_COLUMNS
from groovekit.sources import payloads as P
from groovekit.sources.tables import read_landed

# Steps of the build and their thresholds.
MAX_PAGE = 25
MIN_VOTES = 50
MIN_TRACKS = 4
MAX_TRACKS = 16
LOOKUP_SCORE = 2
DATASET_SCORE = 3


def ingest_charts(entries: DataFrame, start_year: int | None = 1980, end_year: int | None = 1990,
                  language: str | None = "en", max_page: int = MAX_PAGE, with_rank: bool = True) -> DataFrame:
    """Scraped chart lines of the wanted years, language and pages as the raw
    charts table.  ``language=None`` keeps every language (null included).
    ``rank`` numbers rows in chart order (chart_year, then ord) from 1."""
    cond = F.col("page").between(1, max_page)
    if start_year is not None:
        cond = cond & (F.col("chart_year") >= start_year)
    if end_year is not None:
        cond = cond & (F.col("chart_year") <= end_year)
    if language is not None:
        cond = cond & (F.col("language") == language)
    df = entries.where(cond).select(
        F.col("entry_id").alias("ord"), "chart_year", "artist", "album",
        F.col("release_date").alias("date"), F.col("rym_rating").alias("rating"),
        F.col("ratings").alias("ratings_number"), "genres",
    )
    if with_rank:
        df = position(df, ["chart_year"], "ord", name="rank", start=1)
    return df


def parse_votes(c):
    """``"1,234"`` to 1234; anything that is not a whole number gives null."""
    digits = F.regexp_replace(c, ",", "")
    return F.when(digits.rlike("^[0-9]{1,18}$"), digits.cast("bigint"))


CHART_FIELDS = ["artist", "album", "release_date", "rym_rating", "ratings", "genres"]


def complete_line() -> Column:
    """Whether a chart line has every field and a release date that parses."""
    filled = R.parse_release_date(F.col("release_date")).isNotNull()
    for c in CHART_FIELDS:
        filled = filled & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    return filled


def latest_lines(entries: DataFrame, max_page: int = MAX_PAGE, min_votes: int = MIN_VOTES,
                 max_votes: int | None = None) -> DataFrame:
    """The last usable line per exact (artist, album), with its tags as scraped.

    In order: drop lines with a missing or empty field; parse the release date
    and drop lines that do not parse; keep the last line (largest entry_id)
    per album; parse the vote count and keep albums with at least
    ``min_votes`` and, if given, at most ``max_votes``.
    """
    df = entries.where((F.col("page") <= max_page) & complete_line()).select(
        "artist", "album", F.col("entry_id").alias("ord"),
        R.parse_release_date(F.col("release_date")).alias("date"),
        F.col("rym_rating").alias("rating"), "ratings", "genres",
    )
    df = keep_one(df, ["artist", "album"], ["ord"], keep="last")
    df = df.withColumn("ratings_number", parse_votes(F.col("ratings"))).where(F.col("ratings_number") >= min_votes)
    if max_votes is not None:
        df = df.where(F.col("ratings_number") <= max_votes)
    return df.select("artist", "album", "ord", "date", "rating", "ratings_number", "genres")


def clean_charts(lines: DataFrame, maps: dict) -> DataFrame:
    """The rows of ``latest_lines`` with their tags mapped to genres."""
    return lines.withColumn("genres", G.map_genres(G.split_tags(F.col("genres")), maps))


def repaired_audio(audio: DataFrame) -> DataFrame:
    """First complete record per song, rounded and repaired (not yet range-checked)."""
    df = keep_one(drop_incomplete(audio), ["song_id"], ["ord"], keep="first")
    doubles = [c for c, t in df.dtypes if t == "double"]
    df = df.withColumns({c: R.round4(F.col(c)) for c in doubles})
    return df.withColumns(R.repair_audio())


def clean_audio(audio: DataFrame) -> DataFrame:
    """First complete record per song, rounded, repaired and range-checked."""
    return repaired_audio(audio).where(R.keep_audio())


def clean_tracks(first_listings: DataFrame, audio: DataFrame, min_tracks: int = MIN_TRACKS,
                 max_tracks: int = MAX_TRACKS) -> DataFrame:
    """Clean audio joined to the first listing of each song; albums with at
    least ``min_tracks`` joined songs keep the ``max_tracks`` with the largest
    song numbers (smaller audio ord wins ties).  Keeps the audio ``ord``."""
    listing = first_listings.select("song_id", "album_id", "song_name", "song_number", "song_artists_number")
    joined = clean_audio(audio).join(listing, "song_id").where(F.col("album_id").isNotNull())
    kept = top_n(joined, "album_id", max_tracks, [F.col("song_number").desc(), F.col("ord").asc()])
    counted = kept.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("album_id")))
    return counted.where(F.col("_n") >= min_tracks).drop("_n")


class AlbumBuild:
    """Every stage of the build over one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, search_before: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.search_before = search_before

    def _landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.tables_dir, name)

    # Landed tables -----------------------------------------------------------
    @cached_property
    def chart_entries(self) -> DataFrame:
        return self._landed("chart_entries")

    @cached_property
    def genre_rules(self) -> DataFrame:
        return self._landed("genre_rules")

    @cached_property
    def maps(self) -> dict:
        return G.rule_maps(self.genre_rules)

    @cached_property
    def search_responses(self) -> DataFrame:
        df = self._landed("search_responses")
        if self.search_before is not None:
            df = df.where(F.col("requested_at") < F.lit(self.search_before).cast("timestamp"))
        return df

    # Charts ------------------------------------------------------------------
    @cached_property
    def raw_charts(self) -> DataFrame:
        return ingest_charts(self.chart_entries)

    @cached_property
    def profile_charts(self) -> DataFrame:
        """Raw charts of every year and language, first 25 pages, for profiling."""
        return ingest_charts(self.chart_entries, None, None, None, with_rank=False)

    @cached_property
    def latest_lines(self) -> DataFrame:
        return latest_lines(self.chart_entries)

    @cached_property
    def clean_charts(self) -> DataFrame:
        return clean_charts(self.latest_lines, self.maps)

    # Linkage -----------------------------------------------------------------
    @cached_property
    def checked_search(self) -> DataFrame:
        return P.check_search(self.search_responses)

    @cached_property
    def best_hits(self) -> DataFrame:
        """The best hit of every search that got a valid response, whatever the chart says."""
        return L.best_matches(self.checked_search)

    @cached_property
    def ledger(self) -> DataFrame:
        """The match of every clean chart album, beside its chart row."""
        return L.match(self.clean_charts, self.best_hits)

    # Catalogue tracks and audio ----------------------------------------------
    @cached_property
    def checked_tracks(self) -> DataFrame:
        """Track responses with their checks; redelivered ones repeat (see ``tracks``)."""
        return P.check_tracks(self._landed("track_responses"), dedupe=False)

    @cached_property
    def tracks(self) -> DataFrame:
        """Track listings.  A redelivered response repeats its rows with equal ``ord``: the stages
        after this keep one row per song, so the raw bodies need no shuffle to drop it."""
        return P.ingest_tracks(self.checked_tracks)

    @cached_property
    def first_listings(self) -> DataFrame:
        return keep_one(self.tracks, ["song_id"], ["ord"], keep="first")

    @cached_property
    def stored_listings(self) -> DataFrame:
        """The first listings checkpointed to the shared checkpoint folder, for jobs that count them and need
        clean tracks too: asked for first, it lets both start from there, and track payloads are parsed once."""
        work_root(self.spark)
        self.first_listings = self.first_listings.checkpoint(eager=True)
        return self.first_listings

    @cached_property
    def checked_audio(self) -> DataFrame:
        """Audio responses with their checks; redelivered ones repeat."""
        return P.check_audio(self._landed("audio_responses"), dedupe=False)

    @cached_property
    def audio(self) -> DataFrame:
        """Audio records; those of a redelivered response repeat with equal ``ord``."""
        return P.ingest_audio(self.checked_audio)

    @cached_property
    def clean_tracks(self) -> DataFrame:
        """Clean tracks with the audio ``ord`` kept for ordering."""
        return clean_tracks(self.first_listings, self.audio)

    def _matched_albums(self, clean_tracks: str) -> DataFrame:
        """First complete ledger row per album_id in chart (date, ord) order,
        matched at score 3 or more, with its listed tracks and those of the named stage counted."""
        rows = drop_incomplete(self.ledger, LEDGER_COLUMNS)
        first = keep_one(rows, ["album_id"], ["date", "ord"], keep="first")
        first = first.where(F.col("precision_match") >= DATASET_SCORE)
        num_tracks = self.stored_listings.groupBy("album_id").agg(F.count(F.lit(1)).alias("num_tracks"))
        num_features = getattr(self, clean_tracks).groupBy("album_id").agg(F.count(F.lit(1)).alias("num_features"))
        return first.join(num_tracks, "album_id").join(num_features, "album_id")

    @cached_property
    def clean_albums(self) -> DataFrame:
        return self._matched_albums("clean_tracks").select(*CLEAN_ALBUMS)

    # Features ----------------------------------------------------------------
    @cached_property
    def stored_clean_tracks(self) -> DataFrame:
        """Clean tracks checkpointed to the shared checkpoint folder.  The
        feature stages read them twice (album track counts and the padded
        sequences); from the checkpoint, the audio payloads are parsed once per job."""
        work_root(self.spark)
        return self.clean_tracks.checkpoint(eager=True)

    @cached_property
    def feature_albums(self) -> DataFrame:
        """Clean albums with their chart row, as the feature stages read them: counted from the
        checkpointed clean tracks."""
        return self._matched_albums("stored_clean_tracks")

    @cached_property
    def _album_rows(self) -> DataFrame:
        """Clean albums with their chart row.  It feeds both the vocabulary (an
        action) and the album features, so it is checkpointed to the shared
        checkpoint folder: the build up to here runs once per job."""
        work_root(self.spark)
        rows = self.feature_albums.select("album_id", "artist", "album", "date", "rating", "genres")
        return rows.checkpoint(eager=True)

    @cached_property
    def vocabulary(self) -> list[str]:
        return G.vocabulary(self._album_rows, "genres")

    @cached_property
    def album_features(self) -> DataFrame:
        return self._album_rows.select(
            "album_id",
            R.rating_class(F.col("rating")).alias("rating"),
            R.decade(F.col("date")).alias("decade"),
            G.multi_hot(F.col("genres"), self.vocabulary).alias("genre_flags"),
        )

    @cached_property
    def scaled_tracks(self) -> DataFrame:
        return self.stored_clean_tracks.withColumns(R.scale_audio())

    def sequences(self, fill: str = "repeat") -> DataFrame:
        return Q.album_sequences(self.scaled_tracks, Q.SEQUENCE_LENGTH, fill)

    @cached_property
    def track_features(self) -> DataFrame:
        return Q.explode_slots(self.sequences("repeat"))

    @cached_property
    def track_features_mean(self) -> DataFrame:
        return Q.explode_slots(self.sequences("mean"))

    # Datasets ----------------------------------------------------------------
    def _album_tail(self):
        return [F.array(F.col("decade")), F.transform(F.col("genre_flags"), lambda x: x.cast("double"))]

    @cached_property
    def dataset_flat(self) -> DataFrame:
        j = self.album_features.join(self.sequences("repeat"), "album_id")
        return j.select("album_id", F.concat(Q.flat_values(F.col("seq")), *self._album_tail()).alias("feature"), "rating")

    @cached_property
    def dataset_flat_names(self) -> list[str]:
        return Q.flat_names() + ["decade"] + self.vocabulary

    @cached_property
    def dataset_aggregated(self) -> DataFrame:
        j = self.album_features.join(self.sequences("repeat"), "album_id")
        stats = Q.sequence_stats(F.col("seq"), ["song_number"] + AUDIO)
        return j.select("album_id", F.concat(stats, *self._album_tail()).alias("feature"), "rating")

    @cached_property
    def dataset_aggregated_names(self) -> list[str]:
        return Q.stats_names(["song_number"] + AUDIO) + ["decade"] + self.vocabulary

    @cached_property
    def dataset_single(self) -> DataFrame:
        j = self.album_features.where(F.col("rating").isNotNull()).join(self.track_features, "album_id")
        audio = F.array(*[F.col(c) for c in AUDIO])
        return j.select("album_id", "slot", F.concat(audio, *self._album_tail()).alias("feature"), "rating")

    @cached_property
    def dataset_single_names(self) -> list[str]:
        return [f"{c}0" for c in AUDIO] + ["decade"] + self.vocabulary

    # Lyrics ------------------------------------------------------------------
    @cached_property
    def lyrics_albums(self) -> DataFrame:
        """Well-matched albums (score 3 or more), first per album_id in chart
        order, with the strings used to look their lyrics up."""
        rows = self.ledger.where(F.col("precision_match") >= DATASET_SCORE)
        first = keep_one(rows, ["album_id"], ["date", "ord"], keep="first")
        return first.select(
            "album_id", "spotify_album", "spotify_artist",
            K.lookup_album(F.col("spotify_album")).alias("lookup_album"),
            K.lookup_artist(F.col("spotify_artist")).alias("lookup_artist"),
        )

    @cached_property
    def lyrics_responses(self) -> DataFrame:
        return self._landed("lyrics_responses")

    @cached_property
    def checked_lyrics(self) -> DataFrame:
        return P.check_lyrics(self.lyrics_responses)

    @cached_property
    def lyrics_corpus(self) -> DataFrame:
        return P.ingest_lyrics(self.checked_lyrics, self.lyrics_albums)

    @cached_property
    def stored_lyrics_albums(self) -> DataFrame:
        """Well-matched albums checkpointed to the shared checkpoint folder, for
        jobs that read them several times (documents, coverage, corpus)."""
        work_root(self.spark)
        return self.lyrics_albums.checkpoint(eager=True)

    @cached_property
    def stored_lyrics_corpus(self) -> DataFrame:
        """The lyrics corpus of the checkpointed albums, itself checkpointed:
        the lyrics payloads are parsed once per job."""
        work_root(self.spark)
        return P.ingest_lyrics(self.checked_lyrics, self.stored_lyrics_albums).checkpoint(eager=True)

    def ledger_rows(self) -> DataFrame:
        return self.ledger.select(*LEDGER_COLUMNS)
