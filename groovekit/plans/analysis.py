"""Profiling and reporting jobs over the build's stages.

Each job is ``job(spark, tables_dir) -> DataFrame`` and reads its input stage
from ``AlbumBuild``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovekit.config import new_run_dir, work_root
from groovekit.functions import rules as R
from groovekit.operators import genres as G
from groovekit.operators import linkage as L
from groovekit.operators import profiling as X
from groovekit.operators.ranking import position
from groovekit.plans.build import DATASET_SCORE, MAX_PAGE, AlbumBuild, complete_line, repaired_audio
from groovekit.schemas import AUDIO
from groovekit.sources import payloads as P

RAW_COLUMNS = ["artist", "album", "date", "rating", "ratings_number", "genres"]
CLASS_EDGE_QUANTILES = (0.05, 0.2, 0.4, 0.6, 0.95)
TRIM_ONE_IN = 1000
RARE_GENRE_MIN = 5
TOP_GENRES = 20
WORD = r"[\p{L}\p{M}]+(?:['’][\p{L}\p{M}]+)*"  # letters and marks, with apostrophes between them


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and filled values per raw chart column (all years and languages)."""
    return X.null_profile(AlbumBuild(spark, tables_dir).profile_charts, RAW_COLUMNS)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of repeated exact (artist, album) pairs in the raw charts, with the surplus."""
    return X.duplicate_report(AlbumBuild(spark, tables_dir).profile_charts, ["artist", "album"])


def distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per raw chart column."""
    return X.distinct_profile(AlbumBuild(spark, tables_dir).profile_charts, RAW_COLUMNS)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per raw chart column from HyperLogLog sketches (about 1% error)."""
    return X.distinct_profile(AlbumBuild(spark, tables_dir).profile_charts, RAW_COLUMNS, approx=True)


def ascii_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean chart artist and album names written only in ASCII."""
    return X.ascii_profile(AlbumBuild(spark, tables_dir).clean_charts, ["artist", "album"])


def describe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of clean chart ratings and vote counts."""
    return X.describe(AlbumBuild(spark, tables_dir).clean_charts, ["rating", "ratings_number"])


def rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of clean chart ratings used to choose class edges."""
    return X.quantiles(AlbumBuild(spark, tables_dir).clean_charts, "rating", CLASS_EDGE_QUANTILES)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate quantiles of clean chart ratings."""
    return X.quantiles(AlbumBuild(spark, tables_dir).clean_charts, "rating", CLASS_EDGE_QUANTILES, approx=True)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean chart ratings in 100 equal-width bins between min and max."""
    return X.histogram(AlbumBuild(spark, tables_dir).clean_charts, "rating", 100)


def audio_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of each unscaled clean audio column."""
    return X.box_stats(AlbumBuild(spark, tables_dir).clean_tracks, AUDIO)


def genre_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums per raw tag and per mapped genre of the clean charts."""
    b = AlbumBuild(spark, tables_dir)
    tags = G.split_tags(F.col("genres"))
    kinds = [F.struct(F.lit("raw").alias("kind"), tags.alias("g")), F.struct(F.lit("mapped").alias("kind"), G.map_genres(tags, b.maps).alias("g"))]
    both = b.latest_lines.select(F.inline(F.array(*kinds)))
    return both.select("kind", F.explode(F.array_distinct("g")).alias("genre")).groupBy("kind", "genre").agg(F.count("*").alias("albums"))


def prune_rare_genres(spark: SparkSession, tables_dir: str, min_count: int = RARE_GENRE_MIN) -> DataFrame:
    """Clean chart albums with their genres held by at least 5 albums; albums left with none are dropped."""
    charts = AlbumBuild(spark, tables_dir).clean_charts
    frequent = G.genre_counts(charts, "genres").where(F.col("albums") >= min_count).select("genre")
    tags = charts.select("artist", "album", F.explode("genres").alias("genre")).join(frequent, "genre")
    return tags.groupBy("artist", "album").agg(F.array_sort(F.collect_set("genre")).alias("genres"))


def genres_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums per vocabulary genre and decade label of the album features, zeros included."""
    b = AlbumBuild(spark, tables_dir)
    vocab = F.array(*[F.lit(g) for g in b.vocabulary]) if b.vocabulary else F.array().cast("array<string>")
    flags = b.album_features.select(
        R.decade_label(F.col("decade")).alias("decade_label"),
        F.arrays_zip(vocab.alias("genre"), F.col("genre_flags").alias("flag")).alias("z"),
    )
    return flags.select("decade_label", F.inline("z")).groupBy("genre", "decade_label").agg(
        F.sum("flag").cast("bigint").alias("albums"))


def album_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of clean albums by decade, artist count and track-count bucket."""
    b = AlbumBuild(spark, tables_dir)
    j = b.feature_albums.join(b.album_features.select("album_id", "decade"), "album_id")
    n_artists = F.regexp_count(F.col("spotify_artist"), F.lit("[/,]")) + 1
    t = F.col("num_tracks")
    tracks = (
        F.when(t == 0, F.lit("0")).when(t <= 3, F.lit("1-3")).when(t <= 16, t.cast("string")).otherwise(F.lit("17+"))
    )
    dims = j.select(F.explode(F.array(
        F.struct(F.lit("decade").alias("dimension"), R.decade_label(F.col("decade")).cast("string").alias("bucket")),
        F.struct(F.lit("artists").alias("dimension"),
                 F.when(n_artists >= 2, F.lit("2+")).otherwise(F.lit("1")).alias("bucket")),
        F.struct(F.lit("tracks").alias("dimension"), tracks.alias("bucket")),
    )).alias("d")).select("d.*")
    counts = dims.groupBy("dimension", "bucket").agg(F.count(F.lit(1)).alias("albums"))
    # Every album has one bucket per dimension.
    return counts.withColumn("share", F.col("albums") / F.sum("albums").over(Window.partitionBy("dimension")))


def _rank_curve(b: AlbumBuild) -> DataFrame:
    rated = b.clean_charts.where(F.col("rating").isNotNull()).select("artist", "album", "rating", "ord")
    return position(rated, ["rating"], "ord", name="pos")


def rating_rank_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of each clean chart album in ascending rating order."""
    return _rank_curve(AlbumBuild(spark, tables_dir)).select("artist", "album", "rating", "pos")


def _trimmed(b: AlbumBuild, one_in: int = TRIM_ONE_IN) -> DataFrame:
    curve = _rank_curve(b)
    n = curve.count()
    return curve.where(F.col("pos") >= n // one_in).select("artist", "album", "rating")


def trim_low_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean chart albums without the lowest-rated one in a thousand."""
    return _trimmed(AlbumBuild(spark, tables_dir))


def scaled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed chart ratings min-max scaled to 0-5."""
    return X.minmax_scale(_trimmed(AlbumBuild(spark, tables_dir)), "rating").select("artist", "album", "scaled")


def half_star_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled ratings mapped to ten half-star classes."""
    scaled = X.minmax_scale(_trimmed(AlbumBuild(spark, tables_dir)), "rating")
    return scaled.select("artist", "album", R.half_star_class(F.col("scaled")).alias("stars"))


def rating_scale_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original, scaled and half-star ratings of the trimmed charts in half-point bins around each half star."""
    scaled = X.minmax_scale(_trimmed(AlbumBuild(spark, tables_dir)), "rating")
    series = {"rating": F.col("rating"), "scaled": F.col("scaled"), "stars": R.half_star_class(F.col("scaled"))}
    values = F.array(*[F.struct(F.lit(n).alias("series"), v.cast("double").alias("value")) for n, v in series.items()])
    return X.histogram_between(scaled.select(F.inline(values)), "value", [0.25 + k / 2 for k in range(11)], "series", list(series))


def genre_map_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre map, written to and read from its JSON file, against the tags of the clean charts:
    ``used`` entries, tags ``missing`` from the map and ``unused`` entries, with the albums of each tag."""
    b = AlbumBuild(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "genre_map"), "genre_map.json")
    G.write_genre_map(b.genre_rules, path)
    tags = b.latest_lines.select(F.transform(G.split_tags(F.col("genres")), F.lower).alias("tags"))
    albums = G.genre_counts(tags, "tags").where(F.col("genre") != "")
    status = F.when(F.col("mapped").isNull(), "missing").when(F.col("albums").isNull(), "unused").otherwise("used")
    return G.genre_map_entries(spark, path).join(albums, "genre", "full").select(
        "genre", "mapped", F.coalesce("albums", F.lit(0)).cast("bigint").alias("albums"), status.alias("status"))


def dataset_exclusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every scraped album, ``kept`` or the first rule that kept it out of the training set:
    ``page``, ``incomplete``, ``votes``, ``pending``, ``no_hit``, ``duplicate``, ``weak_match``,
    ``no_tracks`` or ``few_clean_tracks``."""
    b = AlbumBuild(spark, tables_dir)
    wanted = F.col("page") <= MAX_PAGE
    scraped = b.chart_entries.groupBy("artist", "album").agg(
        F.max(wanted).alias("wanted"), F.max(wanted & complete_line()).alias("complete"))
    matched = F.col("album_id").isNotNull() & F.col("spotify_album").isNotNull() & F.col("spotify_artist").isNotNull()
    ledger = b.ledger.withColumns({"matched": matched & F.col("precision_match").isNotNull(), "place": F.struct("date", "ord")})
    first = ledger.where("matched").groupBy("album_id").agg(F.min("place").alias("first"))
    listed = b.stored_listings.select("album_id").distinct().withColumn("listed", F.lit(True))
    usable = b.stored_clean_tracks.select("album_id").distinct().withColumn("usable", F.lit(True))
    rows = ledger.join(first, "album_id", "left").join(listed, "album_id", "left").join(usable, "album_id", "left")
    reason = (
        F.when(F.col("precision_match").isNull(), "pending").when(~F.col("matched"), "no_hit")
        .when(F.col("place") > F.col("first"), "duplicate").when(F.col("precision_match") < DATASET_SCORE, "weak_match")
        .when(F.col("listed").isNull(), "no_tracks").when(F.col("usable").isNull(), "few_clean_tracks").otherwise("kept")
    )
    judged = rows.select("artist", "album", "album_id", reason.alias("judged"))
    early = F.when(~F.col("wanted"), "page").when(~F.col("complete"), "incomplete").otherwise("votes")
    return scraped.join(judged, ["artist", "album"], "left").select(
        "artist", "album", F.coalesce("judged", early).alias("reason"), "album_id")


def match_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart albums per match score (null for pending) and release decade."""
    b = AlbumBuild(spark, tables_dir)
    counts = b.ledger.groupBy(
        (F.floor(F.year("date") / 10) * 10).cast("int").alias("decade_start"),
        F.col("precision_match").alias("score"),
    ).agg(F.count(F.lit(1)).alias("albums"))
    return counts.withColumn(
        "share", F.col("albums") / F.sum("albums").over(Window.partitionBy("decade_start")))


def lyrics_language_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lyric tracks, albums and text size by language and lyrics state."""
    corpus = AlbumBuild(spark, tables_dir).lyrics_corpus
    return corpus.groupBy("language", "lyrics_state").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("spotify_id").alias("albums"),
        F.count_if(F.col("lyrics") == "").alias("empty"),
        F.coalesce(F.sum(F.char_length("lyrics")), F.lit(0)).cast("bigint").alias("chars"),
    )


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped genre: albums, mean rating and share of albums in the top class."""
    charts = AlbumBuild(spark, tables_dir).clean_charts
    top = len(R.RATING_EDGES) - 2
    per = charts.select(F.explode(F.array_distinct("genres")).alias("genre"), "rating")
    return per.groupBy("genre").agg(
        F.count(F.lit(1)).alias("albums"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if(R.rating_class(F.col("rating")) == top) / F.count(F.lit(1))).alias("top_class_share"),
    )


def artist_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart artist: albums, searched, strongly matched and clean albums."""
    b = AlbumBuild(spark, tables_dir)
    work_root(spark)
    b.ledger = b.ledger.checkpoint()  # it is counted, and the clean albums come from it
    clean = b.clean_albums.select("album", "artist").distinct().withColumn("_clean", F.lit(1))
    j = b.ledger.join(clean, ["album", "artist"], "left")
    return j.groupBy("artist").agg(
        F.count(F.lit(1)).alias("albums"),
        F.count_if(F.col("precision_match").isNotNull()).alias("searched"),
        F.count_if(F.col("precision_match") >= DATASET_SCORE).alias("strong"),
        F.count_if(F.col("_clean").isNotNull()).alias("clean"),
    )


def audio_profile_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scaled audio of real tracks per rating class, with album counts."""
    b = AlbumBuild(spark, tables_dir)
    rated = b.album_features.where(F.col("rating").isNotNull()).select("album_id", "rating")
    real = b.track_features.where(~F.col("is_pad")).join(rated, "album_id")
    stacked = real.select(
        "rating", "album_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in AUDIO])).alias("s"),
    )
    return stacked.groupBy("rating", F.col("s.column_name").alias("column_name")).agg(
        F.avg("s.v").alias("mean"), F.count_distinct("album_id").alias("albums"))


def approx_top_genres(spark: SparkSession, tables_dir: str, k: int = TOP_GENRES) -> DataFrame:
    """The most frequent mapped genres of clean chart albums, from a frequent-items sketch."""
    charts = AlbumBuild(spark, tables_dir).clean_charts
    tags = charts.select(F.explode(F.array_distinct("genres")).alias("genre"))
    top = tags.agg(F.expr(f"approx_top_k(genre, {k}, 10000)").alias("t"))
    return top.select(F.inline("t")).select(F.col("item").alias("genre"), F.col("count").cast("bigint").alias("albums"))


def audio_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs each audio range test removes: every song's first complete record,
    rounded and repaired, checked against each of the twelve tests and against
    all of them at once (rule ``any``), with the share of records failing."""
    records = repaired_audio(AlbumBuild(spark, tables_dir).audio)
    rules = [F.struct(F.lit(name).alias("rule"), F.count_if(~test).alias("failing"))
             for name, test in R.audio_keep_tests().items()]
    rules.append(F.struct(F.lit("any").alias("rule"), F.count_if(~R.keep_audio()).alias("failing")))
    row = records.agg(F.count(F.lit(1)).alias("records"), F.array(*rules).alias("r"))
    return row.select("records", F.inline("r")).select(
        "rule", "records", F.col("failing").cast("bigint").alias("failing"),
        F.try_divide(F.col("failing").cast("double"), F.col("records").cast("double")).alias("share"),
    )


def match_year_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match score, how many chart albums were released in the year of their catalogue album, before
    or after it.  The scores do not look at the year, so this shows how far they can be trusted."""
    b = AlbumBuild(spark, tables_dir)
    hits = L.best_matches(b.checked_search, dated=True).where(F.col("album_id").isNotNull())
    pairs = b.latest_lines.select("artist", "album", F.year("date").alias("chart_year")).join(hits, ["artist", "album"])
    later = F.regexp_extract("release_date", "^[0-9]{4}", 0).try_cast("int") - F.col("chart_year")
    return pairs.select("precision_match", later.alias("later")).groupBy("precision_match").agg(
        F.count("*").alias("albums"), F.count_if(F.col("later") == 0).alias("same_year"),
        F.count_if(F.col("later") > 0).alias("later"), F.count_if(F.col("later") < 0).alias("earlier"),
        F.count_if(F.col("later").isNull()).alias("undated"))


def rating_class_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each scraped album kept one rating class, for looking up past labels.

    Lines count by the time they were scraped, however late they landed; of those scraped at one time the
    last landed one stands.  A period ends where the next one of the album begins.
    """
    usable = AlbumBuild(spark, tables_dir).chart_entries.where((F.col("page") <= MAX_PAGE) & F.col("rym_rating").between(0, 5))
    scrapes = usable.groupBy("artist", "album", "scraped_at").agg(F.max_by("rym_rating", "entry_id").alias("rym_rating"))
    album = Window.partitionBy("artist", "album")
    in_time = album.orderBy("scraped_at")
    scrapes = scrapes.withColumn("rating", R.rating_class(F.col("rym_rating")))
    scrapes = scrapes.withColumn("starts", ~F.col("rating").eqNullSafe(F.lag("rating").over(in_time)))
    numbered = scrapes.withColumn("period", F.sum(F.col("starts").cast("int")).over(in_time))
    periods = numbered.groupBy("artist", "album", "period").agg(
        F.min("scraped_at").alias("valid_from"), F.first("rating").alias("rating"), F.count("*").alias("scrapes"))
    valid_to = F.lead("valid_from").over(album.orderBy("valid_from"))
    return periods.select("artist", "album", "valid_from", valid_to.alias("valid_to"), "rating", "scrapes")


def suggest_genre_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each chart tag without a mapping rule, the mapped genres of the albums that carry it, ranked by
    the overlap of the two sets of albums (shared albums over albums with either)."""
    b = AlbumBuild(spark, tables_dir)
    tags = G.split_tags(F.col("genres"))
    known = F.filter(G.map_genres(tags, b.maps), lambda g: g.isNotNull() & (g != G.UNKNOWN))
    albums = b.latest_lines.select(
        F.array_distinct(F.transform(tags, F.lower)).alias("tags"), F.array_distinct(known).alias("mapped"))
    # A null stands for any tag or genre, so one aggregate gives the albums of each, and of both together.
    whole = F.array(F.lit(None).cast("string"))
    pairs = albums.select(F.explode(F.concat("tags", whole)).alias("tag"), "mapped")
    pairs = pairs.select("tag", F.explode(F.concat("mapped", whole)).alias("genre"))
    counts = pairs.groupBy("tag", "genre").agg(F.count("*").alias("n"))
    of_tag = counts.where("genre IS NULL").select("tag", F.col("n").alias("tag_albums"))
    of_genre = counts.where("tag IS NULL").select("genre", F.col("n").alias("genre_albums"))
    rules = b.genre_rules.where(F.col("stage") == "main").select(F.col("genre").alias("tag"))
    missing = counts.where("tag <> ''").join(rules, "tag", "left_anti").withColumnRenamed("n", "shared")
    similarity = F.col("shared") / (F.col("tag_albums") + F.col("genre_albums") - F.col("shared"))
    ranked = missing.join(of_tag, "tag").join(of_genre, "genre").withColumn("similarity", similarity)
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("similarity"), "genre"))
    return ranked.select("tag", "genre", "tag_albums", "genre_albums", "shared", "similarity", rank.alias("rank"))


def lyrics_words_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, word and rating class, the albums of the class that use the word in their lyrics and their
    share of those with any words in that language.  An album counts once, however often it repeats a word."""
    b = AlbumBuild(spark, tables_dir)
    rated = b.album_features.where(F.col("rating").isNotNull()).select("album_id", "rating")
    corpus = P.ingest_lyrics(b.checked_lyrics, rated).join(rated.withColumnRenamed("album_id", "spotify_id"), "spotify_id")
    words = F.transform(F.regexp_extract_all("lyrics", F.lit(WORD), F.lit(0)), lambda w: F.replace(F.lower(w), F.lit("’"), F.lit("'")))
    tracks = corpus.select("language", "rating", "spotify_id", F.array_distinct(words).alias("words")).where(F.size("words") > 0)
    # An empty word stands for any, which gives the albums that the shares refer to.
    used = tracks.select("language", "rating", "spotify_id", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counts = used.distinct().groupBy("language", "word", "rating").agg(F.count("*").alias("albums")).checkpoint()
    every = counts.where("word = ''").select("language", "rating", F.col("albums").alias("of"))
    return counts.where("word <> ''").join(every, ["language", "rating"]).select(
        "language", "word", "rating", "albums", (F.col("albums") / F.col("of")).alias("share"))
