"""Landed service responses: schema checks, quarantine and unnesting.

Each response body is parsed once with a declared schema.  A body that is not
JSON at all is a ``parse`` failure; one that parses but misses a required
field, or carries a mistyped one (which the declared parse turns into null), is
a ``schema`` failure; a non-200 response is a ``status`` failure.  A number or an
object where text is required is mistyped too.  Invalid rows
are kept with their reason so that they can be written to a quarantine table
instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovekit import schemas as S


# Required text fields of all payloads; they are parsed as variants, so that their type can be checked.
TEXT = {"album_type", "href", "id", "name", "release_date", "release_date_precision", "type", "uri", "url",
        "full_title", "lyrics_state"}


def _all_set(struct: Column, fields: list[str]) -> Column:
    out = struct.isNotNull()
    for f in fields:
        out = out & (F.schema_of_variant(struct[f]) == "STRING" if f in TEXT else struct[f].isNotNull())
    return out


def _every(arr: Column, pred) -> Column:
    """True when the array is present and every element passes."""
    return arr.isNotNull() & F.coalesce(F.forall(arr, pred), F.lit(False))


def _artists_ok(arr: Column) -> Column:
    return _every(arr, lambda a: _all_set(a, S.ARTIST_FIELDS))


def search_item_ok(it: Column) -> Column:
    return (
        _all_set(it, S.SEARCH_ITEM_REQUIRED)
        & _artists_ok(it["artists"])
        & _every(it["images"], lambda im: _all_set(im, ["height", "url", "width"]))
    )


def _reason(status_ok: Column, parse_ok: Column, schema_ok: Column,
            not_found: Column | None = None) -> Column:
    out = F.when(~status_ok, F.lit("status"))
    if not_found is not None:
        out = F.when(not_found, F.lit("not_found")).when(~status_ok, F.lit("status"))
    return out.when(~parse_ok, F.lit("parse")).when(~schema_ok, F.lit("schema"))


def _parsed(df: DataFrame, schema) -> DataFrame:
    """Adds the typed payload, and whether the body is one JSON document with nothing after it."""
    document = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    whole = F.try_variant_get(document, "$[0]", "variant").isNotNull() & F.try_variant_get(document, "$[1]", "variant").isNull()
    payload = F.from_json(F.col("body"), S.typed_text(schema), {"allowNonNumericNumbers": "false"})
    return df.withColumn("payload", payload).withColumn("_parse_ok", F.coalesce(whole, F.lit(False)))


def check_search(responses: DataFrame) -> DataFrame:
    """Search responses with ``valid``, ``reason``, ``n_items`` and the parsed ``payload``."""
    df = _parsed(responses, S.SEARCH_BODY)
    albums = F.col("payload.albums")
    schema_ok = (
        _all_set(albums, ["href", "limit", "offset", "total", "items"])
        & _every(albums["items"], search_item_ok)
    )
    status_ok = F.col("status") == 200
    valid = status_ok & F.col("_parse_ok") & F.coalesce(schema_ok, F.lit(False))
    return (
        df.withColumn("valid", valid)
        .withColumn("reason", _reason(status_ok, F.col("_parse_ok"), F.coalesce(schema_ok, F.lit(False))))
        .withColumn("n_items", F.when(valid, F.size(albums["items"])).cast("int"))
        .withColumn("payload", F.col("payload").cast(S.SEARCH_BODY))
        .drop("_parse_ok")
    )


def _track_album_ok(al: Column) -> Column:
    tracks = al["tracks"]
    return (
        _all_set(al, S.ALBUM_TRACKS_REQUIRED)
        & _artists_ok(al["artists"])
        & _all_set(tracks, ["href", "limit", "offset", "total", "items"])
        & _every(tracks["items"], lambda it: _all_set(it, S.TRACK_ITEM_REQUIRED) & _artists_ok(it["artists"]))
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; redeliveries are identical rows.

    ``dropDuplicates`` is an aggregate with a map-side partial step, so a
    response delivered many times is reduced before the shuffle.
    """
    return responses.dropDuplicates(["response_id"])


def check_tracks(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Album-track responses (one per response_id) with ``valid``, ``reason``,
    ``n_albums`` and ``payload``.  Null album elements are allowed."""
    df = _parsed(distinct_responses(responses) if dedupe else responses, S.TRACKS_BODY)
    albums = F.col("payload.albums")
    schema_ok = F.coalesce(
        albums.isNotNull() & F.forall(albums, lambda al: al.isNull() | _track_album_ok(al)), F.lit(False)
    )
    status_ok = F.col("status") == 200
    valid = status_ok & F.col("_parse_ok") & schema_ok
    return (
        df.withColumn("valid", valid)
        .withColumn("reason", _reason(status_ok, F.col("_parse_ok"), schema_ok))
        .withColumn("n_albums", F.when(valid, F.size(F.filter(albums, lambda a: a.isNotNull()))).cast("int"))
        .withColumn("payload", F.col("payload").cast(S.TRACKS_BODY))
        .drop("_parse_ok")
    )


def check_audio(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Audio-feature responses (one per response_id) with ``valid``, ``reason``,
    ``n_features`` and ``payload``.  Null elements are allowed.  With
    ``dedupe=False`` redeliveries are kept (for callers whose result does not
    change with them)."""
    df = _parsed(distinct_responses(responses) if dedupe else responses, S.AUDIO_BODY)
    feats = F.col("payload.audio_features")
    fields = ["id"] + S.AUDIO
    schema_ok = F.coalesce(
        feats.isNotNull() & F.forall(feats, lambda r: r.isNull() | _all_set(r, fields)), F.lit(False)
    )
    status_ok = F.col("status") == 200
    valid = status_ok & F.col("_parse_ok") & schema_ok
    return (
        df.withColumn("valid", valid)
        .withColumn("reason", _reason(status_ok, F.col("_parse_ok"), schema_ok))
        .withColumn("n_features", F.when(valid, F.size(F.filter(feats, lambda r: r.isNotNull()))).cast("int"))
        .withColumn("payload", F.col("payload").cast(S.AUDIO_BODY))
        .drop("_parse_ok")
    )


def check_lyrics(responses: DataFrame) -> DataFrame:
    """Lyrics responses with ``valid``, ``reason`` (``not_found`` for 404),
    ``n_tracks`` and ``payload``."""
    df = _parsed(responses, S.LYRICS_BODY)
    p = F.col("payload")
    tracks = p["tracks"]
    schema_ok = F.coalesce(
        _all_set(p, ["id"])
        & _every(tracks, lambda t: _all_set(t, ["id"]) & _all_set(t["song"], ["full_title", "lyrics_state"])),
        F.lit(False),
    )
    status_ok = F.col("status") == 200
    valid = status_ok & F.col("_parse_ok") & schema_ok
    return (
        df.withColumn("valid", valid)
        .withColumn("reason", _reason(status_ok, F.col("_parse_ok"), schema_ok, F.col("status") == 404))
        .withColumn("n_tracks", F.when(valid, F.size(tracks)).cast("int"))
        .withColumn("payload", F.col("payload").cast(S.LYRICS_BODY))
        .drop("_parse_ok")
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """The invalid responses, each once, with their reason and raw body."""
    return checked.where(~F.col("valid")).drop("payload").dropDuplicates(["response_id"])


# Places of one response in ``ord``.  A valid track or audio record takes over 128 characters and a
# body has fewer than 2**31, so the records of one response always fit.
ORD_BITS = 24


def _ord(index: Column) -> Column:
    return F.shiftleft(F.col("response_id").cast("bigint"), ORD_BITS) + index


def response_of(ord_: Column) -> Column:
    """The response_id that an ``ord`` belongs to."""
    return F.shiftright(ord_, ORD_BITS)


def ingest_tracks(checked_tracks: DataFrame) -> DataFrame:
    """One row per (response, album position, track position) of valid responses.

    ``ord`` increases with that triple: the tracks of a response are numbered across its albums.
    ``song_artists_number`` is the length of the track's artist list.
    """
    albums = F.filter("payload.albums", lambda al: al.isNotNull())
    tracks = F.flatten(F.transform(albums, lambda al: F.transform(
        al["tracks"]["items"], lambda it: F.struct(
            al["id"].alias("album_id"), it["id"].alias("song_id"), it["name"].alias("song_name"),
            it["track_number"].alias("song_number"), it["disc_number"].alias("disc_number"),
            F.size(it["artists"]).alias("song_artists_number")))))
    rows = checked_tracks.where("valid").select("response_id", F.posexplode(tracks).alias("index", "track"))
    return rows.select(_ord(F.col("index")).alias("ord"), "track.*")


def ingest_audio(checked_audio: DataFrame) -> DataFrame:
    """One row per non-null audio record of valid responses; ``id`` becomes
    ``song_id`` and ``ord`` increases with (response_id, position)."""
    records = F.filter("payload.audio_features", lambda r: r.isNotNull())
    rows = checked_audio.where("valid").select("response_id", F.posexplode(records).alias("index", "r"))
    return rows.select(_ord(F.col("index")).alias("ord"), F.col("r.id").alias("song_id"), *[f"r.{c}" for c in S.AUDIO])


def latest_valid(checked: DataFrame, keys: list[str], value: Column, name: str = "latest") -> DataFrame:
    """Per key, ``value`` of the valid response with the largest response_id.

    ``max_by`` is a declarative aggregate, so it runs partially on the map side:
    a query searched many times is reduced before the shuffle.
    """
    return (
        checked.where("valid")
        .groupBy(*keys)
        .agg(F.max_by(F.struct(F.col("response_id"), value.alias("v")), F.col("response_id")).alias(name))
    )


def search_candidates(checked_search: DataFrame, max_hits: int = 10) -> DataFrame:
    """One row per hit among the first ``max_hits`` of each query's latest valid
    response; a response without hits gives one row with null position."""
    latest = latest_valid(checked_search, ["artist", "album"], F.col("payload.albums.items"))
    return latest.select(
        "album", "artist", F.col("latest.response_id").alias("response_id"),
        F.posexplode_outer(F.slice(F.col("latest.v"), 1, max_hits)).alias("pos", "it"),
    ).select(
        "album", "artist", "response_id", F.col("pos").cast("int").alias("pos"),
        F.col("it.id").alias("candidate_id"), F.col("it.name").alias("candidate_name"),
        F.col("it.artists.name").alias("candidate_artists"),
    )


def ingest_lyrics(checked_lyrics: DataFrame, albums: DataFrame | None = None) -> DataFrame:
    """Kept lyric tracks of each album's latest valid lyrics response.

    A track is kept when its raw lyrics are non-empty or its state is
    ``complete``.  A null or zero ``number`` becomes the 0-based position in the
    tracks array.  Lyrics are cleaned of footers; a null or empty language
    becomes ``unknown``.
    """
    from groovekit.functions.rules import clean_lyrics

    latest = latest_valid(checked_lyrics, ["album_id"], F.col("payload"))
    if albums is not None:
        latest = latest.join(albums.select("album_id"), "album_id", "left_semi")
    t = latest.select(
        F.col("album_id").alias("spotify_id"), F.col("latest.v.id").alias("genius_id"),
        F.posexplode(F.col("latest.v.tracks")).alias("p", "t"),
    )
    lyrics = F.col("t.song.lyrics")
    kept = t.where(((lyrics.isNotNull()) & (lyrics != "")) | (F.col("t.song.lyrics_state") == "complete"))
    number = F.col("t.number")
    lang = F.col("t.song.language")
    return kept.select(
        "spotify_id", "genius_id",
        F.col("t.id").alias("song_id"),
        F.col("t.song.full_title").alias("song_name"),
        F.when(number.isNull() | (number == 0), F.col("p")).otherwise(number).cast("string").alias("song_number"),
        clean_lyrics(lyrics).alias("lyrics"),
        F.col("t.song.lyrics_state").alias("lyrics_state"),
        F.when(lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang).alias("language"),
        F.col("p").alias("track_pos"),
    )
