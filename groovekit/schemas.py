"""Declared schemas of the landed tables, the payloads and the stage tables.

Nothing is inferred: every scan and every JSON parse names its types, so a
mistyped payload field shows up as a null that validation can see.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen audio features, in the order every layout uses.
AUDIO = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_ms", "time_signature",
]
AUDIO_INT = {"key", "mode", "time_signature"}
AUDIO_LONG = {"duration_ms"}

ARTIST = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()),
])
ARTIST_FIELDS = ["href", "id", "name", "type", "uri"]

IMAGE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("width", T.IntegerType()),
])

SEARCH_ITEM = T.StructType([
    T.StructField("album_type", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("href", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("images", T.ArrayType(IMAGE)),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("release_date_precision", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()),
])
SEARCH_ITEM_REQUIRED = [
    "album_type", "artists", "href", "id", "images", "name", "release_date",
    "release_date_precision", "total_tracks", "type", "uri",
]

SEARCH_BODY = T.StructType([
    T.StructField("albums", T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("next", T.StringType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("items", T.ArrayType(SEARCH_ITEM)),
    ])),
])

TRACK_ITEM = T.StructType([
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("disc_number", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("href", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("is_local", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("track_number", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()),
])
TRACK_ITEM_REQUIRED = [
    "artists", "disc_number", "duration_ms", "explicit", "href", "id", "is_local", "name",
    "track_number", "type", "uri",
]

ALBUM_TRACKS = T.StructType([
    T.StructField("album_type", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("uri", T.StringType()),
    T.StructField("tracks", T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("next", T.StringType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("previous", T.StringType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("items", T.ArrayType(TRACK_ITEM)),
    ])),
])
ALBUM_TRACKS_REQUIRED = [
    "album_type", "artists", "id", "name", "popularity", "release_date", "total_tracks", "uri",
    "tracks",
]

TRACKS_BODY = T.StructType([T.StructField("albums", T.ArrayType(ALBUM_TRACKS))])


def _audio_type(name: str) -> T.DataType:
    if name in AUDIO_INT:
        return T.IntegerType()
    if name in AUDIO_LONG:
        return T.LongType()
    return T.DoubleType()


AUDIO_RECORD = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(c, _audio_type(c)) for c in AUDIO]
)
AUDIO_BODY = T.StructType([T.StructField("audio_features", T.ArrayType(AUDIO_RECORD))])

# Text fields that a body may leave out or set to null; every other text field is required.
OPTIONAL_TEXT = {"next", "previous", "lyrics", "language"}


def typed_text(kind: T.DataType, field: str = "") -> T.DataType:
    """The schema with every required text field as a variant, which keeps the JSON type it had."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, typed_text(f.dataType, f.name)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(typed_text(kind.elementType, field))
    return T.VariantType() if isinstance(kind, T.StringType) and field not in OPTIONAL_TEXT else kind


LYRICS_SONG = T.StructType([
    T.StructField("full_title", T.StringType()),
    T.StructField("lyrics", T.StringType()),
    T.StructField("lyrics_state", T.StringType()),
    T.StructField("language", T.StringType()),
])
LYRICS_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tracks", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("song", LYRICS_SONG),
    ]))),
])

# Stage tables.
RAW_CHARTS = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("chart_year", T.IntegerType()),
    T.StructField("artist", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ratings_number", T.StringType()),
    T.StructField("genres", T.StringType()),
])

CLEAN_CHARTS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("ord", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ratings_number", T.LongType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

LEDGER = T.StructType([
    T.StructField("album", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("spotify_album", T.StringType()),
    T.StructField("spotify_artist", T.StringType()),
    T.StructField("precision_match", T.IntegerType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

TRACKS = ["ord", "album_id", "song_id", "song_name", "song_number", "disc_number", "song_artists_number"]
AUDIO_TABLE = ["ord", "song_id"] + AUDIO
CLEAN_TRACKS = ["song_id"] + AUDIO + ["album_id", "song_name", "song_number", "song_artists_number"]
CLEAN_ALBUMS = [
    "album_id", "album", "artist", "spotify_album", "spotify_artist", "precision_match",
    "num_tracks", "num_features",
]
TRACK_FEATURES = ["album_id", "slot", "song_number", "is_pad"] + AUDIO
