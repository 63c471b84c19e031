"""Linkage keys, aliases and lyrics lookup strings on hand-built names."""

from __future__ import annotations

from pyspark.sql import functions as F

from groovekit.functions import keys as K

ALBUM_KEYS = [
    ("The Glass Road (Deluxe Edition)", "glassroad"),
    ("Mother", "mor"),
    ("Night Heat", "nighat"),
    ("Salt & Sand", "salts"),
    ("T-he End", "theend"),
    ("A+B/C", "a+b/c"),
    ("Café, Vol. 2", "cafevol2"),
    ("A [x] B [y]", "a"),
    ("A (b (c) d)", "abd"),
    ("(Untitled)", ""),
    ("Øresund Łódź", "oresundlodz"),
    ("Straße", "strasse"),
]

ARTIST_KEYS = [
    ("The Paper Owls", "paperowls"),
    ("Grand Hotel", "grhotel"),
    ("The The", "the"),
    ("Ana and Bo", "anabo"),
    ("Ana & Bo", "anabo"),
    ("Ana + Bo", "anabo"),
    ("Möra", "mora"),
    ("星 [Hoshi]", "hoshi"),
    ("Ana / Bo", "ana/bo"),
    ("Ana [Bo", "bo"),
]


def _apply(spark, rows, fn):
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_album_keys(spark):
    got = _apply(spark, [a for a, _ in ALBUM_KEYS], K.album_key)
    assert got == [k for _, k in ALBUM_KEYS]


def test_artist_keys(spark):
    got = _apply(spark, [a for a, _ in ARTIST_KEYS], K.artist_key)
    assert got == [k for _, k in ARTIST_KEYS]


def test_artist_alias(spark):
    names = ["Tin Harbour / [Ola Venn] / \u2329Mirefield\u232a", "Звезда [Zvezda Trio]", "Quiet Ferry", "Ana [Bo", None]
    assert _apply(spark, names, K.artist_alias) == [
        "Tin Harbour / Ola Venn / Mirefield", "Zvezda Trio", "Quiet Ferry", "Bo", None]


def test_credits_without_brackets_keep_their_outer_spaces(spark):
    names = ["Lantern ", " Lantern", "Lantern / Ferry ", "Strand ", "Strand", "Strand [ Ferry ] "]
    assert _apply(spark, names, K.artist_alias) == [*names[:5], "Ferry"]
    assert _apply(spark, names, K.artist_key) == ["lantern", "lantern", "lantern/ferry", "str", "strand", "ferry"]


def test_other_scripts_are_kept(spark):
    assert _apply(spark, ["Звезда", "ソラ"], K.artist_key) == ["звезда", "ソラ"]


def test_lyrics_lookup_strings(spark):
    assert _apply(spark, ["Blue (Live) (2011 Remaster)", "Blue (Live) Side", "  Red (x)"], K.lookup_album) == [
        "Blue", "Blue (Live) Side", "Red"]
    assert _apply(spark, ["A / B / C", "A"], K.lookup_artist) == ["A & B & C", "A"]
