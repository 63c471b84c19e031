"""Column rules: dates, classes, decades, lyrics footers and audio constants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from groovekit.functions import rules as R


def _one(spark, values, fn, ddl="x double"):
    df = spark.createDataFrame([(float(v) if ddl.endswith("double") and v is not None else v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_release_dates(spark):
    vals = ["5 September 1990", "September 1990", "1990", "Sept 1990", "TBA", "", None, "19?0",
            "31 February 1990", "5 september 1990", "1994-03", "05 May 2001"]
    got = _one(spark, vals, R.parse_release_date, "x string")
    assert got == [dt.date(1990, 9, 5), dt.date(1990, 9, 1), dt.date(1990, 1, 1), None, None, None, None, None,
                   None, None, None, dt.date(2001, 5, 5)]


def test_rating_classes(spark):
    vals = [0, 2.76, 2.77, 3.17, 3.35, 3.52, 3.73, 5, 5.1, -0.1, None]
    assert _one(spark, vals, R.rating_class) == [0, 0, 1, 2, 3, 4, 5, 5, None, None, None]


def test_half_star_classes(spark):
    vals = [0.99, 1, 1.75, 4, 4.3, 4.31, None]
    assert _one(spark, vals, R.half_star_class) == [0.5, 1.0, 1.5, 4.5, 4.5, 5.0, None]


def test_decades(spark):
    df = spark.createDataFrame([(dt.date(y, 6, 1),) for y in (1955, 1959, 1968, 1969, 2022)], "d date")
    got = [r[0] for r in df.select(R.decade(F.col("d"))).collect()]
    assert got == pytest.approx([-1 / 6, 0, 0, 1 / 6, 1])
    labels = [r[0] for r in df.select(R.decade_label(R.decade(F.col("d")))).collect()]
    assert labels == [1950, 1960, 1960, 1970, 2020]


def test_lyrics_footers(spark):
    vals = ["la la12Embed", "laYou might also like3Embed", "born in 1999", "laEmbed7", "la\nEmbed\n", "", "42Embed", None]
    assert _one(spark, vals, R.clean_lyrics, "x string") == [
        "la la", "la", "born in ", "laEmbed", "la\nEmbed\n", "", "", ""]


def test_rounding_is_half_even_on_the_scaled_value(spark):
    assert _one(spark, [0.99996, 0.12345, 0.12355, 0.5], R.round4) == [1.0, 0.1234, 0.1236, 0.5]


AUDIO_OK = dict(danceability=0.5, energy=0.5, key=5, loudness=-6.0, mode=1, speechiness=0.33, acousticness=0.5,
                instrumentalness=0.5, liveness=0.5, valence=0.5, tempo=120.0, duration_ms=200000, time_signature=4)
DDL = ("danceability double, energy double, key int, loudness double, mode int, speechiness double, "
       "acousticness double, instrumentalness double, liveness double, valence double, tempo double, "
       "duration_ms bigint, time_signature int")


def _audio_rows(spark, changes):
    rows = []
    for col, val in changes:
        r = dict(AUDIO_OK)
        r[col] = val
        rows.append(tuple(r[c] for c in AUDIO_OK))
    return spark.createDataFrame(rows, DDL)


@pytest.mark.parametrize("col,kept,dropped", [
    ("danceability", [0.0001, 0.9999], [0.0, 1.0]),
    ("energy", [0.0, 1.0], [1.01]),
    ("key", [0, 11], [-1, 12]),
    ("loudness", [-35.0, -0.1], [0.0, -35.1]),
    ("mode", [0, 1], [2]),
    ("speechiness", [0.6599], [0.0, 0.66]),
    ("duration_ms", [20000], [19999]),
    ("time_signature", [3, 7], [8]),
])
def test_audio_keep_rules(spark, col, kept, dropped):
    df = _audio_rows(spark, [(col, v) for v in kept + dropped]).withColumns(R.repair_audio())
    flags = [r[0] for r in df.select(R.keep_audio()).collect()]
    assert flags == [True] * len(kept) + [False] * len(dropped)


def test_audio_repairs(spark):
    df = _audio_rows(spark, [("tempo", 10.0), ("tempo", 250.0), ("duration_ms", 700000), ("time_signature", 1)])
    out = df.withColumns(R.repair_audio()).collect()
    assert out[0]["tempo"] == 45.0 and out[1]["tempo"] == 220.0
    assert out[2]["duration_ms"] == 600000 and out[3]["time_signature"] == 4


def test_audio_scaling(spark):
    df = spark.createDataFrame([(5, -35.0, 0.33, 120.0, 200000), (5, -20.0, 0.33, 120.0, 200000),
                                (5, -6.0, 0.33, 120.0, 200000)],
                               "key int, loudness double, speechiness double, tempo double, duration_ms bigint")
    for c in ("danceability", "energy", "mode", "acousticness", "instrumentalness", "liveness", "valence"):
        df = df.withColumn(c, F.lit(0.5))
    df = df.withColumn("time_signature", F.lit(4))
    rows = df.select(*[v.alias(k) for k, v in R.scale_audio().items()]).collect()
    assert [r["loudness"] for r in rows] == [0.0, 0.0837, 0.4922]
    assert rows[0]["key"] == 0.4545 and rows[0]["speechiness"] == 0.5
    assert rows[0]["tempo"] == 0.4286 and rows[0]["duration_ms"] == 0.3103 and rows[0]["time_signature"] == 1.0
