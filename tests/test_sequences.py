"""Top-16 selection, padding and dataset layouts on hand-built albums."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from groovekit.operators import sequences as Q
from groovekit.operators.ranking import top_n
from groovekit.schemas import AUDIO


def _tracks(spark, album, numbers, values, ords=None):
    ords = ords or list(range(len(numbers)))
    rows = []
    for n, v, o in zip(numbers, values, ords):
        rows.append((album, n, o, *([float(v)] * len(AUDIO))))
    ddl = "album_id string, song_number int, ord bigint, " + ", ".join(f"{c} double" for c in AUDIO)
    return spark.createDataFrame(rows, ddl)


def _slots(df, fill="repeat", length=16):
    out = Q.explode_slots(Q.album_sequences(df, length, fill)).orderBy("album_id", "slot").collect()
    return [(r["song_number"], r["is_pad"], r["danceability"]) for r in out]


def test_four_tracks_repeat_four_times(spark):
    got = _slots(_tracks(spark, "a", [1, 2, 3, 4], [0.1, 0.2, 0.3, 0.4]))
    assert len(got) == 16
    assert [v for _, _, v in got] == [0.1, 0.2, 0.3, 0.4] * 4
    assert [n for n, _, _ in got] == list(range(1, 17))
    assert [p for _, p, _ in got] == [False] * 4 + [True] * 12


def test_sixteen_tracks_unchanged(spark):
    got = _slots(_tracks(spark, "a", list(range(1, 17)), [i / 100 for i in range(16)]))
    assert [p for _, p, _ in got] == [False] * 16


def test_pads_are_numbered_from_the_row_count(spark):
    # Real numbers 1, 2, 5, 9 with length 8: pads 5..8 copy rows 0..3 and sort among the real rows.
    got = _slots(_tracks(spark, "a", [1, 2, 5, 9], [0.1, 0.2, 0.5, 0.9]), length=8)
    assert got == [(1, False, 0.1), (2, False, 0.2), (5, False, 0.5), (5, True, 0.1), (6, True, 0.2),
                   (7, True, 0.5), (8, True, 0.9), (9, False, 0.9)]


def test_mean_fill(spark):
    got = _slots(_tracks(spark, "a", [1, 2, 3, 4], [0.1, 0.2, 0.3, 0.6]), fill="mean")
    assert [n for n, _, _ in got[4:]] == list(range(5, 17))
    assert all(v == pytest.approx(0.3) for _, _, v in got[4:])


def test_top_sixteen_keeps_largest_numbers_with_ord_ties(spark):
    # Numbers 1..17 (ords 0..16) and a second number 2 with ord 17: the tie at
    # the cut is won by the smaller ord.
    df = _tracks(spark, "a", list(range(1, 18)) + [2], [0.5] * 18, ords=list(range(18)))
    kept = top_n(df, "album_id", 16, [F.col("song_number").desc(), F.col("ord").asc()])
    rows = kept.select("song_number", "ord").collect()
    assert sorted(r["song_number"] for r in rows) == list(range(2, 18))
    assert 17 not in [r["ord"] for r in rows]


def test_stats_and_flat_widths(spark):
    seq = Q.album_sequences(_tracks(spark, "a", [1, 2, 3, 4], [0.1, 0.2, 0.3, 0.4]))
    row = seq.select(Q.flat_values(F.col("seq")).alias("f"),
                     Q.sequence_stats(F.col("seq"), ["song_number"] + AUDIO).alias("s")).collect()[0]
    assert len(row["f"]) == 16 * 13 == len(Q.flat_names())
    assert len(row["s"]) == 56 == len(Q.stats_names(["song_number"] + AUDIO))
    assert row["s"][0] == pytest.approx(8.5)
    assert row["s"][1] == pytest.approx(0.25)
