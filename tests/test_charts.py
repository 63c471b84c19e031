"""Chart cleaning on invented chart lines, and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from groovekit import schemas as S
from groovekit.operators import genres as G
from groovekit.plans.build import clean_charts, latest_lines, ingest_charts
from groovekit.sources.tables import read_csv, write_csv

ENTRY_DDL = ("entry_id bigint, scraped_at timestamp, chart_year int, page int, position int, language string, "
             "artist string, album string, release_date string, rym_rating double, ratings string, genres string")

MAPS = {"before": {}, "main": {"brass folk": ["brass", "folk"], "art folk": ["folk"]}, "after": {}}


def _entries(spark, rows):
    full = [(o, None, 1990, 1, 1, "en", a, al, d, r, n, g) for o, a, al, d, r, n, g in rows]
    return spark.createDataFrame(full, ENTRY_DDL)


def test_clean_charts_steps_in_order(spark):
    rows = [
        (1, "A", "One", "1990", 3.5, "900", "Art Folk"),
        (2, "A", "One", "5 September 1990", 3.5, "1,234", "Brass Folk, Zzz"),
        (3, "A", "Two", "1991", 3.5, "500", "Art Folk"),
        (4, "A", "Two", "1991", 3.5, "49", "Art Folk"),
        (5, "A", "Three", "1992", 3.5, "50", "Zzz, Yyy"),
        (6, "A", "Three", "1992", 3.5, "80", None),
        (7, "A", "Four", "TBA", 3.5, "80", "Art Folk"),
        (8, "A ", "One", "1993", 3.5, "", "Art Folk"),
    ]
    out = {r["album"]: r for r in clean_charts(latest_lines(_entries(spark, rows)), MAPS).collect()}
    assert set(out) == {"One", "Three"}
    assert out["One"]["date"] == dt.date(1990, 9, 5)
    assert out["One"]["ratings_number"] == 1234
    assert out["One"]["genres"] == ["brass", "folk"]
    assert out["Three"]["ord"] == 5 and out["Three"]["genres"] == ["unknown"]


def test_staged_mapping(spark):
    maps = {"before": {"Hip Hop": ["hip-hop"]}, "main": {"hip-hop": ["hip-hop"], "brass folk": ["brass", "folk"]},
            "after": {"hip-hop": ["hip"], "brass": ["brass", "folk"], "folk": ["folk"]}}
    df = spark.createDataFrame([("Hip Hop",), ("Brass Folk",), ("Nope",)], "tag string")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(G.map_genres(F.array("tag"), maps, staged=True)).collect()]
    assert got == [["hip"], ["brass", "folk"], ["unknown"]]


def test_ingest_filters_and_rank(spark):
    rows = [(10, None, 1985, 3, 1, "en", "a", "x", "1985", 3.0, "60", "Folk"),
            (11, None, 1979, 3, 1, "en", "a", "y", "1979", 3.0, "60", "Folk"),
            (12, None, 1984, 26, 1, "en", "a", "z", "1984", 3.0, "60", "Folk"),
            (13, None, 1984, 2, 1, None, "a", "w", "1984", 3.0, "60", "Folk"),
            (14, None, 1984, 2, 1, "en", "a", "v", "1984", 3.0, "60", "Folk"),
            (15, None, 1984, 2, 1, "EN", "a", "u", "1984", 3.0, "60", "Folk")]
    out = ingest_charts(spark.createDataFrame(rows, ENTRY_DDL)).orderBy("rank").collect()
    assert [(r["ord"], r["rank"]) for r in out] == [(14, 1), (10, 2)]


def test_csv_round_trip_keeps_odd_names(spark):
    # Invented chart rows with commas, quotes, brackets, spaces and null-like names.
    rows = [("None", 'Say "Hi", Bye', 1, dt.date(1990, 1, 1), 3.5, 60, ["folk", "pop"]),
            (" N/A ", "Ünïcode [x] (y)", 2, dt.date(1991, 2, 3), None, 70, ["unknown"]),
            ("Line\nBreak", "x" * 300, 3, dt.date(1992, 3, 4), 4.0, 80, ["a"])]
    df = spark.createDataFrame(rows, S.CLEAN_CHARTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "charts.csv")
    write_csv(df, path)
    back = read_csv(spark, path, S.CLEAN_CHARTS)
    assert sorted(back.collect(), key=lambda r: r["ord"]) == sorted(df.collect(), key=lambda r: r["ord"])


def test_csv_sink_refuses_existing_target_and_checks_header(spark):
    import pytest

    from groovekit.sources.tables import SchemaMismatch, check_columns

    # Invented rows, one per write.
    first = spark.createDataFrame([("A", "B", 1, dt.date(1990, 1, 1), 3.0, 50, ["folk"])], S.CLEAN_CHARTS)
    second = spark.createDataFrame([("C", "D", 2, dt.date(1991, 1, 1), 4.0, 60, ["pop"])], S.CLEAN_CHARTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "charts.csv")
    write_csv(first, path)
    with pytest.raises(FileExistsError):
        write_csv(second, path)
    write_csv(second, path, mode="overwrite")
    assert [r["artist"] for r in read_csv(spark, path, S.CLEAN_CHARTS).collect()] == ["C"]
    wrong = S.CLEAN_CHARTS.fields[1:] + S.CLEAN_CHARTS.fields[:1]
    with pytest.raises(SchemaMismatch):
        read_csv(spark, path, type(S.CLEAN_CHARTS)(wrong))
    check_columns(["b", "a"], ["a", "b"], "same_set")
    check_columns(["a", "b", "c"], ["a", "b"], "subset")
    with pytest.raises(SchemaMismatch):
        check_columns(["b", "a"], ["a", "b"], "ordered")
    with pytest.raises(SchemaMismatch):
        check_columns(["a"], ["a", "b"], "subset")
