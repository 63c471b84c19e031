"""Refreshing the training set reads new rows only and rebuilds only the albums they touch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from groovekit.config import new_run_dir
from groovekit.plans import jobs
from groovekit.plans.build import AlbumBuild
from groovekit.plans.refresh import FIRST_UNTIL, RatingSnapshots, landed_between


def _rows(df):
    return {r.album_id: (None if r.feature is None else tuple(r.feature), r.rating) for r in df.collect()}


@pytest.fixture(scope="module")
def snapshots(spark, medium):
    """A first snapshot of the earlier rows and a refresh with the later ones."""
    out = RatingSnapshots(spark, new_run_dir(spark, "snapshots"), AlbumBuild(spark, medium).maps)
    out.refresh(landed_between(spark, medium, end=FIRST_UNTIL))
    out.refresh(landed_between(spark, medium, start=FIRST_UNTIL))
    return out


def test_refresh_without_new_rows_changes_nothing(spark, medium, snapshots):
    before = snapshots.last()
    again = snapshots.refresh(landed_between(spark, medium, end="1970-01-01 00:00:00"))
    assert {r.change for r in again.select("change").collect()} == {"unchanged"}
    assert _rows(again) == _rows(jobs.dataset_flat(spark, medium))
    last = snapshots.last()
    assert last["number"] == before["number"] + 1
    assert snapshots.read(last["folders"][-1:], "rebuilt").count() == 0
    # The earlier snapshot still stands as it was written.
    assert _rows(snapshots.read(before["folders"][-1:], "flatten/parquet")) == _rows(again)


def test_rows_that_landed_before_do_no_harm(spark, medium, snapshots):
    again = snapshots.refresh(landed_between(spark, medium))
    assert {r.change for r in again.select("change").collect()} == {"unchanged"}
    assert _rows(again) == _rows(jobs.dataset_flat(spark, medium))


def test_only_touched_albums_are_rebuilt(spark, medium, snapshots):
    """A new chart line, made up here, moves one album to another rating class."""
    none = landed_between(spark, medium, end="1970-01-01 00:00:00")
    build = AlbumBuild(spark, medium)
    album = build.clean_albums.orderBy("album_id").first()
    line = build.chart_entries.where((F.col("artist") == album.artist) & (F.col("album") == album.album) & F.col("genres").isNotNull())
    line = line.orderBy(F.desc("entry_id")).limit(1)
    old = _rows(snapshots.read(snapshots.last()["folders"][-1:], "flatten/parquet"))
    rating = 4.5 if old[album.album_id][1] != 5 else 1.0
    new = line.withColumns({"page": F.lit(1), "entry_id": F.lit(10**12), "rym_rating": F.lit(rating), "ratings": F.lit("5,000"), "release_date": F.lit("1990")})
    result = snapshots.refresh(none._replace(charts=new))
    changed = {r.album_id for r in result.where("change <> 'unchanged'").collect()}
    rebuilt = {r.album_id for r in snapshots.read(snapshots.last()["folders"][-1:], "rebuilt").collect()}
    assert changed == {album.album_id} and album.album_id in rebuilt and len(rebuilt) < len(old) / 2
    assert _rows(result)[album.album_id][1] == (5 if rating == 4.5 else 0)


def test_a_stopped_refresh_leaves_the_last_snapshot(spark, medium, snapshots, monkeypatch):
    before = snapshots.last()

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr("groovekit.plans.refresh.write_dataset", stopped)
    with pytest.raises(InterruptedError):
        snapshots.refresh(landed_between(spark, medium))
    assert snapshots.last() == before
    monkeypatch.undo()
    again = snapshots.refresh(landed_between(spark, medium, end="1970-01-01 00:00:00"))
    assert {r.change for r in again.select("change").collect()} == {"unchanged"}
