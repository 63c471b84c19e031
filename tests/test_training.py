"""Boosted trees against brute force, and the jobs that learn from the training sets.

The jobs run on the largest tables, whose test side holds about 300 albums; on fewer, chance decides
which of two classifiers looks better.
"""

from __future__ import annotations

import os
import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from groovekit.config import new_run_dir
from groovekit.operators import models as M
from groovekit.operators.boosting import BINS, BoostedTrees, Boosting, fit_boosted, scored
from groovekit.plans import jobs, training
from groovekit.plans.build import AlbumBuild


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: the class follows two features; one feature never changes."""
    r = np.random.default_rng(4)
    x = np.round(r.random((500, 4)), 2)
    x[:, 2] = 0.5
    return x, (x[:, 0] > 0.6).astype(int) + 2 * (x[:, 1] > 0.3)


def _table(spark, x, y):
    return spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, y)], "feature array<double>, rating int")


def test_first_split_is_the_best_of_all(spark, rows):
    x, y = rows
    x = np.round(x * 20) / 20  # fewer values than bins, so every threshold is tried
    how = Boosting(classes=4, depth=1, rounds=1, rate=1.0)
    model = fit_boosted(_table(spark, x, y), how)
    start = np.log([(sum(y == c) + 1) / (len(y) + 4) for c in range(4)])
    p = np.exp(start) / np.exp(start).sum()
    for c in range(4):
        g, h = p[c] - (y == c), np.full(len(y), 2 * p[c] * (1 - p[c]))
        worth = lambda side: g[side].sum() ** 2 / (h[side].sum() + how.ridge)
        gains = {(f, t): worth(x[:, f] <= t) + worth(x[:, f] > t) - worth(x[:, f] < 9) for f in range(4) for t in set(x[:, f])
                 if min(h[x[:, f] <= t].sum(), h[x[:, f] > t].sum()) >= how.least_weight}
        found = int(model.feature[0, c, 0]), float(model.threshold[0, c, 0])
        assert gains[found] == pytest.approx(max(gains.values()), rel=1e-5) == pytest.approx(model.gain[0, c, 0], rel=1e-4)
        left = x[:, found[0]] <= found[1]
        expected = [start[c] - g[side].sum() / (h[side].sum() + how.ridge) for side in (left, ~left)]
        assert model.margins(x)[:, c] == pytest.approx(np.where(left, *expected), rel=1e-4)


def test_trees_learn_the_rule_whatever_the_partitioning(spark, rows, monkeypatch):
    x, y = rows
    how = Boosting(classes=6, depth=3, rounds=12)
    model = fit_boosted(_table(spark, x, y), how)
    monkeypatch.setattr("groovekit.operators.boosting.TASK_ROWS", 90)
    other = fit_boosted(_table(spark, x[::-1], y[::-1]).repartition(7), how)
    assert all(np.array_equal(getattr(model, a), getattr(other, a)) for a in ("feature", "threshold", "value"))
    margins = model.margins(x)
    assert margins.shape == (500, 6) and (margins.argmax(axis=1) == y).mean() > 0.97  # classes 4 and 5 have no rows
    shares = dict(model.importance(["a", "b", "flat", "noise"]))
    assert sum(shares.values()) == pytest.approx(1) and shares["flat"] == 0 and min(shares["a"], shares["b"]) > shares["noise"]
    path = os.path.join(new_run_dir(spark, "trees"), "model")
    model.save(spark, path)
    table = _table(spark, x, y)
    found = scored(BoostedTrees.load(spark, path), table, ["rating"]).collect()
    assert sorted((r.rating, r.predicted, *r.scores) for r in found) == sorted(
        (int(c), int(m.argmax()), *m.tolist()) for c, m in zip(y, margins))
    assert scored(model, table.where("false"), ["rating"]).collect() == []
    with pytest.raises(ValueError, match="no rows"):
        fit_boosted(table.where("false"), how)


@pytest.mark.parametrize("task_rows", [90, 50_000])
def test_driver_gets_splits_and_no_sums(spark, rows, monkeypatch, task_rows):
    x, y = rows
    sent, collect = [], RDD.collect

    def weighed(rdd):
        found = collect(rdd)
        sent.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", weighed)
    monkeypatch.setattr("groovekit.operators.boosting.TASK_ROWS", task_rows)
    fit_boosted(_table(spark, np.tile(x, 10), y), Boosting(classes=4, depth=3, rounds=2))
    assert len(sent) == 6 and max(sent) < 10 * x.shape[1] * BINS * 8  # one number for each feature and bin is more


@pytest.fixture(scope="module")
def large(data_dir):
    return os.path.join(data_dir, "sf0.1")


def _accuracy(rows, name="predicted"):
    return sum(r[name] == r.rating for r in rows) / len(rows)


def test_boosted_jobs_share_one_model_that_beats_guessing(spark, large, monkeypatch):
    preds = training.train_boosted_trees(spark, large).collect()
    base = jobs.random_baseline(spark, large).collect()
    assert {r.album_id for r in preds} == {r.album_id for r in base} and _accuracy(preds) > _accuracy(base) + 0.1
    assert all(len(r.scores) == 6 and r.scores[r.predicted] == max(r.scores) for r in preds)

    def again(*_):
        raise AssertionError("the saved model was not used")

    monkeypatch.setattr(training, "fit_boosted", again)
    ranked = training.feature_importance(spark, large).orderBy("rank").collect()
    assert [r.feature for r in ranked] == [r.feature for r in sorted(ranked, key=lambda r: (-r.importance, r.feature))]
    assert sum(r.importance for r in ranked) == pytest.approx(1)

    found = {r.album_id: r for r in training.predict_unrated_albums(spark, large).collect()}
    build = AlbumBuild(spark, large)
    assert found and not found.keys() & {r.album_id for r in build.album_features.select("album_id").collect()}
    lines = build.chart_entries.where("page <= 25 AND release_date IS NOT NULL AND genres <> '' AND rym_rating IS NOT NULL AND ratings <> ''")
    votes = {(r.artist, r.album): r.v for r in lines.groupBy("artist", "album").agg(F.max_by("ratings", "entry_id").alias("v")).collect()}
    assert sum(int(votes[r.artist, r.album].replace(",", "")) < 50 for r in found.values()) >= 0.95 * len(found)  # some dates don't parse


def test_lyrics_and_audio_beat_guessing_and_ignore_test_ratings(spark, large, monkeypatch):
    preds = training.train_lyrics_audio(spark, large).collect()
    base = jobs.random_baseline(spark, large).collect()
    assert {r.album_id for r in preds} == {r.album_id for r in base}
    assert min(_accuracy(preds), _accuracy(preds, "predicted_audio")) > _accuracy(base)
    made, test_side = training.lyrics_rating_dataset, [r.album_id for r in base]

    def other_ratings(*args):
        rows = made(*args)
        return rows.withColumn("rating", F.when(F.col("album_id").isin(test_side), (F.col("rating") + 1) % 6).otherwise(F.col("rating")))

    monkeypatch.setattr(training, "lyrics_rating_dataset", other_ratings)
    again = training.train_lyrics_audio(spark, large).collect()
    assert {(r.album_id, r.predicted, r.predicted_audio) for r in again} == {(r.album_id, r.predicted, r.predicted_audio) for r in preds}


def test_folds_follow_the_artist_and_hide_their_ratings(spark):
    albums = [(f"a{k}", name) for k, name in enumerate(["The Mocks", "mocks", "Mocks ", "Fakes", "[Fakes]"] + [f"Band {n}" for n in range(60)])]
    folds = {r.album_id: r.fold for r in training.artist_folds(spark.createDataFrame(albums, "album_id string, artist string")).collect()}
    assert folds["a0"] == folds["a1"] == folds["a2"] and folds["a3"] == folds["a4"]
    assert set(folds.values()) == set(range(5))

    def classes(first_fold_rating):
        """Two rows per made-up album; its class shows in its first value."""
        rows = [(a, [float(k % 3), slot], first_fold_rating if fold == 0 else k % 3, fold)
                for k, (a, fold) in enumerate(sorted(folds.items())) for slot in (0.0, 1.0)]
        df = M.labelled(spark.createDataFrame(rows, "album_id string, feature array<double>, rating int, fold int"))
        return {r.album_id: r.predicted for r in training.classes_from_other_folds(df, "predicted").collect()}

    found, again = classes(5), classes(1)
    assert len(found) == len(folds)
    unseen = [a for a, fold in folds.items() if fold == 0]
    assert {a: found[a] for a in unseen} == {a: again[a] for a in unseen}
    assert all(found[a] == sorted(folds).index(a) % 3 for a in unseen)


def test_a_single_fold_has_nothing_to_learn_from(spark):
    rows = M.labelled(spark.createDataFrame([("a", [1.0], 2, 3), ("b", [0.0], 1, 3)], "album_id string, feature array<double>, rating int, fold int"))
    assert sorted(map(tuple, training.classes_from_other_folds(rows, "predicted").collect())) == [("a", None), ("b", None)]
