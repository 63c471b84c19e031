"""Split, baseline guess, scoring tables and one-vs-rest fitting on small invented rows."""

from __future__ import annotations

import os

from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from groovekit.operators import models as M


def test_split_depends_only_on_seed_and_key(spark):
    ids = spark.range(3000).select(F.concat(F.lit("alb"), F.col("id").cast("string")).alias("album_id"))
    a = {r["album_id"]: r["side"] for r in M.split_sides(ids).collect()}
    b = {r["album_id"]: r["side"] for r in M.split_sides(ids.repartition(7).orderBy(F.desc("album_id"))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 0.02
    fewer = {r["album_id"]: r["side"] for r in M.split_sides(ids.where(F.col("album_id") < "alb5")).collect()}
    assert all(a[k] == v for k, v in fewer.items())


def test_random_guess_is_balanced_and_repeatable(spark):
    test = spark.range(2000).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("album_id"),
                                    F.lit(2).alias("rating"))
    g1 = {r["album_id"]: r["predicted"] for r in M.random_guess(test).collect()}
    g2 = {r["album_id"]: r["predicted"] for r in M.random_guess(test.repartition(5)).collect()}
    assert g1 == g2 and set(g1.values()) == {3, 4}
    assert 0.45 <= sum(v == 3 for v in g1.values()) / len(g1) <= 0.55


def test_accuracy_and_full_confusion_grid(spark):
    preds = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("c", 5, 5), ("d", 0, 1)],
                                  "album_id string, rating int, predicted int")
    acc = M.accuracy(preds).collect()[0]
    assert (acc["n"], acc["correct"], acc["accuracy"]) == (4, 2, 0.5)
    cells = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion(preds).collect()}
    assert len(cells) == 36 and sum(cells.values()) == 4
    assert cells[(1, 2)] == 1 and cells[(0, 1)] == 1 and cells[(3, 3)] == 0


def test_one_vs_rest_fits_on_classes_present(spark):
    # Two separable classes (1 and 4) out of six; the others never occur.
    rows = [(float(x), [float(x), 1.0]) for x in (1, 1, 1, 4, 4, 4)]
    df = spark.createDataFrame([(1.0 if x < 2 else 4.0, f) for x, f in rows], "label double, f array<double>")
    df = df.withColumn("features", array_to_vector("f"))
    preds = M.fit_on_present_classes(OneVsRest(classifier=LinearSVC()), df, df)
    assert {r["prediction"] for r in preds.collect()} <= {1.0, 4.0}
    one = df.where(F.col("label") == 1.0)
    assert {r["prediction"] for r in M.fit_on_present_classes(OneVsRest(classifier=LinearSVC()), one, df)
            .collect()} == {1.0}


def test_feedforward_beats_baseline_and_repeats(spark, data_dir):
    from groovekit.plans import jobs

    # sf0.1: its test side holds about 300 albums; at sf0.01 it holds 32, too few to compare two classifiers.
    tables = os.path.join(data_dir, "sf0.1")
    preds = {r["album_id"]: (r["rating"], r["predicted"]) for r in jobs.train_feedforward(spark, tables).collect()}
    base = {r["album_id"]: (r["rating"], r["predicted"]) for r in jobs.random_baseline(spark, tables).collect()}
    assert preds and preds.keys() == base.keys()
    assert all(0 <= p <= 5 for _, p in preds.values())
    acc = sum(r == p for r, p in preds.values()) / len(preds)
    acc_base = sum(r == p for r, p in base.values()) / len(base)
    assert acc >= acc_base
    again = {r["album_id"]: (r["rating"], r["predicted"]) for r in jobs.train_feedforward(spark, tables).collect()}
    assert again == preds
