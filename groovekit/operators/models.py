"""Rating-class models on MLlib: split, fit, predict and score.

Training rows stay distributed: feature arrays become MLlib vectors with
``array_to_vector`` and every estimator is an MLlib one.  Only model
parameters and single scores reach the driver.
"""

from __future__ import annotations

import time

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier,
    NaiveBayes, OneVsRest, RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_CLASSES = 6
SEED = 42
TEST_SHARE = 0.2


def unit_hash(seed: int, key: Column, salt: str = "") -> Column:
    """A repeatable value in [0, 1) from the seed and a key (first 32 bits of an MD5)."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{salt}{seed}"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0


def split_sides(df: DataFrame, key: str = "album_id", test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``side``: 'test' or 'train', a function of seed and key only, so it
    does not change with partitioning, order or other rows."""
    return df.withColumn("side", F.when(unit_hash(seed, F.col(key)) < test, F.lit("test")).otherwise(F.lit("train")))


def labelled(df: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Rows with a label as MLlib input: ``features`` vector and nominal ``label``."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": "label"}}
    return df.where(F.col("rating").isNotNull()).select(
        "*", array_to_vector(F.col("feature")).alias("features"),
        F.col("rating").cast("double").alias("label", metadata=meta),
    )


def feedforward(layers: tuple[int, ...] = (256, 128, 64, 32), iters: int = 100, rate: float = 0.001,
                batch: int = 8196, activation: bool = False, seed: int = SEED, l2: float = 0.01,
                num_features: int | None = None, num_classes: int = NUM_CLASSES) -> Estimator:
    """The dense classifier.  Without activations a stack of dense layers is one
    linear map, so it is fitted as a multinomial linear model (cross-entropy
    loss).  A small L2 term (``l2``) stands in for the few small steps of the
    layered training: on separable training rows an unpenalised fit has no
    finite optimum and its weights grow until the iteration cap.  With
    ``activation=True`` the layered network with sigmoid units is fitted by
    gradient descent instead."""
    if not activation:
        return LogisticRegression(family="multinomial", maxIter=iters, regParam=l2)
    if num_features is None:
        raise ValueError("num_features is needed for the layered network")
    return MultilayerPerceptronClassifier(
        layers=[num_features, *layers, num_classes], maxIter=iters, stepSize=rate, blockSize=batch,
        solver="gd", seed=seed,
    )


def predictions(model, test: DataFrame, with_scores: bool = True) -> DataFrame:
    out = model.transform(test)
    cols = ["album_id", F.col("rating").cast("int").alias("rating"), F.col("prediction").cast("int").alias("predicted")]
    if with_scores:
        cols.append(vector_to_array(F.col("rawPrediction")).alias("scores"))
    return out.select(*cols)


def accuracy(preds: DataFrame) -> DataFrame:
    """n, correct and their ratio."""
    return preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted") == F.col("rating")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")))


def confusion(preds: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Counts by (actual, predicted) over every class pair, zero cells included."""
    spark = preds.sparkSession
    grid = spark.range(num_classes * num_classes).select(
        (F.col("id") / num_classes).cast("int").alias("actual"), (F.col("id") % num_classes).cast("int").alias("predicted")
    )
    counts = preds.groupBy(F.col("rating").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def random_guess(test: DataFrame, classes: tuple[int, ...] = (3, 4), seed: int = SEED) -> DataFrame:
    """Predict one of ``classes`` uniformly, as a repeatable function of seed and album."""
    pick = F.floor(unit_hash(seed, F.col("album_id"), salt="guess") * len(classes)).cast("int") + 1
    return test.select(
        "album_id", F.col("rating").cast("int").alias("rating"),
        F.element_at(F.array(*[F.lit(c) for c in classes]), pick).alias("predicted"),
    )


def leaderboard_estimators(seed: int = SEED) -> dict[str, Estimator]:
    """Default classifiers compared on one split (the linear SVM is binary in
    MLlib, so it runs one-vs-rest over the six classes)."""
    return {
        "LogisticRegression": LogisticRegression(family="multinomial"),
        "DecisionTreeClassifier": DecisionTreeClassifier(seed=seed),
        "RandomForestClassifier": RandomForestClassifier(seed=seed),
        "NaiveBayes": NaiveBayes(),
        "LinearSVC": OneVsRest(classifier=LinearSVC(), parallelism=NUM_CLASSES),
    }


def score_table(preds: DataFrame) -> dict[str, float]:
    """Accuracy, balanced accuracy (mean recall over classes present) and weighted F1.

    The (label, prediction) pairs are checkpointed first, so the three scores
    read them instead of re-running the model (a one-vs-rest model runs one
    pass per class)."""
    preds = preds.select("label", "prediction").checkpoint(eager=True)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    acc = ev.evaluate(preds, {ev.metricName: "accuracy"})
    f1 = ev.evaluate(preds, {ev.metricName: "f1"})
    rec = preds.groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("r"))
    bal = rec.agg(F.avg("r")).collect()[0][0]
    return {"accuracy": acc, "balanced_accuracy": float(bal) if bal is not None else 0.0, "weighted_f1": f1}


def _present_classes(train: DataFrame) -> list[float]:
    """Distinct labels of a training side (at most ``NUM_CLASSES`` values)."""
    return sorted(r["label"] for r in train.select("label").distinct().limit(NUM_CLASSES + 1).collect())


def fit_on_present_classes(est: Estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit ``est`` on the classes present in ``train`` and predict ``test``.

    One-vs-rest over binary learners needs both labels in every binary
    problem, so a class missing from the training side would stop the fit.
    Labels are indexed densely over the present classes and predictions are
    mapped back; with a single present class every prediction is that class.
    """
    present = _present_classes(train)
    if len(present) < 2:
        return test.withColumn("prediction", F.lit(present[0] if present else None).cast("double"))
    classes = F.array(*[F.lit(float(c)) for c in present])
    dense = (F.array_position(classes, F.col("label")) - 1).cast("double")
    model = est.fit(train.withColumn("label", dense))
    out = model.transform(test)
    return out.withColumn("prediction", F.element_at(classes, F.col("prediction").cast("int") + 1))


def fit_leaderboard(train: DataFrame, test: DataFrame, seed: int = SEED) -> list[tuple]:
    """Fit each default classifier and score it on the same test rows."""
    rows = []
    scaler = MinMaxScaler(inputCol="features", outputCol="scaled").fit(train)
    for name, est in leaderboard_estimators(seed).items():
        tr, te = train, test
        if name == "NaiveBayes":
            tr = scaler.transform(train).drop("features").withColumnRenamed("scaled", "features")
            te = scaler.transform(test).drop("features").withColumnRenamed("scaled", "features")
            te = te.withColumn("features", array_to_vector(F.transform(
                vector_to_array("features"), lambda x: F.greatest(x, F.lit(0.0)))))
        t = time.time()
        if isinstance(est, OneVsRest):
            preds = fit_on_present_classes(est, tr, te)
            secs = time.time() - t
        else:
            model = est.fit(tr)
            secs = time.time() - t
            preds = model.transform(te)
        s = score_table(preds)
        rows.append((name, s["accuracy"], s["balanced_accuracy"], s["weighted_f1"], secs))
    return rows
