"""Global positions and batches against a plain-Python sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from groovekit.operators.ranking import batches, position


def test_position_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1.0, 2.5, 2.5, 3.0]), i * 3 + rnd.randint(0, 2)) for i in range(500)]
    df = spark.createDataFrame(rows, "r double, o bigint").repartition(5)
    got = {r["o"]: r["pos"] for r in position(df, ["r"], "o").collect()}
    order = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert got == {o: i for i, (_, o) in enumerate(order)}


def test_position_from_one_without_prefix(spark):
    df = spark.createDataFrame([(o,) for o in [50, 3, 7, 1000000]], "o bigint")
    got = sorted((r["o"], r["p"]) for r in position(df, [], "o", name="p", start=1).collect())
    assert got == [(3, 1), (7, 2), (50, 3), (1000000, 4)]


def test_batches(spark):
    df = spark.createDataFrame([(f"id{i}", i) for i in range(45)], "id string, seq bigint")
    out = batches(df, "id", "seq", 20).orderBy("batch").collect()
    assert [(r["batch"], r["n"]) for r in out] == [(0, 20), (1, 20), (2, 5)]
    assert out[2]["ids"] == ",".join(f"id{i}" for i in range(40, 45))
    assert F is not None


def test_position_with_sparse_ids(spark):
    # Ids spaced a million apart, like the ords of unnested responses.
    rows = [(i * 1_000_000 + j, f"s{i}-{j}") for i in range(50) for j in (0, 3, 7)]
    df = spark.createDataFrame(rows, "ord bigint, song string")
    got = {r["song"]: r["seq"] for r in position(df, [], "ord", name="seq").collect()}
    want = {s: k for k, (_, s) in enumerate(sorted(rows))}
    assert got == want
