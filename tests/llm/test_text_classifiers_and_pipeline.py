"""Odd rows of the text classifiers, and the rows and order of the corpus pipeline.

All texts and insults in here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from groovekit.llm import mixing, quality, toxicity

WORDS = ["karavo", "lodi", "minu", "nepel", "sura", "tadi", "kalo", "mira"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Good and bad texts with odd rows: nulls, empty and very long texts, repeated rows, clashing columns."""
    rows = [(k, prose(k, 60) if k % 3 else "buy now!!! " * (20 + k % 7), "en", f"s{k % 2}", 1) for k in range(240)]
    rows += [(500, None, "en", None, 1), (501, "", None, "s0", None), (502, prose(502, 60_000), "en", "s1", 1), (None, prose(7, 50), "en", "s1", 1)]
    rows += [(7, rows[7][1], "en", "s1", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 == 0)) for k in range(240)], "doc_id long, quality int, toxic int")
    return docs.withColumn("used", F.lit("x")), labels


def test_classifiers_score_every_odd_row(spark, documents):
    docs, _ = documents
    texts = [prose(k, 60) for k in range(60)] + [prose(100 + k, 20) + " you blorgface" for k in range(60)]
    models = [(toxicity.toxicity, toxicity.fit_toxicity(texts, [0] * 60 + [1] * 60, 4)), (quality.quality, quality.fit_quality(texts, [1] * 60 + [0] * 60))]
    for score, model in models:
        rows = score(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        by_id = {r.doc_id: r.score for r in rows}
        assert by_id[500] == by_id[501] and len({r.score for r in rows if r.doc_id == 7}) == 1
        assert score(docs.where("false"), model).collect() == []


def test_toxicity_without_both_labels_scores_every_text_alike(spark, documents):
    docs, _ = documents
    for texts, labels, low, high in (([], [], 0.5, 0.5), (["a b"], [0], 0, 0.01), (["a b"], [1], 0.99, 1)):
        scores = {r.score for r in toxicity.toxicity(docs, toxicity.fit_toxicity(texts, labels)).collect()}
        assert len(scores) == 1 and low <= scores.pop() <= high


def test_budgets_beyond_the_repeats_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "漢字 d", "y")], "doc_id long, text string, source string")
    assert {r.doc_id: r.tokens for r in mixing.mixture(docs).collect()} == {1: 3, 2: 3}
    with pytest.raises(ValueError, match="more than 2.0 uses"):
        mixing.mixture(docs, mixing.Mix(budget=13))


def test_pipeline_keeps_clean_rows_in_mixed_order(spark, documents, tmp_path):
    docs, labels = documents
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert set(docs.columns) <= set(out[0].asDict())
    kept = {r.doc_id for r in out}
    assert {k for k in range(240) if k % 3} <= kept and not kept & {k for k in range(240) if k % 3 == 0} and None in kept
    assert max(sum(r.doc_id == k for r in out) for k in range(240) if k % 3 and k != 7) <= 2
    assert all(len(r.token_ids) > 0 for r in out if r.text)


def test_mixing_uses_rows_with_one_id_separately_and_in_order(spark):
    rows = [(k // 3, prose(k, 10), "en", "big" if k % 4 else "small", 1) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r.text for r in mixed} == {r[1] for r in rows} and len(mixed) <= 500
    assert sum(r.source == "big" for r in mixed) == 300  # each row of the large source once
    halves = [sum(r.source == "small" for r in part) / len(part) for part in (mixed[: len(mixed) // 2], mixed[len(mixed) // 2 :])]
    assert abs(halves[0] - halves[1]) < 0.15
