"""Neighbour search, hard negatives and fill-in-the-middle texts against brute force and round trips.

All vectors and texts in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from groovekit.llm.fill_middle import fill_in_middle, restore
from groovekit.llm.hard_negatives import Mining, hard_negatives
from groovekit.llm.one_bit_search import nearest, one_bit_index

VECTORS = "vec_id long, embedding array<double>, label int, id string, vector string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Loose groups of vectors, many copies of one, ties, and vectors that take no part."""
    r = np.random.default_rng(3)
    centres = r.standard_normal((6, 24))
    out = [(k, (centres[k % 6] + r.standard_normal(24)).tolist(), k % 6, "x", "y") for k in range(900)]
    out += [(1000 + k, out[7][1], k % 3, None, "y") for k in range(300)]
    odd = [None, [], [0.0] * 24, [1.0, None], [NAN] * 24, [INF] * 24, [0.5, -0.25]]
    out += [(2000 + k, v, 1, "x", None) for k, v in enumerate(odd)]
    return out + [(None, out[0][1], 1, "x", "y"), (2100, out[0][1], None, "x", "y")]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, VECTORS).repartition(5).cache()


def table(rows, labelled: bool, zero: bool):
    """Ids, padded vectors and labels of the rows that take part."""
    def takes_part(i, v, label):
        filled = i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
        return filled and (not labelled or label is not None) and (zero or any(v))

    kept = [(i, v + [0.0] * (24 - len(v)), label) for i, v, label, *_ in rows if takes_part(i, v, label)]
    return np.array([i for i, *_ in kept]), np.array([v for _, v, _ in kept]), [label for *_, label in kept]


def test_neighbours_have_exact_scores_and_high_recall(vectors, rows):
    index, codes = one_bit_index(vectors)
    found = {}
    for r in nearest(index, codes, "id % 10 = 0", k=15).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids, x, _ = table(rows, labelled=False, zero=False)
    assert set(found) == {int(i) for i in ids if i % 10 == 0}
    hits = 0
    for q, got in found.items():
        scores = dict(zip(ids.tolist(), x @ x[ids.tolist().index(q)]))
        del scores[q]
        got.sort()
        assert [rank for rank, *_ in got] == list(range(1, 16))
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in got)
        fifteenth = sorted(scores.values())[-15]
        hits += sum(s >= fifteenth - 1e-9 for *_, s in got)
    assert hits >= 0.97 * 15 * len(found)


def test_neighbours_of_small_and_empty_tables(spark, vectors):
    index, codes = one_bit_index(vectors.where("vec_id < 3"))
    found = nearest(index, codes, "id = 0").collect()
    assert sorted(r.vec_id for r in found) == [1, 2]
    index, codes = one_bit_index(vectors.where("false"))
    assert nearest(index, codes, "id = 0").collect() == []


def brute_negatives(rows, mining, is_anchor):
    ids, x, labels = table(rows, labelled=True, zero=True)
    x = np.floor(256 * x).astype(np.int64)
    out = []
    for i, anchor, label in zip(ids.tolist(), x, labels):
        if not is_anchor(i):
            continue
        order = sorted(zip((-(x @ anchor)).tolist(), ids.tolist(), labels))
        positives = [(p, -s) for s, p, other in order if other == label and p != i][: mining.positives]
        for p, score in positives:
            inside = [(n, -s) for s, n, other in order if other != label and mining.least * score <= -100 * s <= mining.most * score]
            out += [(i, p, k + 1, n, score, s) for k, (n, s) in enumerate(inside[: mining.negatives])]
    return sorted(out)


@pytest.mark.parametrize("mining", [Mining(), Mining(positives=2, negatives=40, least=0, most=100)])
def test_hard_negatives_match_brute_force(vectors, rows, mining):
    found = hard_negatives(vectors, "id % 50 = 0", mining)
    expected = brute_negatives(rows, mining, lambda i: i % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_hard_negatives_of_empty_tables_and_large_values(spark, vectors):
    assert hard_negatives(vectors.where("false"), "true").collect() == []
    assert hard_negatives(vectors, "false").collect() == []
    big = 2.0**19  # scores beyond the range in which doubles are exact
    rows = [(1, [big, 1.0], 0), (2, [big, 2.0], 0), (3, [big * 0.75, 1.0], 1), (4, [big * 0.75, 1.0 + 1 / 256], 1)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "id = 1").collect()
    square = (int(big) * 256) ** 2
    assert [(r.negative_id, r.negative_score) for r in found] == [(4, square * 3 // 4 + 256 * 257), (3, square * 3 // 4 + 256 * 256)]
    huge = spark.createDataFrame([(1, [1e200], 0)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="does not fit"):
        hard_negatives(huge, "true")


def test_middles_match_a_plain_cut_and_come_back(spark):
    r = random.Random(5)
    texts = ["", None, " ", "one", " one ", "a<P>b c", "<S", "> <M", "x　y z w", "word " * 30_000, "\t\n\x0b\x0c\r"]
    texts += ["".join(r.choice(["ab", "é", "日本", " ", "\n", "<", "P>", "S>", "M", ">"]) for _ in range(r.randrange(40))) for _ in range(600)]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)] + [(None, "no id at all", "x", "y"), (3, "one", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, form string")
    found = restore(fill_in_middle(docs, percent=80, spm_percent=50, seed=7)).collect()
    assert len(found) == len(rows)
    given, forms = dict((i, t or "") for i, t, *_ in rows), set()
    for row in found:
        text = given[row.doc_id]
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"7:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
        expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80:
            expected = "plain", text
        assert (row.n, row.form, row.output, row.restored) == (len(tokens), *expected, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if row.form == "plain" else (len(prefix), len(middle)))
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert restore(fill_in_middle(docs.where("false"))).collect() == []
