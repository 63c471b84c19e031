"""Corpus operators against brute force, round trips and held-out labels.

All texts, insults and pages in here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from groovekit.config import new_run_dir
from groovekit.llm import bpe, licenses, mixing, near_vectors, simhash, substrings, top_products, toxicity, warc
from groovekit.llm.components import components
from groovekit.llm.quality import document_quality
from groovekit.llm.toxicity import document_toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ra", "vo", "di", "pel", "nu")]
DOCS = "doc_id long, text string, source string, row string, removed string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and white-space texts, a long text, repeated rows and clashing column names."""
    base = [prose(k, 120) for k in range(20)]
    rows = [(k, t, "a", "x", "y") for k, t in enumerate(base)]
    rows += [(100 + k, t.replace("karavo", "x", 1) + " end", "b", None, None) for k, t in enumerate(base[:5])]
    rows += [(200, None, None, "x", "y"), (201, "", "b", "x", "y"), (202, " \n\t", None, "x", "y"), (None, base[0], "b", "x", "y")]
    rows += [(203, prose(99, 30_000), "a", "x", "y"), (3, base[3], "a", "x", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(x) for x in range(n)]


def test_components_match_union_find(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(7, k) for k in range(50)] + [(400 + k, 401 + k) for k in range(40)]
    expected = roots(500, links)
    found = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: expected[x] for a, b in links if a != b for x in (a, b)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [2, 4])
def test_fingerprint_groups_match_brute_force(spark, distance):
    r = random.Random(distance)
    prints = [r.getrandbits(64) for _ in range(120)]
    for p in prints[:60]:
        for _ in range(3):
            prints.append(p ^ sum(1 << b for b in r.sample(range(64), r.randrange(1, 7))))
    prints = sorted({p - (1 << 63) for p in prints})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = dict(map(tuple, simhash.fingerprint_groups(frame, distance).collect()))
    links = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    expected = [prints[k] for k in roots(len(prints), links)]
    assert [found.get(p, p) for p in prints] == expected


def test_near_copies_of_odd_rows(docs):
    rows = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert rows[200].fingerprint == rows[201].fingerprint == rows[202].fingerprint == 0
    assert rows[201].component_id == 200 and rows[None].component_id == 0 and rows[19].component_id == 19
    assert simhash.simhash_groups(docs).count() == docs.count()
    assert simhash.simhash_groups(docs.where("false")).count() == 0


def test_repeated_passages_go_once_and_offsets_fit(spark):
    passage = prose(5, 60) + "."
    texts = {1: "Own beginning of one.\n" + passage, 2: prose(6, 40) + ".\n" + passage + "\n" + prose(7, 40), 3: prose(8, 200), 4: passage, 5: None}
    out = {r.doc_id: r for r in substrings.drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert out[1].text == texts[1] and out[3].text == texts[3] and out[3].removed == []
    assert out[4].text == "" and out[5].text is None
    cut = "".join(texts[2][s.start : s.end] for s in out[2].removed)
    assert passage[:200] in cut and len(out[2].text) == len(texts[2]) - len(cut)


def test_repeats_match_a_search_of_all_earlier_units(spark):
    """Made-up texts of common lines, shared passages inside lines, and words of their own."""
    r = random.Random(8)
    shared = [prose(300 + k, r.randrange(3, 90)) for k in range(12)]
    texts = {}
    for k in range(80):
        parts = [r.choice(shared) if r.random() < 0.4 else prose(1000 + 20 * k + j, r.randrange(1, 40)) for j in range(r.randrange(6))]
        texts[k] = "".join(p + r.choice([" ", "\n", "\n\n"]) for p in parts)
    texts |= {90: "ha " * 500, 91: "ha " * 700, 92: "甲" + "".join(chr(0x4E00 + k * 37) for k in range(90)), 93: "乙" + "".join(chr(0x4E00 + k * 37) for k in range(90))}
    seen, expected = set(), {}
    for k in sorted(texts):
        at, words, digests = substrings.units(texts[k])
        assert at[-1] == len(texts[k]) and sum(words) <= len(texts[k].split()) + 91
        again = []
        for d in digests.tolist():
            again.append(d in seen)
            seen.add(d)
        spans, first = [], 0
        while first < len(again):
            end = first
            while end < len(again) and again[end]:
                end += 1
            if sum(words[first:end]) >= 16:
                spans.append((at[first], at[end]))
            first = max(end, first + 1)
        expected[k] = spans
    out = substrings.drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)).collect()
    assert {row.doc_id: [tuple(s) for s in row.removed] for row in out} == expected
    left = {row.doc_id: row.text for row in out}
    assert len(left[91]) < len(texts[91]) / 2 and len(left[93]) < 30 and left[90] != ""


def test_passages_inside_longer_lines_go_and_short_phrases_stay(spark):
    phrase, passages = "as was said in the hall before", [prose(400 + k, 50).replace(".", "") for k in range(30)]
    rows = [(2 * k, f"{prose(600 + k, 15)} {p} {prose(700 + k, 25)}") for k, p in enumerate(passages)]
    rows += [(2 * k + 1, f"{prose(800 + k, 20)} {phrase} {prose(840 + k, 7)} {p} {prose(880 + k, 12)}") for k, p in enumerate(passages)]
    out = {r.doc_id: r.text for r in substrings.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[k] == text for k, text in rows if k % 2 == 0)
    assert all(phrase in out[2 * k + 1] and prose(800 + k, 20) in out[2 * k + 1] for k in range(30))
    assert sum(p in out[2 * k + 1] for k, p in enumerate(passages)) <= 1


def test_own_short_lines_between_repeats_stay(spark):
    head, foot = "This header stands above very many of the lists.", "This footer stands below very many of the lists."
    listed = "\n".join(f"item{k} own{k}." for k in range(50))
    rows = [(1, f"{head}\n{foot}"), (2, f"{head}\n{listed}\n{foot}")]
    out = dict(substrings.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=8).select("doc_id", "text").collect())
    assert out == {1: rows[0][1], 2: listed + "\n"}


def test_repeated_passages_keep_rows_and_columns(docs):
    out = substrings.drop_repeated_passages(docs)
    assert out.columns == docs.columns[:-1] + ["removed"] and out.count() == docs.count()
    assert substrings.drop_repeated_passages(docs.where("false")).count() == 0


def test_tokens_equal_tiktoken_and_decode_back(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b\t\n c ", "it's  <|endoftext|>  x", "\x1c y\x1f z", "\U0001f600中文 é", "  \r\n\r\n7", ""]
    texts = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    vocabulary = bpe.read_vocabulary()
    for r in bpe.encode(texts, vocabulary, offsets=True).collect():
        text = r.text or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert r.token_starts == plain.decode_with_offsets(plain.encode_ordinary(text))[1]
    decoded = bpe.decode(bpe.encode(texts, vocabulary), vocabulary)
    assert decoded.where(F.col("decoded") != F.encode(F.coalesce("text", F.lit("")), "UTF-8")).count() == 0


def test_archives_read_back(spark):
    rows = [(4, "u", "same"), (2, "a b\r\nX: 1", "same"), (9, None, None), (8, "v", ""), (7, "w", "é" * 100_000), (None, "z", "same"), (5, "q", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.id: r for r in warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "warc-test"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "2": ("response", None), "4": ("revisit", "2"), "": ("revisit", "2"), "8": ("response", None), "9": ("revisit", "8"), "7": ("response", None), "5": ("response", None)}
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found["" if page_id is None else str(page_id)]
        assert r.payload_bytes == len(data) and base64.b32decode(r.payload_digest) == hashlib.sha1(data).digest()
        assert r.payload in (None, data)


def test_text_ids_survive_whatever_they_hold(spark):
    ids = ["a\r\nb: c", "<x> 50%", "é\n", "a"]  # made up to break headers
    pages = spark.createDataFrame([(i, None, "same") for i in ids], "page_id string, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "warc-test"))).collect()
    assert sorted(r.id for r in found) == sorted(ids)
    assert {r.refers_to for r in found} == {None, min(ids)}


def test_damaged_record_is_refused():
    good = warc.record("1", "u", b"body", None, "2020-01-01T00:00:00Z")
    assert warc.read_record(good)["payload"] == b"body"
    with pytest.raises(ValueError):
        warc.read_record(good.replace(b"body", b"bodx"))
    with pytest.raises(ValueError):
        warc.read_record(good[:-5])


def test_license_phrases_match_word_by_word_search(spark):
    r = random.Random(3)
    parts = ["MIT license", "mit-License", "GNU General Public License", "cc by", "CC-BY", "apache  license,", "other", "éccby", "gnu", "license", "by"]
    texts = [" ".join(r.choices(parts, k=r.randrange(0, 14))) for _ in range(60)] + [None, "", "mit license mit license"]
    out = licenses.license_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(out) == len(texts)
    for row in out:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (row.first_word, row.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))


def spellings(pattern: str) -> list[str]:
    """Texts that a signature matches: every alternative, with and without its optional parts."""

    def every(part) -> list[str]:
        out = [""]
        for op, value in part:
            match str(op):
                case "LITERAL":
                    ways = [chr(value)]
                case "IN":
                    ways = ["0" if str(value[0][0]) == "CATEGORY" else chr(value[0][1])]
                case "MAX_REPEAT":
                    ways = [w * n for n in {value[0], min(value[1], value[0] + 1)} for w in every(value[2])]
                case "SUBPATTERN":
                    ways = every(value[3])
                case "BRANCH":
                    ways = [w for branch in value[1] for w in every(branch)]
            out = [a + b for a in out for b in dict.fromkeys(ways)]
        return out

    return every(re._parser.parse(pattern))


def test_every_license_signature_implies_a_keyword():
    for _, keys, _, _, pattern in licenses.signatures():
        for text in spellings(pattern):
            assert re.fullmatch(pattern, text) and any(k in f" {text} " for k in keys.split("|")), text
            assert len(text.split()) < licenses.LONGEST


def test_license_labels_match_a_search_of_all_pairs_of_finds(spark):
    r = random.Random(11)
    rules = licenses.signatures()
    known = [t for *_, pattern in r.sample(rules, 90) for t in spellings(pattern)[:2]]
    texts = {}
    for k in range(150):
        words = " ".join(r.choice(known) for _ in range(r.randrange(1, 6))).split()
        texts[k] = " ".join(w for w in words if r.random() < 0.97)  # also statements that run into each other
    texts[150] = "licensed under the gnu general public license version 2 or later mit license apache license"
    out = {x.doc_id: x for x in licenses.license_statements(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for k, text in texts.items():
        plain = f" {re.sub(licenses.SEPARATOR, ' ', text.lower()).strip()} "
        found = []
        for rank, (label, _, sure, base, pattern) in enumerate(rules):
            for m in re.finditer(f" (?:{pattern})(?= )", plain):
                start = plain[: m.start()].count(" ")
                found.append((start, start + m[0].count(" "), rank, label, sure, base))
        inside = lambda a: any(b[0] <= a[0] and b[1] >= a[1] and (b[0], -b[1], b[2]) < (a[0], -a[1], a[2]) for b in found)
        outer = [a for a in found if not inside(a)]
        stays = [a for a in found if a[5] or a in outer and not any(b[0] < a[1] and b[1] > a[0] and b[2] < a[2] for b in outer)]
        assert out[k].labels == ",".join(sorted({a[3] for a in stays})), text
        assert out[k].score == max((a[4] for a in stays), default=0.0)


def test_license_names_without_the_word_license_are_found(spark):
    texts = {
        "Available under Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "released under Apache 2.0": "apache-2.0",
        "BSD-3-Clause": "bsd-3-clause", "MIT No Attribution": "mit-0",
    }
    out = licenses.license_statements(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in out} == texts and all(r.score > 0 for r in out)


def test_short_names_and_wordings_without_a_name_are_found(spark):
    texts = {
        "Licensed under the GPL.": "gpl", "SPDX-License-Identifier: MIT": "mit", "This module is BSD-licensed.": "bsd", "He studied at MIT.": "",
        "Permission is hereby granted, free of charge, to any person": "mit", "Redistribution and use in source and binary forms": "bsd",
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License": "gpl,gpl-3.0",
    }
    out = licenses.license_statements(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in out} == texts


def test_longer_license_statement_suppresses_the_name_inside(spark):
    text = "Licensed under the GNU Lesser General Public License version 2.1, see there."
    row = licenses.license_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "lgpl-2.1" and row.score == 0.95


def test_mixture_uses_all_rows_and_keeps_limits(spark, docs):
    rows = [(k, "w " * (1 + k % 7), "big" if k % 3 else f"s{k % 4}") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.Mix(evenness=1.0, repeats=2.0, block=2000)
    out = mixing.mixture(frame, mix).toPandas()
    assert out.doc_id.nunique() == 3000 and out.groupby("doc_id").size().max() == 2
    small, own = out[out.source == "s0"].tokens.sum(), sum(1 + k % 7 for k in range(3000) if k % 3 == 0 and k % 4 == 0)
    assert abs(small / own - 2) < 0.02
    assert (out.groupby("block").position.max() == out.groupby("block").size()).all()
    budget = mixing.mixture(frame, mixing.Mix(evenness=1.0, repeats=9.0, budget=1000)).toPandas()
    assert abs(budget.tokens.sum() - 1000) < 7 * 5
    assert abs(budget.groupby("source").tokens.sum() - 200).max() <= 7
    assert mixing.mixture(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mixture(docs.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(2)
    x = r.standard_normal((900, 64))
    x[600:] = x[:300] + 0.2 * r.standard_normal((300, 64))
    x[890:] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x.astype(np.float32))]
    odd = [(1000, None), (1050, [0.0] * 64), (1001, [float("nan")] * 64), (1002, [None] * 64), (1003, [])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").cache(), x.astype(np.float32).astype(float)


def test_vector_links_reach_recall_and_hold(vectors):
    frame, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = ((unit @ unit.T) >= 0.95).sum(axis=1) - 1
    found = near_vectors.near_vector_groups(frame).toPandas().set_index("vec_id").sort_index()
    got = found.n_links.loc[: len(x) - 1].to_numpy()
    assert (got <= true).all() and got.sum() >= 0.9 * true.sum()
    assert (found.n_links.loc[[1000, 1001, 1002, 1003, 1050]] == 0).all() and found.kept.loc[[1000, 1050]].all()
    assert found.component_id.loc[895] == 0


@pytest.mark.parametrize("n", [2_000, 50_000, 1_000_000])
def test_pairs_just_above_the_cosine_share_a_filter(n):
    r = np.random.default_rng(n)
    x, other = r.standard_normal((2, 400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    other -= (other * x).sum(axis=1, keepdims=True) * x
    y = 0.951 * x + np.sqrt(1 - 0.951**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    met = np.zeros(len(x), bool)
    for seed in range(near_vectors.CODES):
        code = near_vectors.CapFilters.fitting(64, n, 0.95, seed)
        met |= [len(np.intersect1d(a, b)) > 0 for a, b in zip(code.passed(x), code.passed(y))]
    assert met.mean() >= 0.9


def test_top_products_equal_brute_force(vectors):
    frame, x = vectors
    whole = np.vstack([np.floor(256 * x), np.zeros((2, 64))]).astype(np.int64)
    ids = np.array([*range(len(x)), 1003, 1050])
    found = top_products.top_products(frame, "id % 50 = 0").toPandas().sort_values(["query_id", "rank"])
    for q in ids[ids % 50 == 0]:
        scores = whole @ whole[ids == q][0]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:5]
        mine = found[found.query_id == q]
        assert mine.vec_id.tolist() == ids[order].tolist() and mine.score.tolist() == scores[order].tolist()


def test_very_large_components_stay_exact():
    x = np.array([[2.0**60, 3.0], [1.0, 1.0]])
    assert top_products.exact_products(x, np.array([3.0, 1.0]), 2.0**120).tolist() == [3 * 2**60 + 3, 4]


def test_string_kernel_finds_gapped_insults():
    insults = ["blorgface", "snarkwit"]
    toxic = [f"{prose(k, 20)} you {insults[k % 2]} {prose(k + 50, 20)}" for k in range(40)]
    model = toxicity.fit_toxicity(toxic + [prose(k, 40) for k in range(100, 200)], [1] * 40 + [0] * 100, 8)
    marks = toxicity.Landmarks(model.landmarks)
    worst = lambda t: model.evidence(marks, t)[0]
    assert worst("a blorg-face") > 0 and worst("b l o r g f a c e now") > 0 and worst("such a snarkxwit") > worst("such a table")
    assert worst("") == model.offset < 0 and worst(prose(999, 60)) < 0


def test_short_words_do_not_hide_a_spaced_out_insult():
    marks = toxicity.Landmarks(["idiot"])
    for text in ("is an i d i o t", "he is an i d i o t", "h e i s a n i d i o t o r s o", "so - i 1 d , i o t"):
        assert marks.sentences(text).max(initial=0) > 0.99, text


@pytest.mark.parametrize("score,label,least", [(document_toxicity, "toxic", 0.85), (document_quality, "quality", 0.9)])
def test_classifiers_rank_held_out_documents(spark, data_dir, score, label, least):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = score(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (rows[rows[label] == v].score.to_numpy() for v in (1, 0))
    assert (good[:, None] > bad[None]).mean() + (good[:, None] == bad[None]).mean() / 2 >= least
