"""Match scores and best-hit choice on an invented search response."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from groovekit.operators import linkage as L
from groovekit.sources import payloads as P


def _item(i, name, artists):
    # Made-up catalogue item for the test.
    return {"album_type": "album", "artists": [{"href": "h", "id": f"r{j}", "name": a, "type": "artist", "uri": "u"}
                                               for j, a in enumerate(artists)],
            "href": "h", "id": f"id{i}", "images": [{"height": 1, "url": "u", "width": 1}], "name": name,
            "release_date": "1990", "release_date_precision": "year", "total_tracks": 10, "type": "album", "uri": "u"}


def _body(items):
    return json.dumps({"albums": {"href": "h", "limit": 10, "next": None, "offset": 0, "total": len(items),
                                  "items": items}})


HITS = [("Blue", ["Zed"]), ("(Untitled)", ["Zed"]), ("Blue", ["Paper Owls"]), ("Glass Road Live", ["Paper Owls"]),
        ("Glass Road (Remastered)", ["Zed", "Paper Owls"]), ("Glass Road", ["The Paper Owls"])]


def _responses(spark, bodies):
    rows = [(i, "Glass Road", "The Paper Owls", None, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, album string, artist string, requested_at timestamp, "
                                       "status int, body string")


def test_candidate_scores(spark):
    checked = P.check_search(_responses(spark, [_body([_item(i, n, a) for i, (n, a) in enumerate(HITS)])]))
    scores = L.candidate_scores(P.search_candidates(checked)).orderBy("pos").collect()
    assert [r["score"] for r in scores] == [0, 1, 2, 3, 4, 4]


def test_best_hit_earliest_on_ties(spark):
    checked = P.check_search(_responses(spark, [_body([_item(i, n, a) for i, (n, a) in enumerate(HITS)])]))
    best = L.best_matches(checked).collect()[0]
    assert best["album_id"] == "id4" and best["precision_match"] == 4
    assert best["spotify_artist"] == "Zed / Paper Owls"


def test_only_a_poor_hit_and_no_hits(spark):
    one = P.check_search(_responses(spark, [_body([_item(0, "Blue", ["Zed"])])]))
    assert L.best_matches(one).collect()[0]["precision_match"] == 0
    none = P.check_search(_responses(spark, [_body([])]))
    r = L.best_matches(none).collect()[0]
    assert r["album_id"] is None and r["precision_match"] == 0


def test_latest_valid_response_wins(spark):
    bodies = [_body([_item(0, "Glass Road", ["The Paper Owls"])]), _body([_item(1, "Blue", ["Zed"])]), "{broken"]
    checked = P.check_search(_responses(spark, bodies))
    best = L.best_matches(checked).collect()[0]
    assert best["album_id"] == "id1"


def test_update_ledger_keeps_settled_rows(spark):
    charts = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "artist string, album string")
    old = spark.createDataFrame([("x", "a", "id1", "X", "A", 4), ("y", "b", None, None, None, None)],
                                "album string, artist string, album_id string, spotify_album string, "
                                "spotify_artist string, precision_match int")
    new = spark.createDataFrame([("x", "a", "id9", "X9", "A9", 1), ("y", "b", "id2", "Y", "B", 3)],
                                "album string, artist string, album_id string, spotify_album string, "
                                "spotify_artist string, precision_match int")
    out = {r["album"]: r for r in L.update_ledger(charts, old, new).collect()}
    assert out["x"]["album_id"] == "id1" and out["x"]["settled_before"]
    assert out["y"]["album_id"] == "id2" and not out["y"]["settled_before"]
    assert out["z"]["precision_match"] is None
    again = {r["album"]: r for r in L.update_ledger(charts, L.update_ledger(charts, old, new).drop("settled_before"),
                                                    new).collect()}
    assert {k: (v["album_id"], v["precision_match"]) for k, v in again.items()} == {
        k: (v["album_id"], v["precision_match"]) for k, v in out.items()}
    changes = {r["album"]: r["change"] for r in L.compare_snapshots(old, L.update_ledger(charts, old, new)
                                                                    .drop("settled_before")).collect()}
    assert changes == {"x": "unchanged", "y": "filled", "z": "new"}
    assert F is not None


def test_ledger_counts(spark):
    ledger = spark.createDataFrame([("x", "a", "id1", 4), ("y", "b", None, 0), ("z", "c", None, None)],
                                   "album string, artist string, album_id string, precision_match int")
    row = L.ledger_counts(ledger).collect()[0]
    assert (row["done"], row["pending"]) == (2, 1)
