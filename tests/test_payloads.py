"""Payload checks against a plain-Python reading of every landed body."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from groovekit.sources import payloads as P
from groovekit.sources.tables import read_landed

STR, INT, NUM, BOOL = "str", "int", "num", "bool"
ARTIST = {"href": STR, "id": STR, "name": STR, "type": STR, "uri": STR}


def _typed(v, t):
    if v is None:
        return False
    if t == STR:
        return isinstance(v, str)
    if t == INT:
        return isinstance(v, int) and not isinstance(v, bool)
    if t == NUM:
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if t == BOOL:
        return isinstance(v, bool)
    if isinstance(t, dict):
        return isinstance(v, dict) and all(_typed(v.get(k), tt) for k, tt in t.items())
    if isinstance(t, list):
        return isinstance(v, list) and all(_typed(x, t[0]) for x in v)
    raise ValueError(t)


SEARCH_ITEM = {"album_type": STR, "artists": [ARTIST], "href": STR, "id": STR,
               "images": [{"height": INT, "url": STR, "width": INT}], "name": STR, "release_date": STR,
               "release_date_precision": STR, "total_tracks": INT, "type": STR, "uri": STR}


def _search_ok(doc):
    a = doc.get("albums") if isinstance(doc, dict) else None
    return (isinstance(a, dict) and all(_typed(a.get(k), t) for k, t in
                                        {"href": STR, "limit": INT, "offset": INT, "total": INT}.items())
            and isinstance(a.get("items"), list) and all(_typed(i, SEARCH_ITEM) for i in a["items"]))


AUDIO = {"id": STR, **{c: NUM for c in ("danceability", "energy", "loudness", "speechiness", "acousticness",
                                        "instrumentalness", "liveness", "valence", "tempo")},
         **{c: INT for c in ("key", "mode", "duration_ms", "time_signature")}}


def _audio_ok(doc):
    f = doc.get("audio_features") if isinstance(doc, dict) else None
    return isinstance(f, list) and all(r is None or _typed(r, AUDIO) for r in f)


def _brute(path, ok, status_ok=200):
    t = pq.read_table(path).to_pylist()
    out = {}
    for r in t:
        if r["status"] != status_ok:
            out[r["response_id"]] = (False, "status")
            continue
        try:
            doc = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            doc = None
        if doc is None:
            out[r["response_id"]] = (False, "parse")
        elif not ok(doc):
            out[r["response_id"]] = (False, "schema")
        else:
            out[r["response_id"]] = (True, None)
    return out


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_search_checks_match_plain_reading(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["response_id"]: (r["valid"], r["reason"])
           for r in P.check_search(read_landed(spark, d, "search_responses")).collect()}
    assert got == _brute(os.path.join(d, "search_responses.parquet"), _search_ok)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_audio_checks_match_plain_reading(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["response_id"]: (r["valid"], r["reason"])
           for r in P.check_audio(read_landed(spark, d, "audio_responses")).collect()}
    assert got == _brute(os.path.join(d, "audio_responses.parquet"), _audio_ok)


def test_made_up_bodies(spark):
    # Invented bodies: truncated, mistyped, missing field, null element.
    good = {"audio_features": [{"id": "a", **{c: 1 for c in AUDIO if c != "id"}}, None]}
    bad_type = json.loads(json.dumps(good))
    bad_type["audio_features"][0]["tempo"] = "fast"
    missing = json.loads(json.dumps(good))
    del missing["audio_features"][0]["key"]
    rows = [(1, 200, json.dumps(good)), (2, 200, json.dumps(bad_type)), (3, 200, json.dumps(missing)),
            (4, 200, json.dumps(good)[:-3]), (5, 500, None), (6, 200, None), (1, 200, json.dumps(good))]
    df = spark.createDataFrame(rows, "response_id bigint, status int, body string")
    got = {r["response_id"]: (r["valid"], r["reason"], r["n_features"]) for r in P.check_audio(df).collect()}
    assert got == {1: (True, None, 1), 2: (False, "schema", None), 3: (False, "schema", None),
                   4: (False, "parse", None), 5: (False, "status", None), 6: (False, "parse", None)}
    records = P.ingest_audio(P.check_audio(df)).collect()
    assert [(r["song_id"], r["ord"]) for r in records] == [("a", 1 << 24)]


def test_lyrics_reasons_and_tracks(spark):
    # Invented lyrics body; the footers and numbering follow the service's quirks.
    body = {"id": "g1", "tracks": [
        {"id": "t0", "number": None, "song": {"full_title": "A", "lyrics": "la12Embed", "lyrics_state": "x",
                                              "language": None}},
        {"id": "t1", "number": 0, "song": {"full_title": "B", "lyrics": "", "lyrics_state": "complete",
                                           "language": ""}},
        {"id": "t2", "number": 7, "song": {"full_title": "C", "lyrics": None, "lyrics_state": "incomplete",
                                           "language": "en"}},
    ]}
    rows = [(1, "alb", 200, json.dumps(body)), (2, "alb2", 404, None), (3, "alb3", 200, "{")]
    df = spark.createDataFrame(rows, "response_id bigint, album_id string, status int, body string")
    checked = P.check_lyrics(df)
    assert {r["response_id"]: r["reason"] for r in checked.collect()} == {1: None, 2: "not_found", 3: "parse"}
    kept = {r["song_id"]: r for r in P.ingest_lyrics(checked).collect()}
    assert set(kept) == {"t0", "t1"}
    assert kept["t0"]["song_number"] == "0" and kept["t0"]["lyrics"] == "la" and kept["t0"]["language"] == "unknown"
    assert kept["t1"]["song_number"] == "1" and kept["t1"]["language"] == "unknown"


def test_trailing_text_and_number_words_are_refused(spark):
    """Bodies made up for the test: a sound one, one with text after it, two documents, "NaN" as a number."""
    record = {"id": "s1", "danceability": 0.5, "energy": 0.5, "key": 1, "loudness": -5.0, "mode": 1, "speechiness": 0.1,
              "acousticness": 0.1, "instrumentalness": 0.1, "liveness": 0.1, "valence": 0.5, "tempo": 120.0,
              "duration_ms": 1000, "time_signature": 4}
    good = json.dumps({"audio_features": [record]})
    words = json.dumps({"audio_features": [record | {"tempo": "NaN"}]})
    rows = [(k, 200, body) for k, body in enumerate([good, good + " xyz", good + "," + good, words])]
    df = P.check_audio(spark.createDataFrame(rows, "response_id long, status int, body string"))
    assert [(r.valid, r.reason) for r in df.orderBy("response_id").collect()] == [
        (True, None), (False, "parse"), (False, "parse"), (False, "schema")]


def test_text_fields_must_be_text(spark):
    """Bodies made up for the test: the id as text, as a number, as an object and as null, in each kind of payload."""
    artist = {"href": "h", "id": "a", "name": "n", "type": "artist", "uri": "u"}
    album = {"album_type": "album", "artists": [artist], "id": "b", "name": "n", "release_date": "1990", "uri": "u"}
    page = {"href": "h", "limit": 1, "offset": 0, "total": 1, "next": None}
    track = {"artists": [artist], "disc_number": 1, "duration_ms": 1, "explicit": False, "href": "h", "is_local": False,
             "name": "n", "track_number": 1, "type": "track", "uri": "u"}
    song = {"full_title": "t", "lyrics": None, "lyrics_state": "complete", "language": None}
    bodies = {
        P.check_search: lambda i: {"albums": page | {"items": [album | {
            "href": "h", "id": i, "images": [], "release_date_precision": "year", "total_tracks": 1, "type": "album"}]}},
        P.check_tracks: lambda i: {"albums": [album | {"popularity": 1, "total_tracks": 1,
                                                      "tracks": page | {"items": [track | {"id": i}]}}]},
        P.check_audio: lambda i: {"audio_features": [{c: 1 for c in AUDIO} | {"id": i}]},
        P.check_lyrics: lambda i: {"id": "g", "tracks": [{"id": i, "number": 1, "song": song}]},
    }
    for check, body in bodies.items():
        rows = [(k, 200, json.dumps(body(i))) for k, i in enumerate(["x", 5, {"x": 1}, None])]
        got = check(spark.createDataFrame(rows, "response_id long, status int, body string")).orderBy("response_id")
        assert [(r.valid, r.reason) for r in got.collect()] == [(True, None)] + [(False, "schema")] * 3


def test_an_album_with_very_many_tracks_is_ingested_whole(spark):
    """A body made up for the test: 1,500 tracks on one album, a null album, then one more track."""
    track = {"artists": [], "disc_number": 1, "duration_ms": 1, "explicit": False, "href": "h", "is_local": False,
             "name": "n", "track_number": 1, "type": "track", "uri": "u"}
    albums = [{"album_type": "album", "artists": [], "id": a, "name": "n", "popularity": 1, "release_date": "1990",
               "total_tracks": n, "uri": "u", "tracks": {"href": "h", "limit": n, "offset": 0, "total": n,
                                                        "items": [track | {"id": f"{a}{k}"} for k in range(n)]}}
              for a, n in (("a", 1500), ("b", 1))]
    body = json.dumps({"albums": [albums[0], None, albums[1]]})
    df = spark.createDataFrame([(7, 200, body)], "response_id long, status int, body string")
    rows = P.ingest_tracks(P.check_tracks(df)).orderBy("ord").collect()
    assert [r.song_id for r in rows] == [f"a{k}" for k in range(1500)] + ["b0"]
