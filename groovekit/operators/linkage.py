"""Record linkage of chart albums to catalogue search hits, and the match ledger.

Each query's latest valid response is reduced to one row per (artist, album)
by a partial aggregate.  Its hits are then scored and the best one picked with
array functions inside that row, so scoring needs no explode and no second
shuffle.  Keys of the query are projected once, outside the array lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovekit.functions.keys import album_key, artist_key
from groovekit.schemas import LEDGER_COLUMNS
from groovekit.sources.payloads import latest_valid

MAX_HITS = 10


def _contains_either(a: Column, b: Column) -> Column:
    return F.contains(a, b) | F.contains(b, a)


def hit_flags(name: Column, artist_names: Column, q_album_key: Column, q_artist_key: Column) -> dict[str, Column]:
    """The four match flags of one hit against a query's keys."""
    a_key = album_key(name)
    r_keys = F.transform(artist_names, lambda n: artist_key(n))
    return {
        "artist_equal": F.coalesce(F.exists(r_keys, lambda k: k == q_artist_key), F.lit(False)),
        "artist_contains": F.coalesce(F.exists(r_keys, lambda k: _contains_either(k, q_artist_key)), F.lit(False)),
        "album_equal": F.coalesce(a_key == q_album_key, F.lit(False)),
        "album_contains": F.coalesce(_contains_either(a_key, q_album_key), F.lit(False)),
    }


def score_of(flags: dict[str, Column]) -> Column:
    out = None
    for f in flags.values():
        v = f.cast("int")
        out = v if out is None else out + v
    return out


def with_query_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("_qa", album_key(F.col("album"))).withColumn("_qr", artist_key(F.col("artist")))


def candidate_scores(candidates: DataFrame) -> DataFrame:
    """Flags and score of every hit (rows of ``search_candidates`` with a hit)."""
    df = with_query_keys(candidates.where(F.col("pos").isNotNull()))
    flags = hit_flags(F.col("candidate_name"), F.col("candidate_artists"), F.col("_qa"), F.col("_qr"))
    return df.select(
        "album", "artist", "pos", *[v.alias(k) for k, v in flags.items()],
        score_of(flags).cast("int").alias("score"),
    )


def latest_hits(checked_search: DataFrame, max_hits: int = MAX_HITS) -> DataFrame:
    """Per (artist, album) query: ``latest`` = (response_id, first hits) of its
    valid response with the largest response_id."""
    return latest_valid(checked_search, ["artist", "album"], F.slice(F.col("payload.albums.items"), 1, max_hits))


def best_of_latest(latest: DataFrame, *more: Column, dated: bool = False) -> DataFrame:
    """Ledger columns, and any ``more``, from ``latest_hits`` rows: the best hit (top
    score, earliest position on ties); a response without hits gives null match
    fields and score 0.  ``dated`` adds the hit's ``release_date``."""
    df = with_query_keys(latest)

    def scored(it: Column, i: Column) -> Column:
        date = [it["release_date"].alias("date")] if dated else []
        flags = hit_flags(it["name"], it["artists"]["name"], F.col("_qa"), F.col("_qr"))
        return F.struct(
            score_of(flags).alias("score"), (-i).alias("neg_pos"), it["id"].alias("id"),
            it["name"].alias("name"), it["artists"]["name"].alias("artists"), *date,
        )

    best = F.array_max(F.transform(F.col("latest.v"), scored))
    if dated:
        more = (*more, best["date"].alias("release_date"))
    return df.select(
        "album", "artist",
        best["id"].alias("album_id"),
        best["name"].alias("spotify_album"),
        F.array_join(best["artists"], " / ").alias("spotify_artist"),
        F.coalesce(best["score"], F.lit(0)).cast("int").alias("precision_match"), *more,
    )


def best_matches(checked_search: DataFrame, max_hits: int = MAX_HITS, dated: bool = False) -> DataFrame:
    """Per query with a valid response, its best hit as ledger columns."""
    return best_of_latest(latest_hits(checked_search, max_hits), dated=dated)


def seed_ledger(charts: DataFrame) -> DataFrame:
    """A pending ledger row (null match fields) per chart album."""
    return charts.select(
        "album", "artist",
        F.lit(None).cast("string").alias("album_id"),
        F.lit(None).cast("string").alias("spotify_album"),
        F.lit(None).cast("string").alias("spotify_artist"),
        F.lit(None).cast("int").alias("precision_match"),
    )


def match(charts: DataFrame, best: DataFrame) -> DataFrame:
    """One ledger row per chart album: its row of ``best_matches``, or pending (all null).  The other
    columns of the charts follow."""
    more = [c for c in charts.columns if c not in LEDGER_COLUMNS]
    return charts.join(best, ["artist", "album"], "left").select(*LEDGER_COLUMNS, *more)


def update_ledger(charts: DataFrame, ledger: DataFrame | None, results: DataFrame) -> DataFrame:
    """Fill the pending rows of ``ledger`` from ``results``; settled rows keep
    their values.  Chart albums missing from the ledger are seeded first.

    Adds ``settled_before``: the row was settled in the earlier ledger.
    """
    base = charts.select("artist", "album")
    old = ledger if ledger is not None else seed_ledger(charts)
    o = old.select("artist", "album", F.struct(*[c for c in LEDGER_COLUMNS if c not in ("album", "artist")]).alias("o"))
    n = results.select("artist", "album", F.struct(*[c for c in LEDGER_COLUMNS if c not in ("album", "artist")]).alias("n"))
    j = base.join(o, ["artist", "album"], "left").join(n, ["artist", "album"], "left")
    settled = F.col("o.precision_match").isNotNull()
    pick = F.when(settled, F.col("o")).otherwise(F.col("n"))
    return j.select(
        "album", "artist",
        *[pick[c].alias(c) for c in LEDGER_COLUMNS if c not in ("album", "artist")],
        settled.alias("settled_before"),
    )


def ledger_counts(ledger: DataFrame) -> DataFrame:
    """Done (settled) and pending row counts of a ledger."""
    return ledger.agg(
        F.count_if(F.col("precision_match").isNotNull()).alias("done"),
        F.count_if(F.col("precision_match").isNull()).alias("pending"),
    )


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each (album, artist) changed between two ledger snapshots."""
    fields = ["album_id", "spotify_album", "spotify_artist", "precision_match"]
    b = before.select("album", "artist", F.struct(*fields).alias("b"), F.lit(True).alias("_in_b"))
    a = after.select("album", "artist", F.struct(*fields).alias("a"), F.lit(True).alias("_in_a"))
    j = b.join(a, ["album", "artist"], "full")
    in_b = F.col("_in_b").isNotNull()
    in_a = F.col("_in_a").isNotNull()
    sb = F.col("b.precision_match")
    sa = F.col("a.precision_match")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"b.{f}").eqNullSafe(F.col(f"a.{f}"))
    change = (
        F.when(~in_b, F.lit("new"))
        .when(~in_a, F.lit("removed"))
        .when(sb.isNull() & sa.isNotNull(), F.lit("filled"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select("album", "artist", change.alias("change"), sb.alias("score_before"), sa.alias("score_after"))
