"""Genre rule stages, multi-hot flags and genre frequencies.

The rule table is written by hand and does not grow with the charts; it is
collected once and applied as a map literal: every tag is resolved inside the
row, with no join and no regrouping shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def rule_maps(rules: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Rules per stage (``before``, ``main``, ``after``) as dictionaries."""
    rows = rules.select("stage", "genre", "mapped").collect()
    out: dict[str, dict[str, list[str]]] = {"before": {}, "main": {}, "after": {}}
    for r in rows:
        out.setdefault(r["stage"], {})[r["genre"]] = list(r["mapped"] or [])
    return out


def write_genre_map(rules: DataFrame, path: str) -> None:
    """The ``main`` rules as one JSON object, genre to genres; the last rule of a repeated genre stands."""
    last = rules.where(F.col("stage") == "main").groupBy("genre").agg(F.max_by("mapped", "rule_id").alias("mapped"))
    document = F.to_json(F.map_from_entries(F.collect_list(F.struct("genre", "mapped"))))
    last.agg(document.alias("value")).write.text(path)


def genre_map_entries(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of a genre map, a JSON object of genre to genres: ``genre`` and ``mapped``."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", "map<string,array<string>>")).alias("genre", "mapped"))


def read_genre_map(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """A genre map as a ``main`` rule set."""
    return {r["genre"]: list(r["mapped"] or []) for r in genre_map_entries(spark, path).collect()}


def _map_literal(mapping: dict[str, list[str]]) -> Column:
    if not mapping:
        return F.create_map().cast("map<string,array<string>>")
    parts = []
    for k in sorted(mapping):
        parts.append(F.lit(k))
        parts.append(F.array(*[F.lit(v) for v in mapping[k]]).cast("array<string>"))
    return F.create_map(*parts)


def map_through(tags: Column, mapping: dict[str, list[str]], miss: Column | None = None) -> Column:
    """Map every element through ``mapping`` and take the union of the results.

    A miss gives ``miss`` (default ``[unknown]``).
    """
    m = _map_literal(mapping)
    fallback = miss if miss is not None else F.array(F.lit(UNKNOWN))
    return F.flatten(F.transform(tags, lambda t: F.coalesce(F.try_element_at(m, t), fallback)))


def finish(genres: Column) -> Column:
    """Distinct, sorted, with ``unknown`` removed unless it is the only value."""
    a = F.array_sort(F.array_distinct(genres))
    return F.when(F.size(a) > 1, F.array_remove(a, UNKNOWN)).otherwise(a)


def split_tags(c: Column) -> Column:
    """Raw tag string to trimmed tags, original case kept."""
    return F.transform(F.split(c, ","), lambda t: F.trim(t))


def map_genres(tags: Column, maps: dict[str, dict[str, list[str]]], staged: bool = False) -> Column:
    """Resolve a tag array to genres.

    Plain: lower-case, ``main`` (a miss gives unknown), union.  Staged: first
    ``before`` on the original-case tag (a miss passes the lower-cased tag
    through), then ``main``, then ``after`` (a miss gives unknown).
    """
    if staged:
        first = F.flatten(F.transform(
            tags,
            lambda t: F.coalesce(F.try_element_at(_map_literal(maps.get("before", {})), t), F.array(F.lower(t))),
        ))
        mid = map_through(first, maps.get("main", {}))
        return finish(map_through(mid, maps.get("after", {})))
    return finish(map_through(F.transform(tags, lambda t: F.lower(t)), maps.get("main", {})))


def vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct genres of an array column: the names of the flags in a dense layout.

    Genres come from the rule table, so there are no more than it names.  The distinct step runs as a partial aggregate, so only one row per genre
    and partition reaches the driver.
    """
    rows = df.select(F.explode(F.col(col)).alias("g")).where(F.col("g").isNotNull()).distinct().collect()
    return sorted(r["g"] for r in rows)


def multi_hot(col: Column, vocab: list[str]) -> Column:
    """One 0/1 flag per vocabulary entry, in vocabulary order; null gives zeros."""
    if not vocab:
        return F.array().cast("array<int>")
    v = F.array(*[F.lit(g) for g in vocab])
    return F.transform(v, lambda g: F.coalesce(F.array_contains(col, g), F.lit(False)).cast("int"))


def genre_counts(df: DataFrame, col: str, name: str = "albums") -> DataFrame:
    """Rows holding each genre; an element counts once per row."""
    return (
        df.select(F.explode(F.array_distinct(F.col(col))).alias("genre"))
        .groupBy("genre").agg(F.count(F.lit(1)).alias(name))
    )
