"""Fixed-length track sequences per album: padding, slots and sequence layouts.

The clean-track stage caps every album at 16 tracks, so one bounded
``collect_list`` per album holds the whole sequence.  Padding, slot numbering,
flattening and per-album statistics are then array expressions on that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovekit.schemas import AUDIO

SEQUENCE_LENGTH = 16


def album_sequences(scaled_tracks: DataFrame, length: int = SEQUENCE_LENGTH, fill: str = "repeat",
                    key: str = "album_id") -> DataFrame:
    """One row per album with ``seq``: ``length`` slots sorted as the layout wants.

    Real rows are sorted by (song_number, ord).  For ``n`` real rows, pad ``i``
    (from 0, while ``n + i < length``) gets song number ``n + i + 1`` and holds
    either a copy of sorted row ``i mod n`` (``repeat``) or the album's column
    means (``mean``).  Slots order rows by (song_number, is_pad, ord within
    kind); a sequence is never truncated.
    """
    if fill not in ("repeat", "mean"):
        raise ValueError("fill must be 'repeat' or 'mean'")
    row = F.struct(F.col("song_number").cast("int").alias("song_number"), F.col("ord").cast("bigint").alias("ord"),
                   *[F.col(c).cast("double").alias(c) for c in AUDIO])
    aggs = [F.array_sort(F.collect_list(row)).alias("_rows")]
    if fill == "mean":
        aggs.append(F.struct(*[F.avg(c).alias(c) for c in AUDIO]).alias("_mean"))
    g = scaled_tracks.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    n = F.size("_rows")

    def slot(song_number: Column, is_pad: bool, k: Column, values: Column) -> Column:
        return F.struct(
            song_number.cast("int").alias("song_number"), F.lit(is_pad).alias("is_pad"), k.cast("bigint").alias("k"),
            *[values[c].alias(c) for c in AUDIO],
        )

    reals = F.transform("_rows", lambda r: slot(r["song_number"], False, r["ord"], r))
    pad_idx = F.filter(F.sequence(F.lit(0), F.lit(length - 1)), lambda i: i < F.lit(length) - n)
    if fill == "repeat":
        pads = F.transform(pad_idx, lambda i: slot(n + i + 1, True, i, F.element_at("_rows", (i % n) + 1)))
    else:
        pads = F.transform(pad_idx, lambda i: slot(n + i + 1, True, i, F.col("_mean")))
    return g.select(key, F.array_sort(F.concat(reals, pads)).alias("seq"))


def explode_slots(seqs: DataFrame, key: str = "album_id") -> DataFrame:
    """One row per (album, slot), slots counted from 1."""
    return seqs.select(key, F.posexplode("seq").alias("p", "s")).select(
        key, (F.col("p") + 1).cast("int").alias("slot"), F.col("s.song_number").alias("song_number"),
        F.col("s.is_pad").alias("is_pad"), *[F.col(f"s.{c}").alias(c) for c in AUDIO],
    )


def flat_values(seq: Column, cols: list[str] = AUDIO) -> Column:
    """All slots' values, slot by slot: ``len(seq) * len(cols)`` doubles."""
    return F.flatten(F.transform(seq, lambda s: F.array(*[s[c].cast("double") for c in cols])))


def flat_names(length: int = SEQUENCE_LENGTH, cols: list[str] = AUDIO) -> list[str]:
    return [f"{c}{i}" for i in range(length) for c in cols]


def _column_of(seq: Column, c: str) -> Column:
    return F.transform(seq, lambda s: s[c].cast("double"))


def _sum(vals: Column) -> Column:
    return F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)


def _sum_sq_dev(vals: Column, mean: Column) -> Column:
    return F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))


def sequence_stats(seq: Column, cols: list[str]) -> Column:
    """Means, then minimums, maximums and sample standard deviations of each
    column over the slots: ``4 * len(cols)`` doubles."""
    n = F.size(seq).cast("double")
    vals = {c: _column_of(seq, c) for c in cols}
    means = {c: _sum(vals[c]) / n for c in cols}
    stds = {c: F.sqrt(_sum_sq_dev(vals[c], means[c]) / (n - 1.0)) for c in cols}
    return F.array(
        *[means[c] for c in cols], *[F.array_min(vals[c]) for c in cols],
        *[F.array_max(vals[c]) for c in cols], *[stds[c] for c in cols],
    )


def stats_names(cols: list[str]) -> list[str]:
    return [f"{c}_{s}" for s in ("mean", "min", "max", "std") for c in cols]
