"""Column rules: release dates, audio repair/keep/scale, rating classes, lyrics text.

The constants are the ones the album-rating data set is defined by; they are
default arguments so a caller can change them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovekit.schemas import AUDIO

# English month names, exact case, as chart pages write them.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_DATE_RE = (
    r"^(?:(?:([0-9]{1,2}) )?(" + "|".join(MONTHS) + r") )?([0-9]{4})$"
)


def parse_release_date(c: Column) -> Column:
    """``5 September 1990``, ``September 1990`` or ``1990`` to a date.

    A missing day is 1 and a missing month is January.  Anything else, and
    impossible days, give null.
    """
    ok = c.rlike(_DATE_RE)
    day = F.regexp_extract(c, _DATE_RE, 1)
    month = F.regexp_extract(c, _DATE_RE, 2)
    year = F.regexp_extract(c, _DATE_RE, 3)
    day_n = F.when(day == "", F.lit(1)).otherwise(day.cast("int"))
    month_n = F.when(month == "", F.lit(1)).otherwise(
        F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month).cast("int")
    )
    text = F.format_string("%s-%02d-%02d", year, month_n, day_n)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def round4(c: Column) -> Column:
    """Round to 4 places, half to even on the scaled value (as NumPy does)."""
    return F.rint(c * 10000.0) / 10000.0


# Audio repair: tempo clamped to [45, 220], duration capped at 600000 ms,
# time signatures below 3 become 4.
TEMPO_MIN, TEMPO_MAX = 45.0, 220.0
DURATION_CAP = 600000
DURATION_MIN = 20000
LOUDNESS_FLOOR = -35.0
SPEECHINESS_MAX = 0.66


def repair_audio(tempo_min: float = TEMPO_MIN, tempo_max: float = TEMPO_MAX,
                 duration_cap: int = DURATION_CAP) -> dict[str, Column]:
    """Repaired columns, to be applied after rounding."""
    t = F.col("tempo")
    d = F.col("duration_ms")
    ts = F.col("time_signature")
    return {
        "tempo": F.when(t < tempo_min, F.lit(tempo_min)).when(t > tempo_max, F.lit(tempo_max)).otherwise(t),
        "duration_ms": F.when(d > duration_cap, F.lit(duration_cap).cast("bigint")).otherwise(d),
        "time_signature": F.when(ts < 3, F.lit(4)).otherwise(ts),
    }


def audio_keep_tests(duration_min: int = DURATION_MIN, loudness_floor: float = LOUDNESS_FLOOR,
                     speechiness_max: float = SPEECHINESS_MAX) -> dict[str, Column]:
    """The twelve range tests of a clean audio row, by column (tempo is repaired
    into range and has none)."""
    c = F.col
    tests = {"danceability": (c("danceability") > 0.0) & (c("danceability") < 1.0)}
    for n in ("energy", "acousticness", "instrumentalness", "liveness", "valence"):
        tests[n] = c(n).between(0.0, 1.0)
    tests.update({
        "key": c("key").between(0, 11),
        "loudness": (c("loudness") >= loudness_floor) & (c("loudness") < 0.0),
        "mode": c("mode").isin(0, 1),
        "speechiness": (c("speechiness") > 0.0) & (c("speechiness") < speechiness_max),
        "duration_ms": c("duration_ms") >= duration_min,
        "time_signature": c("time_signature").between(3, 7),
    })
    return tests


def keep_audio(duration_min: int = DURATION_MIN, loudness_floor: float = LOUDNESS_FLOOR,
               speechiness_max: float = SPEECHINESS_MAX) -> Column:
    """True when a row passes all twelve range tests."""
    out = None
    for t in audio_keep_tests(duration_min, loudness_floor, speechiness_max).values():
        out = t if out is None else out & t
    return out


def scale_audio(loudness_floor: float = LOUDNESS_FLOOR, speechiness_max: float = SPEECHINESS_MAX,
                tempo_min: float = TEMPO_MIN, tempo_max: float = TEMPO_MAX,
                duration_min: int = DURATION_MIN, duration_cap: int = DURATION_CAP) -> dict[str, Column]:
    """Fixed-constant scaling of the audio columns to [0, 1], rounded to 4 places."""
    c = F.col
    m = math.pow(10.0, loudness_floor / 20.0)
    scaled = {
        "key": c("key") / 11.0,
        "loudness": (F.pow(F.lit(10.0), c("loudness") / 20.0) - m) / (1.0 - m),
        "speechiness": c("speechiness") / speechiness_max,
        "tempo": (c("tempo") - tempo_min) / (tempo_max - tempo_min),
        "duration_ms": (c("duration_ms") - duration_min) / float(duration_cap - duration_min),
        "time_signature": F.when(c("time_signature") == 4, F.lit(1.0)).otherwise(F.lit(0.0)),
    }
    return {n: round4(scaled.get(n, c(n)).cast("double")) for n in AUDIO}


# Rating-class edges: classes 0 to 5, each closed on the left; 5 includes 5.
RATING_EDGES = (0.0, 2.77, 3.17, 3.35, 3.52, 3.73, 5.0)


def rating_class(c: Column, edges: tuple = RATING_EDGES) -> Column:
    """Class of a chart rating; null outside [first edge, last edge]."""
    out = None
    last = len(edges) - 2
    for k in range(len(edges) - 1):
        lo, hi = edges[k], edges[k + 1]
        cond = (c >= lo) & ((c <= hi) if k == last else (c < hi))
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out.cast("int")


# Half-star class inner edges: below the first gives 0.5, then 0.5 more per edge;
# the last range [4, 4.3] is closed on the right, so exactly 4.3 gives 4.5.
HALF_STAR_EDGES = (1.0, 1.75, 2.25, 2.75, 3.15, 3.40, 3.75, 4.0, 4.3)


def half_star_class(c: Column, edges: tuple = HALF_STAR_EDGES) -> Column:
    out = F.when(c < edges[0], F.lit(0.5))
    for k in range(len(edges) - 1):
        lo, hi = edges[k], edges[k + 1]
        upper = (c <= hi) if k == len(edges) - 2 else (c < hi)
        out = out.when((c >= lo) & upper, F.lit(0.5 * (k + 2)))
    return out.when(c > edges[-1], F.lit(0.5 * (len(edges) + 1)))


DECADE_ORIGIN = 1959


def decade(date_col: Column, origin: int = DECADE_ORIGIN) -> Column:
    """``floor((year - origin) / 10) / 6``, not clamped."""
    return F.floor((F.year(date_col) - origin) / 10.0).cast("double") / 6.0


def decade_label(decade_col: Column) -> Column:
    """The display decade of a ``decade`` value: ``round(decade * 60) + 1960``."""
    return (F.round(decade_col * 60.0) + 1960).cast("int")


def clean_lyrics(c: Column) -> Column:
    """Strip footers from the end of lyrics, in order: a final ``Embed``, all
    final digits, a final ``You might also like``.  Null becomes ''."""
    s = F.coalesce(c, F.lit(""))
    s = F.regexp_replace(s, r"Embed\z", "")
    s = F.regexp_replace(s, r"[\p{Nd}²³¹]+\z", "")
    return F.regexp_replace(s, r"You might also like\z", "")


def is_ascii(c: Column) -> Column:
    """True when every code point is below 128; a null counts as ASCII."""
    return F.coalesce(c.rlike(r"^[\x00-\x7F]*$"), F.lit(True))
