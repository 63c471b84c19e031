"""Mixing the sources of a corpus to target weights.

Each source's share of all tokens is raised to an exponent between 1 (shares as they are) and
0 (all sources equal).  The exponent is found by narrowing a bracket until the weights reach a
target entropy, or until a source would have to be repeated more than allowed.  The weights
are then realised as an order of the documents: every source runs through fresh permutations
of its documents until its share of the token budget is used up, and is spread evenly over
blocks of the training stream.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovekit.llm.components import stored

GRID = 32  # exponents tried at once; each pass narrows the bracket this many times
PASSES = 5
SLICE_ROWS = 10_000  # rows whose running token sums are made together
#: Scripts without spaces between words: each character is a token, like a run of any others.
SINGLE = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


@dataclass(frozen=True)
class Mix:
    """What a mixture aims at.

    evenness: entropy of the weights, as a share of that of equal weights.
    repeats: how often a source may be run through; this limit goes before the evenness.
    budget: tokens in all; None for the least at which every document is used.  It is refused if it
        cannot be reached within the repeats.
    block: tokens of a block of the stream.
    """

    evenness: float = 0.97
    repeats: float = 2.0
    budget: int | None = None
    block: int = 1_000_000
    seed: int = 17


def tempered_exponent(totals: DataFrame, mix: Mix) -> float:
    """The largest exponent in 0..1 that reaches the evenness, or the smallest that keeps to the
    repeat limit if that is larger.  ``totals`` has a row per source with its ``share``."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        rows = totals.select("share", "tokens", F.explode(F.array(*map(F.lit, tried))).alias("e"))
        power = F.pow("share", "e")
        sums = rows.groupBy("e").agg(
            F.sum(power).alias("z"), F.sum(power * F.ln("share")).alias("l"), F.count("*").alias("n"),
            F.max(power / F.col("tokens")).alias("most"), F.min(power / F.col("tokens")).alias("least"),
        )
        even = F.ln("z") - F.col("e") * F.col("l") / F.col("z") >= mix.evenness * F.ln("n")
        repeats = F.col("most") / F.col("least") if mix.budget is None else F.col("most") / F.col("z") * mix.budget
        # The slack is for rounding where all sources are equal.
        fits = sums.where(even | (repeats > mix.repeats * (1 + 1e-9))).agg(F.max("e")).first()[0]
        if fits is None:
            return 0.0
        low, high = fits, min(high, fits + (high - low) / GRID)
    return high


def token_count(text: Column) -> Column:
    """Words, or characters of scripts without spaces; few texts have those, so the others are spared the
    longer pattern."""
    words = F.regexp_count(text, F.lit(r"\S+"))
    return F.when(text.rlike(f"[{SINGLE}]"), F.regexp_count(text, F.lit(rf"[{SINGLE}]|[^\s{SINGLE}]+"))).otherwise(words)


def mixture(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per use of a document: the id, ``source``, ``tokens``, ``epoch`` (from 0, the
    permutation it is taken from), ``block`` of the stream and ``position`` in that block.

    A token is a word here, or a character of a script without spaces, and a text has at least one, so
    empty and null texts take part.  Rows
    with a null source form a source of their own; rows with the same id are used separately.  A
    source whose last permutation does not fit whole is cut where its tokens are used up.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.greatest(F.lit(1), token_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")))).cast("long").alias("tokens"),
        F.monotonically_increasing_id().alias("row"),
    ))
    count, total = rows.agg(F.count("*"), F.sum("tokens")).first()
    if mix.budget is not None and mix.budget > mix.repeats * (total or 0):
        raise ValueError(f"a budget of {mix.budget} tokens needs more than {mix.repeats} uses of the {total or 0} there are")
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("share", F.col("tokens") / F.lit(total or 1)))
    exponent = tempered_exponent(totals, mix)
    power = F.pow("share", F.lit(exponent))
    z, least = totals.agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    budget = mix.budget or (z / least if least else 1.0)
    runs = F.round(power / F.lit(z or 1.0) * budget / F.col("tokens"), 9)
    plan = totals.select(F.col("source").alias("of"), F.col("tokens").alias("all"), runs.alias("runs"))

    slices = math.ceil(count / SLICE_ROWS) or 1
    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("runs").cast("int") - 1))).alias("epoch")
    uses = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("id", "source", "tokens", "row", "all", "runs", epochs)
    uses = uses.withColumn("order", F.xxhash64("epoch", "row", "id", F.lit(mix.seed)))
    uses = uses.withColumn("slice", F.pmod("order", F.lit(slices)).cast("int"))
    # Tokens of a permutation before each document: those of earlier slices, and those in its own.
    part = ["source", "epoch", "slice"]
    earlier = Window.partitionBy("source", "epoch").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = uses.groupBy(part).agg(F.sum("tokens").alias("n"))
    sums = sums.select(*(F.col(c).alias(f"{c}_") for c in part), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy(part).orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0)
    uses = uses.withColumn("before", F.sum("tokens").over(inside) - F.col("tokens"))
    same = [F.col("source").eqNullSafe(F.col("source_")), F.col("epoch") == F.col("epoch_"), F.col("slice") == F.col("slice_")]
    done = (F.col("epoch") + (F.col("earlier") + F.col("before")) / F.col("all")) / F.col("runs")
    used = uses.join(sums, same).withColumn("done", done).where("done < 1")
    blocks = math.ceil(budget / mix.block) or 1
    used = used.withColumn("block", F.floor(F.col("done") * blocks).cast("int"))
    position = F.row_number().over(Window.partitionBy("block").orderBy("order", "row", "epoch"))
    return used.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens", "epoch", "block", position.alias("position"))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The mixed order of all documents by source."""
    return mixture(spark.read.parquet(f"{tables}/documents.parquet"))
