"""The sketch-based reports against their exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from groovekit.plans import analysis
from groovekit.plans.build import AlbumBuild


def test_approx_distinct_close_to_exact(spark, medium):
    exact = {r["column_name"]: r["distinct_values"] for r in analysis.distinct_profile(spark, medium).collect()}
    approx = {r["column_name"]: r["distinct_values"] for r in analysis.approx_distinct_profile(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(2, 0.05 * n), c


def test_approx_quantiles_within_rank_error(spark, medium):
    ratings = sorted(r[0] for r in AlbumBuild(spark, medium).clean_charts.select("rating")
                     .where(F.col("rating").isNotNull()).collect())
    n = len(ratings)
    for row in analysis.approx_rating_quantiles(spark, medium).collect():
        lo = sum(x < row["value"] for x in ratings)
        hi = sum(x <= row["value"] for x in ratings)
        target = row["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, row


def test_approx_top_genres_match_exact_counts(spark, medium):
    exact = {r["genre"]: r["albums"] for r in analysis.genre_frequencies(spark, medium).where("kind = 'mapped'")
             .collect()}
    top = analysis.approx_top_genres(spark, medium).collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert r["albums"] == exact[r["genre"]]
    cutoff = min(r["albums"] for r in top)
    assert all(v <= cutoff for g, v in exact.items() if g not in {r["genre"] for r in top})
