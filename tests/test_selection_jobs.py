"""Model selection jobs agree with the leaderboard they are given."""

from __future__ import annotations

from pyspark.sql import functions as F

from monthcast.plans import models

K = ["country", "market", "product", "unit"]


def test_top_models_and_refit_follow_one_leaderboard(spark, small):
    board = models.grid_search(spark, small)
    top = models.top_models(spark, small, k=5, board=board).toPandas()
    ranked = board.where(F.col("rank") <= 5).toPandas()
    assert len(top) == len(ranked) > 0
    assert top.groupby(K).size().max() <= 5
    best = models.refit_best(spark, small, board=board).toPandas()
    winners = board.where(F.col("mae").isNotNull()).groupBy(*K).agg(F.min("mae").alias("mae")).toPandas()
    assert len(best) == len(winners)
    merged = best.merge(winners, on=K, suffixes=("", "_min"))
    assert (abs(merged["mae"] - merged["mae_min"]) <= 1e-6).all()
    assert set(best["status"]) <= {"ok", "failed", "too_short", "not_converged"}
