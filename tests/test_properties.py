"""Properties over the sf0.01 tables and seeded bad data."""

import os
from pyspark.sql import functions as F
from rookline.sources.tables import read_table


def test_phase_and_volatility_reports_agree_with_their_sources(spark, sf001):
    from rookline.plans.analytics import (player_moves, rating_history, rating_volatility, think_time_by_phase,
                                          think_time_stats)
    src = read_table(spark, sf001, "src_games")
    by_phase = think_time_by_phase(src).groupBy("username", "time_class").agg(F.sum("moves").alias("m"))
    stats = think_time_stats(src).select("username", "time_class", F.col("moves").alias("m"))
    assert by_phase.exceptAll(stats).count() == 0 and stats.exceptAll(by_phase).count() == 0
    vol = rating_volatility(src).agg(F.sum("games")).first()[0]
    assert vol == rating_history(src).count()
    assert player_moves(src).where(F.col("round") <= 10).count() == think_time_by_phase(src).where(
        F.col("phase") == "opening").agg(F.sum("moves")).first()[0]
