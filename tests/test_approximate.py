"""Approximate reports stay within their stated error against exact answers (sf0.01)."""

import math

from pyspark.sql import functions as F

from rookline.plans.analytics import approx_distinct_opponents, player_moves, think_time_quantiles, with_side
from rookline.plans.sessions import session_length_quantiles, sessions_from
from rookline.sources.tables import read_table


def test_distinct_opponents_within_bound(spark, sf001):
    src = read_table(spark, sf001, "src_games")
    approx = {(r.username, r.time_class): r for r in approx_distinct_opponents(src).collect()}
    g = with_side(src).where(F.col("side").isNotNull())
    opp = F.lower(F.when(F.col("side") == "white", F.col("g.black.username")).otherwise(F.col("g.white.username")))
    exact = g.groupBy("username", "time_class").agg(F.count(F.lit(1)).alias("games"),
                                                    F.countDistinct(opp).alias("opponents")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.username, r.time_class)]
        assert a.games == r.games
        bound = 2 if r.opponents <= 100 else 0.05 * r.opponents
        assert abs(a.opponents - r.opponents) <= bound


def rank_ok(values, estimate, q, tolerance):
    """Whether ``estimate`` is an observed value whose rank is within ``tolerance`` of rank q*n."""
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    lo = values.index(estimate) + 1
    hi = n - values[::-1].index(estimate)
    target = q * n
    return lo - tolerance <= target <= hi + tolerance


def test_think_time_quantiles_within_rank_error(spark, sf001):
    src = read_table(spark, sf001, "src_games")
    moves = player_moves(src).select("time_class", F.col("think").cast("double").alias("t")).collect()
    by_class = {}
    for r in moves:
        by_class.setdefault(r.time_class, []).append(r.t)
    for r in think_time_quantiles(src).collect():
        vals = by_class[r.time_class]
        assert r.moves == len(vals)
        tol = max(1, 0.01 * len(vals))
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, est, q, tol), (r.time_class, q, est)


def test_session_length_quantiles_within_rank_error(spark, sf001):
    sessions = sessions_from(spark, sf001).cache()
    rows = sessions.select("username", F.col("session_duration_seconds").cast("double").alias("d")).collect()
    per = {}
    for r in rows:
        per.setdefault(r.username, []).append(r.d)
    for r in session_length_quantiles(sessions).collect():
        vals = per[r.username]
        assert r.sessions == len(vals)
        assert math.isclose(float(r.total_seconds), sum(vals), rel_tol=1e-9)
        tol = max(1, 0.01 * len(vals))
        assert rank_ok(vals, r.p50, 0.5, tol) and rank_ok(vals, r.p90, 0.9, tol)
