from pyspark.sql import functions as F

from rookline.operators.quality import not_null, ratio_condition, unique
from rookline.plans.build import CHECKS


def frame(spark, bad, total):
    return spark.range(total).withColumn("bad", F.col("id") < bad)


def test_ratio_condition(spark):
    assert ratio_condition(frame(spark, 1, 100), "bad").collect() == []
    r = ratio_condition(frame(spark, 2, 100), "bad").collect()
    assert [tuple(x) for x in r] == [(2.0, 100.0, 0.02)]
    assert ratio_condition(frame(spark, 0, 0), "bad").collect() == []


def test_null_condition_is_not_bad(spark):
    df = spark.createDataFrame([(None,)] * 5 + [(True,)], "bad boolean")
    assert [tuple(x) for x in ratio_condition(df, "bad").collect()] == [(1.0, 6.0, 1 / 6)]


def test_not_null_and_unique(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "id string")
    assert not_null(df, "id").count() == 2
    assert [tuple(r) for r in unique(df, "id").collect()] == [("a", 2)]


def test_there_are_24_checks():
    assert len(CHECKS) == 24


def test_ingest_lag_per_player_day(spark):
    from rookline.plans.audits import ingest_lag
    from tests.builders import games_df, ts
    g = games_df(spark, [("a", "u1", ts("2024-01-01 10:00:00"), ts("2024-01-01 10:10:00"), "{}"),
                         ("a", "u2", ts("2024-01-01 11:00:00"), ts("2024-01-01 11:00:30"), "{}"),
                         ("a", "u3", None, ts("2024-01-01 11:00:30"), "{}")])
    r = ingest_lag(g).collect()
    assert len(r) == 1 and r[0].games == 2 and r[0].max_lag_seconds == 600.0 and r[0].mean_lag_seconds == 315.0
