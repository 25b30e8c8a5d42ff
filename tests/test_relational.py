"""Per-key flags and unions, on rows made up for the test."""

from pyspark.sql import functions as F

from rookline.operators.relational import flag_extremes, union_distinct

ROWS = [("a", 1), ("a", 1), ("a", 2), ("a", 3), ("a", None), ("b", 5), ("c", None), (None, 4)]


def test_flags_of_ties_single_rows_and_nulls(spark):
    df = spark.createDataFrame(ROWS, "k string, v int")
    out = flag_extremes(df, ["k"], "v", "first", "last").select("k", "v", "first", "last").collect()
    assert sorted(map(tuple, out), key=str) == sorted([
        ("a", 1, True, False), ("a", 1, True, False), ("a", 2, False, False), ("a", 3, False, True),
        ("a", None, None, None), ("b", 5, True, True), ("c", None, None, None), (None, 4, None, None)], key=str)


def test_rows_of_a_hot_key_are_flagged_by_many_tasks(spark):
    df = spark.range(4000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("k"),
                                  F.col("id").alias("v"))
    old = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        flagged = flag_extremes(df, ["k"], "v", "first", "last")
        shares = [r["count"] for r in flagged.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert sum(shares) == 4000 and max(shares) < 2000


def test_union_distinct_drops_repeats_within_and_between(spark):
    one, two = spark.createDataFrame([(1,), (1,), (2,)], "x int"), spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r.x for r in union_distinct(one, two).collect()) == [1, 2, 3]
