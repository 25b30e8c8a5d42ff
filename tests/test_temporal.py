"""The time-bucketed scans equal plain per-key windows and brute-force joins.

Random timelines with one hot key spanning many days, ties on the order
columns, and keys with a single row."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from rookline.operators.temporal import asof_latest, previous_values, running_aggregate, sessionize, with_bucket


def timeline(spark, n=600, seed=7):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        t = base + timedelta(seconds=rnd.choice([0, 30, 600, 601]) + rnd.randint(0, 20) * 3600 * 7)
        rows.append((key, t, i, rnd.randint(0, 5)))
    rows.append(("lonely", base, n, 1))
    return spark.createDataFrame(rows, "k string, t timestamp, i int, v int")


def test_running_sum_and_max_match_plain_windows(spark):
    df = with_bucket(timeline(spark), "t")
    got = running_aggregate(df, ["k"], ["t", "i"], "v", "s")
    got = running_aggregate(got, ["k"], ["t"], "v", "rs", frame="range")
    got = running_aggregate(got, ["k"], ["t", "i"], "v", "mx", agg="max", include_current=False)
    w = Window.partitionBy("k").orderBy("t", "i")
    exp = df.select("i", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                    F.sum("v").over(Window.partitionBy("k").orderBy("t")).alias("rs"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"))
    a = sorted(got.select("i", "s", "rs", "mx").collect())
    b = sorted(exp.collect())
    assert a == b


def test_previous_values_match_lag(spark):
    df = with_bucket(timeline(spark), "t")
    got = previous_values(df, ["k"], ["t", "i"], ["v", "t"])
    w = Window.partitionBy("k").orderBy("t", "i")
    exp = df.select("i", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"),
                    (F.row_number().over(w) > 1).alias("has_previous"))
    assert sorted(got.select("i", "prev_v", "prev_t", "has_previous").collect()) == sorted(exp.collect())


def test_asof_latest_equals_inequality_join(spark):
    right = timeline(spark, seed=11).select("k", F.col("t").alias("rt"), F.col("v").alias("rv"))
    left = timeline(spark, seed=12).select("k", "t", "i")
    left = left.unionByName(left.limit(3).withColumn("t", F.lit(None).cast("timestamp")).withColumn("i", -F.col("i") - 1))
    got = asof_latest(left, right, ["k"], "t", "rt", ["rv"], out="m", count_name="n")
    got = got.select("i", F.col("m.ts").alias("ts"), "n")
    pairs = left.alias("l").join(right.alias("r"), (F.col("l.k") == F.col("r.k")) & (F.col("r.rt") <= F.col("l.t")), "left")
    exp = pairs.groupBy("l.i").agg(F.max("r.rt").alias("ts"), F.count("r.rt").alias("n"))
    assert sorted(got.collect()) == sorted(exp.select("i", "ts", "n").collect())


def brute_sessions(rows, gap, pad, merge):
    """Sessions computed row by row in Python."""
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for user, rs in by.items():
        rs.sort(key=lambda r: (r[2], r[3], r[0]))
        opens = []
        prev_end = None
        max_end = None
        for r in rs:
            ref = max_end if merge else prev_end
            opens.append(ref is None or (r[2] - ref).total_seconds() > gap)
            prev_end = r[3]
            max_end = r[3] if max_end is None else max(max_end, r[3])
        ids = []
        for j, r in enumerate(rs):
            if merge:
                ids.append(sum(opens[: j + 1]))
            else:
                ids.append(sum(1 for x, o in zip(rs, opens) if o and x[2] <= r[2]))
        for r, sid in zip(rs, ids):
            lo, hi = out.get((user, sid), (r[2], r[3]))
            out[(user, sid)] = (min(lo, r[2]), max(hi, r[3]))
    return sorted((u, str(s), lo - timedelta(seconds=pad), hi + timedelta(seconds=pad)) for (u, s), (lo, hi) in out.items())


def test_sessionize_matches_row_by_row(spark):
    rnd = random.Random(3)
    base = datetime(2024, 1, 1, 22)
    rows = []
    for i in range(400):
        user = "hot" if rnd.random() < 0.5 else f"u{rnd.randint(0, 5)}"
        s = base + timedelta(seconds=rnd.randint(0, 3 * 86400))
        e = s + timedelta(seconds=rnd.choice([0, 0, 300, 2000]))
        rows.append((f"id{i:04d}", user, s, e))
    rows.append(("dup", "hot", rows[0][2], rows[0][2]))
    df = spark.createDataFrame(rows, "id string, username string, start_dt timestamp, end_dt timestamp")
    for merge in (False, True):
        got = sorted((r.username, r.session_id, r.session_start_dt, r.session_end_dt)
                     for r in sessionize(df, merge_overlaps=merge).collect())
        assert got == brute_sessions(rows, 600, 60, merge)


def test_results_do_not_depend_on_partition_count(spark):
    df = timeline(spark)
    a = sorted(sessionize(df.select(F.col("i").cast("string").alias("id"), F.col("k").alias("username"),
                                    F.col("t").alias("start_dt"), F.col("t").alias("end_dt"))).collect())
    b = sorted(sessionize(df.repartition(7).select(F.col("i").cast("string").alias("id"), F.col("k").alias("username"),
                                                   F.col("t").alias("start_dt"), F.col("t").alias("end_dt"))).collect())
    assert a == b
