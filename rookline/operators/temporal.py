"""Ordered per-key scans that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; a
player holding a third of all rows would then be sorted by a single core.
These operators split each key's timeline into time buckets (a day by
default), run the window inside ``(key, bucket)`` and fold in a *carry* from
earlier buckets, computed on a small per-bucket summary table.  Results equal
the unsplit window exactly; only the work is spread out.

Required: rows are ordered by the given columns ascending and the bucket is a
non-decreasing function of the first order column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookline.functions.scalars import seconds_between, surrogate_key, add_seconds


def with_bucket(df: DataFrame, ts: str, unit: str = "day", name: str = "__bucket") -> DataFrame:
    """Add the time bucket a row's timeline position falls in."""
    return df.withColumn(name, F.date_trunc(unit, F.col(ts)))


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join a per-(key, bucket) summary back with NULL-safe key equality."""
    renamed = summary.select(*[F.col(k).alias(f"__s_{k}") for k in keys],
                             *[c for c in summary.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"__s_{k}"]) for k in keys]
    return df.join(renamed, on=cond, how="left").drop(*[f"__s_{k}" for k in keys])


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                      agg: str = "sum", bucket: str = "__bucket", frame: str = "rows",
                      include_current: bool = True) -> DataFrame:
    """Running sum / max / count of ``value`` over each key's ordered timeline.

    ``frame='rows'`` counts row by row; ``frame='range'`` includes every peer
    with equal order values (the SQL default frame).  ``include_current=False``
    covers only strictly earlier rows (rows frame only).
    """
    fn = {"sum": F.sum, "max": F.max, "count": F.count}[agg]
    merge = {"sum": F.sum, "max": F.max, "count": F.sum}[agg]
    part = keys + [bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    if frame == "range":
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    inner = df.withColumn("__within", fn(value).over(w))
    summary = (df.groupBy(*part).agg(fn(value).alias("__part"))
               .withColumn("__carry", merge("__part").over(
                   Window.partitionBy(*keys).orderBy(bucket)
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .drop("__part"))
    joined = _join_summary(inner, summary, part)
    if agg == "max":
        total = F.greatest(F.col("__carry"), F.col("__within"))
    else:
        total = F.when(F.col("__within").isNull(), F.col("__carry")).otherwise(
            F.col("__within") + F.coalesce(F.col("__carry"), F.lit(0)))
    return joined.withColumn(out, total).drop("__within", "__carry")


def previous_values(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                    bucket: str = "__bucket", prefix: str = "prev_",
                    has_previous: str = "has_previous") -> DataFrame:
    """Add ``prev_<col>`` from the previous row of each key's ordered timeline
    (``lag`` across the whole key), and a flag for whether one exists."""
    part = keys + [bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    inner = df.withColumn("__rn", F.row_number().over(w))
    for c in cols:
        inner = inner.withColumn(f"__lag_{c}", F.lag(c).over(w))
    fields = [F.col(o).alias(f"o{i}") for i, o in enumerate(order)] + \
             [F.col(c).alias(f"v{i}") for i, c in enumerate(cols)]
    summary = (df.groupBy(*part).agg(F.max(F.struct(*fields)).alias("__last"))
               .withColumn("__prev_last", F.lag("__last").over(Window.partitionBy(*keys).orderBy(bucket)))
               .drop("__last"))
    joined = _join_summary(inner, summary, part)
    first = F.col("__rn") == 1
    for i, c in enumerate(cols):
        joined = joined.withColumn(prefix + c, F.when(first, F.col("__prev_last")[f"v{i}"])
                                   .otherwise(F.col(f"__lag_{c}")))
    joined = joined.withColumn(has_previous, F.when(first, F.col("__prev_last").isNotNull())
                               .otherwise(F.lit(True)))
    return joined.drop("__rn", "__prev_last", *[f"__lag_{c}" for c in cols])


def asof_latest(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, right_ts: str,
                right_cols: list[str], out: str = "match", count_name: str | None = None,
                unit: str = "day") -> DataFrame:
    """Backward as-of join, inclusive, no tolerance.

    For every left row, ``out`` is a struct of the right row with the greatest
    ``right_ts`` at or before ``left_ts`` within the same ``by`` key (fields
    ``ts`` and ``right_cols``), or NULL.  ``count_name`` optionally counts the
    right rows at or before it.  Written as a union of both sides and a running
    maximum in time order, so no per-key product of rows is formed.
    """
    lcols = left.columns
    value = F.struct(F.col(right_ts).alias("ts"), *[F.col(c) for c in right_cols])
    lside = left.select(*[F.col(k) for k in by], F.col(left_ts).alias("__ts"), F.lit(1).alias("__side"),
                        F.struct(*[F.col(c) for c in lcols]).alias("__left"),
                        F.lit(None).cast(right.select(value.alias("v")).schema["v"].dataType).alias("__right"),
                        F.lit(0).alias("__is_right"))
    rside = right.where(F.col(right_ts).isNotNull()).select(
        *[F.col(k) for k in by], F.col(right_ts).alias("__ts"), F.lit(0).alias("__side"),
        F.lit(None).cast(lside.schema["__left"].dataType).alias("__left"),
        value.alias("__right"), F.lit(1).alias("__is_right"))
    u = with_bucket(lside.unionByName(rside), "__ts", unit)
    u = running_aggregate(u, by, ["__ts", "__side"], "__right", "__best", agg="max")
    if count_name:
        u = running_aggregate(u, by, ["__ts", "__side"], "__is_right", "__count", agg="sum")
    res = u.where(F.col("__side") == 1)
    sel = [F.col(f"__left.{c}").alias(c) for c in lcols] + [F.col("__best").alias(out)]
    if count_name:
        sel.append(F.col("__count").cast("bigint").alias(count_name))
    return res.select(*sel)


def sessionize(events: DataFrame, by: str = "username", start: str = "start_dt", end: str = "end_dt",
               tiebreak: str = "id", gap_seconds: int = 600, pad_seconds: int = 60,
               merge_overlaps: bool = False, unit: str = "day") -> DataFrame:
    """Merge activity rows ``(by, start, end, tiebreak)`` into numbered sessions.

    Rows are ordered per key by ``(start, end, tiebreak)``.  A row opens a
    session unless a previous row exists and ``start`` minus that row's end is
    at most ``gap_seconds`` (overlaps join).  By default the gap is measured
    from the previous row's end and the session number counts openings with an
    equal or earlier start, so equal starts share a number and sessions can
    overlap.  With ``merge_overlaps`` the gap is measured from the greatest end
    seen so far and openings are counted row by row, giving disjoint sessions.

    Returns ``id, by, session_id, session_start_dt, session_end_dt,
    session_duration_seconds`` with bounds padded by ``pad_seconds``.
    """
    order = [start, end, tiebreak]
    ev = with_bucket(events.select(by, start, end, tiebreak), start, unit)
    if not merge_overlaps:
        ev = previous_values(ev, [by], order, [end], prefix="__prev_", has_previous="__has_prev")
        gap = seconds_between(F.col(f"__prev_{end}"), F.col(start))
        connected = F.col("__has_prev") & F.coalesce(gap <= gap_seconds, F.lit(False))
        ev = ev.withColumn("__open", F.when(connected, 0).otherwise(1))
        ev = running_aggregate(ev, [by], [start], "__open", "__sid", agg="sum", frame="range")
    else:
        ev = running_aggregate(ev, [by], order, end, "__prev_max", agg="max", include_current=False)
        gap = seconds_between(F.col("__prev_max"), F.col(start))
        connected = F.coalesce(gap <= gap_seconds, F.lit(False))
        ev = ev.withColumn("__open", F.when(connected, 0).otherwise(1))
        ev = running_aggregate(ev, [by], order, "__open", "__sid", agg="sum")
    grouped = (ev.groupBy(by, "__sid")
               .agg(F.min(start).alias("__lo"), F.max(end).alias("__hi")))
    sid = F.col("__sid").cast("bigint").cast("string")
    lo = add_seconds(F.col("__lo"), F.lit(-pad_seconds))
    hi = add_seconds(F.col("__hi"), F.lit(pad_seconds))
    return grouped.select(
        surrogate_key(F.col(by), sid).alias("id"),
        F.col(by),
        sid.alias("session_id"),
        lo.alias("session_start_dt"),
        hi.alias("session_end_dt"),
        seconds_between(lo, hi).alias("session_duration_seconds"),
    )


def split_at_boundaries(df: DataFrame, start: str, end: str, unit: str, piece_start: str = "piece_start",
                        piece_end: str = "piece_end") -> DataFrame:
    """Cut each ``[start, end]`` interval at every ``unit`` boundary ('day',
    'hour' or 'minute'): one row per piece, with the piece bounds added.
    A zero-length interval gives one zero-length piece."""
    step = {"day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR", "minute": "INTERVAL 1 MINUTE"}[unit]
    cuts = F.sequence(F.date_trunc(unit, F.col(start)), F.date_trunc(unit, F.col(end)), F.expr(step))
    exploded = df.withColumn("__cut", F.explode(cuts))
    return (exploded.withColumn(piece_start, F.greatest(F.col(start), F.col("__cut")))
            .withColumn(piece_end, F.least(F.col(end), F.col("__cut") + F.expr(step)))
            .drop("__cut"))
