"""Continuous poll capture: saved poll responses to the landing poll logs.

Each micro-batch stages its responses, then rebuilds the log rows of every
(method, UTC day) it touched from all responses staged for those days, and
replaces exactly those log partitions.  A run whose responses arrive over
several micro-batches therefore ends with one row per player, and a restart
never appends a run twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.plans.ingest import capture_polls
from rookline.sources.schemas import POLL_METHODS, POLL_RESPONSES
from rookline.streaming.common import parts_of, read_folder_stream, read_staged, run_until_done, stage_batch


def _log_name():
    return F.coalesce(*[F.when(F.col("method") == m, F.lit(t)) for m, t in POLL_METHODS.items()],
                      F.regexp_replace("method", "^get_", ""))


def capture_batch(roster: DataFrame, state_dir: str, log_root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    staged_root = os.path.join(state_dir, "responses")
    stage_batch(batch.withColumn("day", F.to_date("fetched_at")), staged_root, batch_id, "day")
    days = parts_of(batch, F.to_date("fetched_at"))
    touched = batch.select("method", F.to_date("fetched_at").alias("day")).distinct()
    schema = T.StructType(list(POLL_RESPONSES.fields) + [T.StructField("day", T.DateType())])
    staged = read_staged(spark, staged_root, schema).where(F.col("day").isin(days)).join(touched, on=["method", "day"], how="left_semi")
    rows = capture_polls(roster, staged.drop("day"), buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    (rows.withColumn("log", _log_name()).withColumn("ingest_date", F.to_date("ingested_at_utc"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log", "ingest_date").parquet(log_root))


def capture_polls_stream(spark: SparkSession, responses_dir: str, roster: DataFrame, work_dir: str,
                         files_per_batch: int | None = 1, processing_time: str | None = None):
    """Capture every response file in ``responses_dir`` (then stop) and return the logs.

    State, checkpoint and logs live under ``work_dir``; running again with the
    same ``work_dir`` resumes from the checkpoint.  With ``processing_time``
    (for example '5 minutes', the poll cadence) the capture keeps running on
    that schedule and the running query is returned instead."""
    log_root = os.path.join(work_dir, "logs")
    state = os.path.join(work_dir, "state")
    stream = read_folder_stream(spark, responses_dir, POLL_RESPONSES, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: capture_batch(roster, state, log_root, df, bid))
    query = run_until_done(writer, os.path.join(work_dir, "checkpoint"), processing_time)
    if processing_time:
        return query
    return read_logs(spark, log_root)


def read_logs(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.parquet(log_root).select("method", "username", "ingested_at_utc", "payload", "error")
