"""Online sessions kept current as profile polls and landed games stream in.

Both landing streams are read as one union, so each micro-batch sees the
polls and games that arrived together.  The batch stages its polls and, of
its games, the end times and the activity, so each game is parsed once.  Then
it recomputes the sessions of every player-bucket it touched from everything
staged so far and replaces those partitions.  No watermark is used: a late
row that precedes earlier sessions renumbers that player's later sessions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.plans.games import game_times
from rookline.plans.players import player_logins, player_snapshot
from rookline.plans.sessions import game_activity, online_sessions
from rookline.sources.schemas import GAMES, POLL_LOG
from rookline.sources.tables import table_exists
from rookline.streaming.common import (parts_of, player_bucket, read_folder_stream, read_staged, run_until_done,
                                       stage_batch)

BUCKET = "player_bucket"
SESSION_COLUMNS = ["id", "username", "session_id", "session_start_dt", "session_end_dt", "session_duration_seconds"]


def sessions_for(player_polls: DataFrame, src_games: DataFrame) -> DataFrame:
    logins = player_logins(player_snapshot(player_polls, src_games))
    return online_sessions(logins, game_activity(game_times(src_games)))


def sessions_batch(state_dir: str, sessions_root: str, buckets: int, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    touched = parts_of(batch, player_bucket("username", buckets))

    def all_rows_of_touched(name, rows):
        root = os.path.join(state_dir, name)
        rows = rows.withColumn(BUCKET, player_bucket("username", buckets))
        stage_batch(rows, root, batch_id, BUCKET)
        return read_staged(spark, root, rows.schema).where(F.col(BUCKET).isin(touched)).drop(BUCKET)

    games = batch.where(F.col("__source") == "games").select(*GAMES.fieldNames())
    polls = all_rows_of_touched("polls", batch.where(F.col("__source") == "polls").select(*POLL_LOG.fieldNames()))
    ends = all_rows_of_touched("game_ends", games.select("username", "end_time_utc"))
    activity = all_rows_of_touched("activity", game_activity(game_times(games))).distinct()
    fresh = online_sessions(player_logins(player_snapshot(polls, ends)), activity).withColumn(
        BUCKET, player_bucket("username", buckets))
    # The sessions table is an output only (recomputed from the staged rows),
    # so its touched bucket partitions are replaced directly.
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(sessions_root)


def online_sessions_stream(spark: SparkSession, polls_dir: str, games_dir: str, work_dir: str,
                           buckets: int = 16, files_per_batch: int | None = 1) -> DataFrame:
    """Process every poll and game file (then stop); return the sessions table."""
    polls = read_folder_stream(spark, polls_dir, POLL_LOG, files_per_batch).withColumn("__source", F.lit("polls"))
    games = read_folder_stream(spark, games_dir, GAMES, files_per_batch).withColumn("__source", F.lit("games"))
    both = polls.unionByName(games, allowMissingColumns=True)
    sessions_root = os.path.join(work_dir, "sessions")
    state = os.path.join(work_dir, "state")
    if table_exists(spark, os.path.join(state, "games")):
        raise RuntimeError(f"{work_dir} holds whole games staged by an older version; start with a new folder")
    writer = both.writeStream.foreachBatch(lambda df, bid: sessions_batch(state, sessions_root, buckets, df, bid))
    run_until_done(writer, os.path.join(work_dir, "checkpoint"))
    schema = ("id string, username string, session_id string, session_start_dt timestamp, "
              "session_end_dt timestamp, session_duration_seconds decimal(18,6), player_bucket int")
    if not table_exists(spark, sessions_root):
        return spark.createDataFrame([], schema).select(*SESSION_COLUMNS)
    return spark.read.schema(schema).parquet(sessions_root).select(*SESSION_COLUMNS)
