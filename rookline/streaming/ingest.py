"""Continuous game ingest: archive responses streamed into the landed games table.

The landed table keeps what it was started from and, for each micro-batch, the rows that the batch inserted or replaced;
no row is written again.  Readers take the newest row of every game.  A micro-batch runs the batch ingest (responses in
fetch order, marks from the table as it stood before the batch) over the players it carries.  A replayed micro-batch
starts from the same state, so it changes nothing.  Files are grouped by a hash bucket of the player.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.plans.ingest import ingest_games
from rookline.sources.schemas import GAME_RESPONSES, GAMES
from rookline.sources.tables import table_exists
from rookline.streaming.common import parts_of, player_bucket, read_folder_stream, run_until_done, stage_batch

BUCKET = "player_bucket"
#: The batch id of the rows that the table was started from.
SEED = -1
LANDED = T.StructType([*GAMES.fields, T.StructField("batch_id", T.LongType()), T.StructField(BUCKET, T.IntegerType())])


def init_landed(src_games: DataFrame, landed_root: str, buckets: int) -> None:
    """Seed the stream-maintained landed table from an existing one (first run only)."""
    if not table_exists(src_games.sparkSession, os.path.join(landed_root, f"batch_id={SEED}", "_SUCCESS")):
        stage_batch(src_games.select(*GAMES.fieldNames()).withColumn(BUCKET, player_bucket("username", buckets)),
                    landed_root, SEED, BUCKET)


def read_landed(spark: SparkSession, landed_root: str, before: int | None = None) -> DataFrame:
    """The newest row of every landed game, with its player's bucket; ``before`` leaves out that batch and later ones."""
    rows = spark.read.schema(LANDED).parquet(landed_root)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    key = ["username", "game_url"]
    newest = rows.where(F.col("batch_id") > SEED).groupBy(*key).agg(F.max("batch_id").alias("__newest"))
    return rows.join(newest, on=key, how="left").where(
        F.col("batch_id") == F.coalesce("__newest", F.lit(SEED))).select(*GAMES.fieldNames(), BUCKET)


def ingest_batch(roster: DataFrame, landed_root: str, stage_root: str, buckets: int,
                 batch: DataFrame, batch_id: int, on_touched=None) -> None:
    spark = batch.sparkSession
    touched = os.path.join(stage_root, f"batch_id={batch_id}", "touched")
    # The list of touched players is written last, so if it is complete, the batch was landed before a stop.
    if not table_exists(spark, os.path.join(touched, "_SUCCESS")):
        touched_buckets = parts_of(batch, player_bucket("username", buckets))
        current = read_landed(spark, landed_root, before=batch_id).where(F.col(BUCKET).isin(touched_buckets))
        upserted = ingest_games(current.drop(BUCKET), batch, roster).upserted
        stage_batch(upserted.withColumn(BUCKET, player_bucket("username", buckets)), landed_root, batch_id, BUCKET)
        landed = spark.read.schema(LANDED).parquet(landed_root).where(F.col("batch_id") == batch_id)
        landed.select("username").distinct().write.mode("overwrite").parquet(touched)
    if on_touched is not None:
        on_touched(spark.read.parquet(touched), batch_id)


def ingest_games_stream(spark: SparkSession, responses_dir: str, roster: DataFrame, src_games: DataFrame,
                        work_dir: str, buckets: int = 16, files_per_batch: int | None = 1,
                        on_touched=None) -> DataFrame:
    """Ingest every response file in ``responses_dir`` (then stop); return the landed table.

    ``on_touched(usernames_df, batch_id)`` is called after each micro-batch
    with the players whose rows were inserted or replaced."""
    landed_root = os.path.join(work_dir, "landed_games")
    init_landed(src_games, landed_root, buckets)
    stream = read_folder_stream(spark, responses_dir, GAME_RESPONSES, files_per_batch)
    stage_root = os.path.join(work_dir, "stage")
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(roster, landed_root, stage_root, buckets, df, bid, on_touched))
    run_until_done(writer, os.path.join(work_dir, "checkpoint"))
    return read_landed(spark, landed_root).select(*GAMES.fieldNames())
