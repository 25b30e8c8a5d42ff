"""Continuous change feed: one record per new (player, newest game end) key.

Whether a key was emitted before is kept in Spark's state store, one entry per
key, so a micro-batch looks up only the keys it brings, however many there are.
Responses are expected to arrive in fetch order: the first micro-batch that
brings a key emits its earliest fetch, and what comes later changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rookline.functions.scalars import from_epoch, is_json_number, variant_seconds
from rookline.plans.ingest import feed_key, high_water_marks, passes_mark, roster_names
from rookline.sources.schemas import GAME_RESPONSE_BODY, GAME_RESPONSES
from rookline.streaming.common import read_folder_stream, run_until_done

FEED_SCHEMA = "run_key string, username string, fetched_at timestamp, new_count bigint, max_end timestamp"


def response_records(responses: DataFrame, roster: DataFrame, src_games: DataFrame) -> DataFrame:
    """The change record of each response that brings new games, counted inside its row."""
    marks = roster_names(roster).select("username").join(
        high_water_marks(src_games).select("username", "mark"), on="username", how="left")
    months = F.map_values(F.from_json("body", GAME_RESPONSE_BODY)["months"])
    games = F.flatten(F.filter(F.transform(months, lambda m: m["games"]), lambda g: g.isNotNull()))

    def end_of(game):
        end = F.try_variant_get(game, "$.end_time", "variant")
        return F.when(is_json_number(end), from_epoch(variant_seconds(end)))

    known = responses.where(F.col("body").isNotNull()).join(marks, on="username", how="inner")
    ends = known.select("username", "fetched_at", "mark", F.transform(games, end_of).alias("ends"))
    new = F.filter("ends", lambda e: passes_mark(e, F.col("fetched_at"), F.col("mark")))
    records = ends.select("username", "fetched_at", F.size(new).cast("bigint").alias("new_count"),
                          F.array_max(new).alias("max_end")).where(F.col("new_count") > 0)
    return records.select(feed_key("username", "max_end").alias("run_key"), "username", "fetched_at", "new_count", "max_end")


def _first_time(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest record of a key that was never emitted; the state remembers that it was."""
    if not state.exists:
        state.update((True,))
        yield pd.concat(frames).sort_values(["fetched_at", "new_count"]).head(1)


def new_games_feed_stream(spark: SparkSession, responses_dir: str, roster: DataFrame, src_games: DataFrame,
                          feed_keys: DataFrame, work_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Emit records for every response file in ``responses_dir`` (then stop); return all emitted.

    Keys in ``feed_keys`` were requested before the stream first ran and are never emitted."""
    emitted = os.path.join(work_dir, "emitted")
    records = response_records(read_folder_stream(spark, responses_dir, GAME_RESPONSES, files_per_batch), roster, src_games)
    fresh = records.join(feed_keys.select("run_key"), on="run_key", how="left_anti").select(*records.columns)
    firsts = fresh.groupBy("run_key").applyInPandasWithState(
        _first_time, FEED_SCHEMA, "emitted boolean", "append", GroupStateTimeout.NoTimeout)
    run_until_done(firsts.writeStream.format("parquet").option("path", emitted), os.path.join(work_dir, "checkpoint"))
    return spark.read.schema(FEED_SCHEMA).parquet(emitted)
