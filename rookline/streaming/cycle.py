"""The whole warehouse kept up to date as responses are saved."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.plans.warehouse import Warehouse
from rookline.session import new_work_dir
from rookline.sources.schemas import GAME_RESPONSES, POLL_RESPONSES
from rookline.sources.tables import materialize
from rookline.streaming.common import read_folder_stream, run_until_done


def keep_current(spark: SparkSession, root: str, roster: DataFrame, poll_responses_dir: str, game_responses_dir: str,
                 every: str = "300 seconds", until_done: bool = False):
    """Run a cycle whenever new responses are saved, at most once in ``every``.

    Both folders are read as streams, so a cycle gets the responses that came since the last one and none runs without
    any; a run of polls must be saved as a whole.  After a stop the last cycle is repeated, which changes nothing that
    it had finished.  Returns the running query; with ``until_done`` it takes what there is and ends."""
    polls = read_folder_stream(spark, poll_responses_dir, POLL_RESPONSES)
    games = read_folder_stream(spark, game_responses_dir, GAME_RESPONSES)
    both = polls.unionByName(games.withColumn("method", F.lit("games")))

    def cycle(batch: DataFrame, _: int) -> None:
        rows = materialize(batch, new_work_dir(spark, "responses"))
        is_game = F.col("method") == "games"
        Warehouse(spark, root).update(roster, rows.where(~is_game), rows.where(is_game).drop("method"))

    return run_until_done(both.writeStream.foreachBatch(cycle), os.path.join(root, "runs", "checkpoint"),
                          None if until_done else every)
