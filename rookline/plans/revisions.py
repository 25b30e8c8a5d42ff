"""What later responses change: landed games that are out of date, and sessions that a cycle moved.

The incremental ingest asks only for games newer than a player's mark.  Games that were listed late, or that changed
after they had landed (the site adds accuracies once a game is analysed), stay as they were.  ``game_changes`` finds
both in the saved responses.  ``session_revisions`` tells readers of the sessions table which rows to update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookline.functions.scalars import col_of
from rookline.plans.ingest import listed_games, roster_names
from rookline.sources.schemas import GAMES

GAME_KEY = ["username", "game_url"]


def canonical_json(text) -> Column:
    """A JSON text with sorted keys and no white space; any other text as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(col_of(text))), col_of(text))


def newest_listings(roster: DataFrame, game_responses: DataFrame) -> DataFrame:
    """The newest listing of every game of a roster player, as a row to land.

    Responses with a transport error do not count, nor do games that end after the fetch.  Of listings fetched at the
    same moment, the one in the greatest body counts, and within a body the last."""
    names = roster_names(roster)
    responses = (game_responses.where(F.col("body").isNotNull() & F.col("transport_error").isNull())
                 .join(names.select("username"), on="username", how="left_semi"))
    # Only responses of one player and moment are compared with each other, so no group grows with the history.
    responses = responses.withColumn("__body_rank", F.dense_rank().over(
        Window.partitionBy("username", "fetched_at").orderBy("body")))
    listed = listed_games(responses).where(
        (F.col("game_url") != "") & (F.col("end_time_utc").isNull() | (F.col("end_time_utc") <= F.col("fetched_at"))))
    newest = listed.groupBy(*GAME_KEY).agg(F.max(F.struct(
        F.col("fetched_at").alias("ingested_at_utc"), "__body_rank", "month_pos", "game_pos", "end_time_utc",
        "payload")).alias("last"))
    rows = newest.select(*GAME_KEY, "last.*").join(names, on="username", how="left")
    return rows.withColumn("error", F.lit(None).cast("string")).select(*GAMES.fieldNames())


def game_changes(src_games: DataFrame, roster: DataFrame, game_responses: DataFrame) -> DataFrame:
    """Rows that bring the landed games up to date, each with its ``change``: 'added' or 'replaced'.

    A landed game is replaced if its newest listing is later than the row and says something else.  The order of keys
    and white space in the JSON are no difference."""
    landed = src_games.select(*GAME_KEY, F.col("ingested_at_utc").alias("__landed_at"),
                              F.col("payload").alias("__landed"))
    both = newest_listings(roster, game_responses).join(landed, on=GAME_KEY, how="left")
    same = canonical_json("payload").eqNullSafe(canonical_json("__landed"))
    change = (F.when(F.col("__landed_at").isNull(), "added")
              .when((F.col("ingested_at_utc") > F.col("__landed_at")) & ~same, "replaced"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .dropDuplicates(GAME_KEY).select(*GAMES.fieldNames(), "change"))


def session_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sessions that only one state has, or that end at another time in the other.

    A session is known by its player and start; its end is NULL in a state that lacks it.  Taking the old ends out of
    ``before`` and putting the new ones in gives ``after``.  Renumbered sessions are no change."""
    key = ["username", "session_start_dt"]
    old = before.select(*key, F.col("session_end_dt").alias("old_end_dt"))
    new = after.select(*key, F.col("session_end_dt").alias("new_end_dt"))
    return old.join(new, on=key, how="full").where(~F.col("old_end_dt").eqNullSafe(F.col("new_end_dt")))
