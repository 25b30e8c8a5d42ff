"""Where tracked players stand among everyone they or others have met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions.scalars import blank_to_null
from rookline.operators.temporal import running_aggregate
from rookline.plans.analytics import distinct_game_rows
from rookline.sources.tables import read_table


def latest_ratings(src_games: DataFrame) -> DataFrame:
    """Rating of every player seen in the landed games, per time class: that of their latest rated game.

    Players are lower-cased usernames.  Of games that end at the same moment, the greatest URL counts."""
    def side(colour):
        return F.struct((F.lit(colour) == "white").alias("is_white"), F.col(f"g.{colour}.username").alias("name"),
                        F.col(f"g.{colour}.rating").try_cast("bigint").alias("rating"))

    games = distinct_game_rows(src_games, time_class=F.col("g.time_class"), sides=F.array(side("white"), side("black")))
    games = games.where(F.col("time_class").isNotNull() & F.col("end_time_utc").isNotNull())
    sides = games.select("time_class", "end_time_utc", "game_url", F.inline("sides"))
    sides = sides.where(blank_to_null("name").isNotNull() & F.col("rating").isNotNull())
    return (sides.groupBy("time_class", F.lower("name").alias("username"))
            .agg(F.max(F.struct("end_time_utc", "game_url", "is_white", "rating")).alias("last"))
            .select("username", "time_class", F.col("last.rating").alias("rating")))


def rating_percentiles(src_games: DataFrame) -> DataFrame:
    """Rank of each tracked player in the whole field of a time class, and the share of the field rated lower.

    Players are never sorted: they are counted by rating, and the few distinct ratings are summed up in order."""
    ratings = latest_ratings(src_games)
    counts = ratings.groupBy("time_class", "rating").agg(F.count(F.lit(1)).alias("same")).withColumn(
        "__bucket", F.floor(F.col("rating") / 100))
    field = counts.groupBy("time_class").agg(F.sum("same").alias("players"))
    places = running_aggregate(counts, ["time_class"], ["rating"], "same", "up_to").join(field, on="time_class")
    tracked = src_games.select(F.lower("username").alias("username")).distinct()
    return (ratings.join(tracked, on="username", how="left_semi").join(places, on=["time_class", "rating"])
            .select("username", "time_class", "rating", "players",
                    (F.col("players") - F.col("up_to") + 1).alias("rank"),
                    F.try_divide(F.col("up_to") - F.col("same"), F.col("players") - 1).alias("share_below")))


# Reference SQL (DuckDB).

RATING_PERCENTILES_SQL = """
with copies as (
    select *, row_number() over (partition by game_url order by ingested_at_utc desc, username desc) as copy,
           max(end_time_utc) over (partition by game_url) as last_end
    from src_games
), sides as (
    select game_url, last_end, payload->>'$.time_class' as time_class, 1 as white,
           payload->>'$.white.username' as name, try_cast(payload->>'$.white.rating' as bigint) as rating
    from copies where copy = 1
    union all
    select game_url, last_end, payload->>'$.time_class', 0,
           payload->>'$.black.username', try_cast(payload->>'$.black.rating' as bigint)
    from copies where copy = 1
), latest as (
    select lower(name) as username, time_class, rating
    from sides where time_class is not null and last_end is not null and trim(name) <> '' and rating is not null
    qualify row_number() over (partition by time_class, lower(name) order by last_end desc, game_url desc, white desc) = 1
), placed as (
    select *, count(*) over (partition by time_class) as players,
           rank() over (partition by time_class order by rating desc) as rank,
           rank() over (partition by time_class order by rating) - 1 as lower_rated
    from latest
)
select username, time_class, rating, players, rank, lower_rated / nullif(players - 1, 0) as share_below
from placed where username in (select lower(username) from src_games)
"""


# Jobs over a data folder.

def rating_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_percentiles(read_table(spark, data_dir, "src_games"))
