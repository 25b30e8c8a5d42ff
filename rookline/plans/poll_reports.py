"""What the statistics, games-to-move and tournament polls say about the tracked players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions.scalars import from_epoch, seconds_between, variant_seconds
from rookline.operators.temporal import previous_values, with_bucket
from rookline.plans.ingest import CAPTURE_POLLS_SQL, capture_polls
from rookline.sources.tables import read_table


def _value(v, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _moment(v, path: str) -> Column:
    return from_epoch(variant_seconds(_value(v, path, "variant")))


def _is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def player_stats_history(polls: DataFrame) -> DataFrame:
    """Official ratings and records over time, from ``get_player_stats`` polls.

    The payload's keys are the categories the site rates, whatever they are called; those without a record, such as
    puzzle scores, give no row.  ``rating_change`` compares with the player's previous poll in the category."""
    entries = polls.where(F.col("payload").isNotNull()).select(
        "username", "ingested_at_utc", F.explode(F.from_json("payload", "map<string, variant>")).alias("category", "v"))
    rated = entries.where(_is_object("v") & _is_object(_value("v", "$.record", "variant"))).select(
        "username", "ingested_at_utc", "category",
        _value("v", "$.last.rating", "bigint").alias("rating"), _value("v", "$.last.rd", "bigint").alias("rating_deviation"),
        _moment("v", "$.last.date").alias("rated_dt"),
        _value("v", "$.best.rating", "bigint").alias("best_rating"), _moment("v", "$.best.date").alias("best_dt"),
        _value("v", "$.record.win", "bigint").alias("wins"), _value("v", "$.record.loss", "bigint").alias("losses"),
        _value("v", "$.record.draw", "bigint").alias("draws"))
    ordered = previous_values(with_bucket(rated, "ingested_at_utc"), ["username", "category"], ["ingested_at_utc"], ["rating"])
    return ordered.select(*rated.columns, (F.col("rating") - F.col("prev_rating")).alias("rating_change"))


def move_deadlines(polls: DataFrame) -> DataFrame:
    """Daily games that wait for a player's move, from each player's latest answered ``get_games_to_move`` poll."""
    latest = polls.where(F.col("payload").isNotNull()).groupBy("username").agg(
        F.max(F.struct("ingested_at_utc", "payload")).alias("p"))
    games = latest.select("username", F.col("p.ingested_at_utc").alias("polled_at"), F.posexplode(
        F.from_json("p.payload", "games array<variant>")["games"]).alias("place", "g"))
    seconds = variant_seconds(_value("g", "$.move_by", "variant"))
    read = games.select("username", "polled_at", _value("g", "$.url", "string").alias("game_url"), F.struct(
        "place", from_epoch(F.when(seconds != 0, seconds)).alias("move_by"),
        _value("g", "$.draw_offer", "boolean").alias("draw_offer")).alias("game"))
    last = read.where(F.col("game_url").isNotNull()).groupBy("username", "game_url", "polled_at").agg(F.max("game").alias("game"))
    return last.select("username", "game_url", "polled_at", "game.move_by",
                       seconds_between("polled_at", "game.move_by").alias("seconds_left"), "game.draw_offer")


def tournament_placements(polls: DataFrame) -> DataFrame:
    """Finished tournaments of each player, as the latest ``get_tournaments`` poll that lists them has them."""
    listed = polls.where(F.col("payload").isNotNull()).select("username", "ingested_at_utc", F.posexplode(
        F.from_json("payload", "finished array<variant>")["finished"]).alias("place", "t"))
    numbers = ("placement", "total_players", "wins", "losses", "draws")
    read = listed.select("username", "ingested_at_utc", _value("t", "$.url", "string").alias("tournament_url"), F.struct(
        "ingested_at_utc", "place", *(_value("t", f"$.{n}", "bigint").alias(n) for n in numbers),
        _value("t", "$.status", "string").alias("status")).alias("latest"))
    found = read.where(F.col("tournament_url").isNotNull()).groupBy("username", "tournament_url").agg(
        F.max("latest").alias("latest"), F.min("ingested_at_utc").alias("first_seen"))
    return found.select("username", "tournament_url", *(f"latest.{n}" for n in (*numbers, "status")), "first_seen")


# Reference SQL (DuckDB), used to test the jobs.

_MOMENT = "make_timestamp(cast(cast({} as double) * 1000000 as bigint))"

PLAYER_STATS_HISTORY_SQL = f"""
with polls as (
    select username, ingested_at_utc, payload from ({CAPTURE_POLLS_SQL})
    where method = 'get_player_stats' and json_valid(payload) and json_type(payload) = 'OBJECT'
), entries as (
    select username, ingested_at_utc, unnest(map_entries(cast(cast(payload as json) as MAP(VARCHAR, JSON)))) as e from polls
), rated as (
    select username, ingested_at_utc, e.key as category, e.value as v from entries where json_type(e.value->'$.record') = 'OBJECT'
)
select username, ingested_at_utc, category, cast(v->>'$.last.rating' as bigint) as rating,
       cast(v->>'$.last.rd' as bigint) as rating_deviation, {_MOMENT.format("v->>'$.last.date'")} as rated_dt,
       cast(v->>'$.best.rating' as bigint) as best_rating, {_MOMENT.format("v->>'$.best.date'")} as best_dt,
       cast(v->>'$.record.win' as bigint) as wins, cast(v->>'$.record.loss' as bigint) as losses,
       cast(v->>'$.record.draw' as bigint) as draws,
       cast(v->>'$.last.rating' as bigint) - lag(cast(v->>'$.last.rating' as bigint))
           over (partition by username, category order by ingested_at_utc) as rating_change
from rated
"""

MOVE_DEADLINES_SQL = f"""
with polls as (
    select username, ingested_at_utc as polled_at, payload, row_number() over (partition by username order by ingested_at_utc desc) as n
    from ({CAPTURE_POLLS_SQL}) where method = 'get_games_to_move' and payload is not null
), games as (
    select username, polled_at, unnest(from_json(payload->'$.games', '["JSON"]')) as g,
           generate_subscripts(from_json(payload->'$.games', '["JSON"]'), 1) as place
    from polls where n = 1
), last_listed as (
    select *, nullif(cast(g->>'$.move_by' as double), 0) as due from games where g->>'$.url' is not null
    qualify row_number() over (partition by username, g->>'$.url' order by place desc) = 1
)
select username, g->>'$.url' as game_url, polled_at, {_MOMENT.format("due")} as move_by,
       cast((epoch_us({_MOMENT.format("due")}) - epoch_us(polled_at)) / 1000000 as decimal(18, 6)) as seconds_left,
       cast(g->>'$.draw_offer' as boolean) as draw_offer
from last_listed
"""

TOURNAMENT_PLACEMENTS_SQL = f"""
with listed as (
    select username, ingested_at_utc, unnest(from_json(payload->'$.finished', '["JSON"]')) as t,
           generate_subscripts(from_json(payload->'$.finished', '["JSON"]'), 1) as place
    from ({CAPTURE_POLLS_SQL}) where method = 'get_tournaments' and payload is not null
)
select username, t->>'$.url' as tournament_url, cast(t->>'$.placement' as bigint) as placement,
       cast(t->>'$.total_players' as bigint) as total_players, cast(t->>'$.wins' as bigint) as wins,
       cast(t->>'$.losses' as bigint) as losses, cast(t->>'$.draws' as bigint) as draws, t->>'$.status' as status,
       min(ingested_at_utc) over (partition by username, t->>'$.url') as first_seen
from listed where t->>'$.url' is not null
qualify row_number() over (partition by username, t->>'$.url' order by ingested_at_utc desc, place desc) = 1
"""


# Jobs over a data folder.

def _polls(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    responses = read_table(spark, data_dir, "poll_responses").where(F.col("method") == method)
    return capture_polls(read_table(spark, data_dir, "roster"), responses,
                         buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))


def player_stats_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_stats_history(_polls(spark, data_dir, "get_player_stats"))


def move_deadlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return move_deadlines(_polls(spark, data_dir, "get_games_to_move"))


def tournament_placements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tournament_placements(_polls(spark, data_dir, "get_tournaments"))
