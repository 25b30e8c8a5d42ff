"""Player history: snapshots, the current profile, logins and archive listings.

The snapshot corrects a player's reported last-online time with their latest
game end at or before the poll.  That is a backward as-of join, done as a
time-ordered scan split into day buckets (``operators.temporal``), so neither
a per-player product of polls and games nor a one-task-per-player sort forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.functions.scalars import (archive_month, from_epoch, is_json_number,
                                        parse_once, surrogate_key, variant_seconds)
from rookline.operators.temporal import asof_latest
from rookline.sources.schemas import ARCHIVES_PAYLOAD, PLAYER_PAYLOAD, GAME_PAYLOAD
from rookline.sources.tables import read_table

# The columns of a snapshot in output order, each with the SQL that reads it from the poll and its parsed payload `p`;
# those without are computed from the others.
SNAPSHOT_COLUMNS = {
    "id": None,
    "username": "cast(username as string)",
    "player_id": "cast(p.player_id as string)",
    "api_id": "cast(p.`@id` as string)",
    "url": "cast(p.url as string)",
    "name": "cast(p.name as string)",
    "avatar": "cast(p.avatar as string)",
    "league": "cast(p.league as string)",
    "status": "cast(p.status as string)",
    "country": "cast(split_part(p.country, '/', -1) as string)",
    "is_streamer": "cast(p.is_streamer as boolean)",
    "verified": "cast(p.verified as boolean)",
    "followers": "cast(p.followers as bigint)",
    "ingested_dt": "cast(ingested_at_utc as timestamp)",
    "joined_dt": "cast(timestamp_seconds(cast(p.joined as bigint)) as timestamp)",
    "streaming_platforms": "cast(p.streaming_platforms as string)",
    "flag_latest_snapshot": None,
    "last_online_dt": None,
}


def typed_polls(player_polls: DataFrame) -> DataFrame:
    """Profile polls projected into typed columns (failed polls give NULLs)."""
    return player_polls.withColumn("p", F.from_json("payload", PLAYER_PAYLOAD)).select(
        *(F.expr(sql).alias(name) for name, sql in SNAPSHOT_COLUMNS.items() if sql),
        F.expr("cast(timestamp_seconds(cast(p.last_online as bigint)) as timestamp)").alias("reported_last_online_dt"))


def flag_latest(df: DataFrame, by: str, ts: str, name: str) -> DataFrame:
    """True on exactly one row per ``by`` among those with the greatest ``ts``.

    The per-key maximum is a grouped aggregate; only rows tied on (key, ts)
    share a window partition, so a hot key never sorts in one task."""
    latest = df.groupBy(by).agg(F.max(ts).alias("__latest"))
    tie = Window.partitionBy(by, ts).orderBy(F.col(ts))
    return (df.join(latest, on=by, how="left")
            .withColumn(name, (F.col(ts) == F.col("__latest")) & (F.row_number().over(tie) == 1))
            .withColumn(name, F.coalesce(F.col(name), F.lit(False)))
            .drop("__latest"))


def player_snapshot(player_polls: DataFrame, src_games: DataFrame, skip_errors: bool = False) -> DataFrame:
    """One snapshot per poll row; ``last_online_dt`` is the later of the reported
    value and the latest landed game end at or before the poll."""
    polls = player_polls.where(F.col("payload").isNotNull()) if skip_errors else player_polls
    typed = typed_polls(polls)
    games = src_games.select("username", "end_time_utc")
    joined = asof_latest(typed, games, by=["username"], left_ts="ingested_dt",
                         right_ts="end_time_utc", right_cols=[], out="__last_game")
    snap = joined.withColumn("last_online_dt", F.greatest("__last_game.ts", "reported_last_online_dt"))
    snap = snap.withColumn("id", surrogate_key("username", "ingested_dt"))
    snap = flag_latest(snap, "username", "ingested_dt", "flag_latest_snapshot")
    return snap.select(*SNAPSHOT_COLUMNS)


def player_current(snapshot: DataFrame) -> DataFrame:
    """The latest snapshot of each player, without its id and flag."""
    return snapshot.where(F.col("flag_latest_snapshot")).drop("id", "flag_latest_snapshot")


def player_logins(snapshot: DataFrame) -> DataFrame:
    """One zero-length activity point per distinct (username, last_online_dt);
    its id is the least snapshot id giving that pair."""
    pts = (snapshot.where(F.col("last_online_dt").isNotNull())
           .groupBy("username", "last_online_dt").agg(F.min("id").alias("id")))
    return pts.select("id", "username", F.col("last_online_dt").alias("start_dt"),
                      F.col("last_online_dt").alias("end_dt"))


def chosen_archive_poll(archive_polls: DataFrame, prefer_failed: bool = False) -> DataFrame:
    """One archive poll per player: the latest successful one, or (with
    ``prefer_failed``, the older listing rule) the latest failed one when any
    exists.

    A grouped max over a struct, so the choice is a partial aggregate."""
    failed = F.col("payload").isNull()
    if prefer_failed:
        best = F.max(F.struct(failed.alias("failed"), F.col("ingested_at_utc").alias("ts"),
                              F.col("payload").alias("payload")))
        pick = archive_polls.groupBy("username").agg(best.alias("b"))
        return pick.where(~F.col("b.failed")).select("username", F.col("b.ts").alias("ingested_dt"),
                                                     F.col("b.payload").alias("payload"))
    best = F.max(F.struct(F.col("ingested_at_utc").alias("ts"), F.col("payload").alias("payload")))
    pick = archive_polls.where(~failed).groupBy("username").agg(best.alias("b"))
    return pick.select("username", F.col("b.ts").alias("ingested_dt"), F.col("b.payload").alias("payload"))


def game_archives(archive_polls: DataFrame, prefer_failed: bool = False) -> DataFrame:
    """Each player's listed monthly archives from the chosen poll, with the month
    parsed and the newest flagged."""
    chosen = chosen_archive_poll(archive_polls, prefer_failed)
    rows = chosen.select("username", "ingested_dt",
                         F.explode(F.from_json("payload", ARCHIVES_PAYLOAD)["archives"]).alias("archive_url"))
    rows = rows.withColumn("archive_month", archive_month("archive_url"))
    newest = Window.partitionBy("username").orderBy(F.col("archive_month").desc_nulls_last(),
                                                     F.col("archive_url").desc())
    return rows.select(
        surrogate_key("username", "archive_url").alias("id"),
        "username", "ingested_dt", "archive_url", "archive_month",
        (F.row_number().over(newest) == 1).alias("flag_most_recent_archive"))


def latest_game_per_player(archives: DataFrame, src_games: DataFrame, months: int = 2) -> DataFrame:
    """Each player's most recent landed game within their newest listed months.

    Sort time is the start time when it is a positive number, else the end
    time; ties go to the greatest URL.  The pick is a grouped max over a
    struct, not a per-player sort."""
    listed = archives.select("username", "archive_month").where(F.col("archive_month").isNotNull()).distinct()
    rank = F.dense_rank().over(Window.partitionBy("username").orderBy(F.col("archive_month").desc()))
    recent = listed.withColumn("__r", rank).where(F.col("__r") <= months).drop("__r")
    g = parse_once(src_games.select("username", "game_url", "payload"), "payload", GAME_PAYLOAD, "g")
    start = F.when(is_json_number("g.start_time"), variant_seconds("g.start_time"))
    end = F.when(is_json_number("g.end_time"), variant_seconds("g.end_time"))
    sort_time = F.when(start > 0, start).otherwise(end)
    cand = g.select("username", "game_url", sort_time.alias("sort_time"),
                    F.trunc(from_epoch(end), "month").alias("archive_month"),
                    F.col("g.white.username").alias("white_username"),
                    F.col("g.white.rating").cast("bigint").alias("white_rating"),
                    F.col("g.white.result").alias("white_result"),
                    F.col("g.black.username").alias("black_username"),
                    F.col("g.black.rating").cast("bigint").alias("black_rating"),
                    F.col("g.black.result").alias("black_result"))
    cand = cand.where(F.col("sort_time") > 0).join(recent, on=["username", "archive_month"], how="left_semi")
    best = cand.groupBy("username").agg(F.max(F.struct(
        "sort_time", "game_url", "white_username", "white_rating", "white_result",
        "black_username", "black_rating", "black_result")).alias("b"))
    return best.select("username", F.col("b.game_url").alias("game_url"),
                       from_epoch(F.col("b.sort_time")).alias("game_time"),
                       *[F.col(f"b.{c}").alias(c) for c in (
                           "white_username", "white_rating", "white_result",
                           "black_username", "black_rating", "black_result")])


def last_game_asof_poll(player_polls: DataFrame, src_games: DataFrame) -> DataFrame:
    """For each distinct (username, poll time): latest landed game end at or
    before it, and how many landed games ended by then."""
    keys = player_polls.select("username", "ingested_at_utc").distinct()
    games = src_games.select("username", "end_time_utc")
    j = asof_latest(keys, games, by=["username"], left_ts="ingested_at_utc", right_ts="end_time_utc",
                    right_cols=[], out="__m", count_name="games_before")
    return j.select("username", "ingested_at_utc", F.col("__m.ts").alias("last_game_dt"), "games_before")


# Reference SQL (DuckDB): the as-of written as a plain inequality join.

LAST_GAME_ASOF_POLL_SQL = """
with polls as (select distinct username, ingested_at_utc from player_polls)
select p.username,
       p.ingested_at_utc at time zone 'UTC' as ingested_at_utc,
       max(g.end_time_utc) at time zone 'UTC' as last_game_dt,
       count(g.end_time_utc) as games_before
from polls p
left join src_games g on g.username = p.username and g.end_time_utc <= p.ingested_at_utc
group by p.username, p.ingested_at_utc
"""

GAME_ARCHIVES_SQL = """
with ok as (
    select username, ingested_at_utc, payload,
           row_number() over (partition by username order by ingested_at_utc desc, payload desc) as rn
    from archive_polls where payload is not null
), urls as (
    select username, ingested_at_utc, unnest(from_json(payload->'$.archives', '["VARCHAR"]')) as archive_url
    from ok where rn = 1
), months as (
    select *, cast(strptime(substr(split_part(archive_url, 'games/', 2), 1, 7), '%Y/%m') as date) as archive_month
    from urls
)
select md5(username || '-' || archive_url) as id, username, ingested_at_utc at time zone 'UTC' as ingested_dt,
       archive_url, archive_month,
       archive_month = max(archive_month) over (partition by username) as flag_most_recent_archive
from months
"""


PLAYER_SNAPSHOT_SQL = """
with p as (
    select username, ingested_at_utc at time zone 'UTC' as ingested_dt, ingested_at_utc, payload from player_polls
), last_game as (
    select p.username, p.ingested_at_utc, max(g.end_time_utc) at time zone 'UTC' as last_game_dt
    from (select distinct username, ingested_at_utc from p) p
    join src_games g on g.username = p.username and g.end_time_utc <= p.ingested_at_utc
    group by all
), s as (
    select p.*, l.last_game_dt,
           to_timestamp(cast(payload->>'$.last_online' as bigint)) at time zone 'UTC' as reported,
           row_number() over (partition by p.username order by p.ingested_dt desc) as rn
    from p left join last_game l on l.username = p.username and l.ingested_at_utc = p.ingested_at_utc
)
select md5(username || '-' || cast(ingested_dt as varchar)) as id, username,
       payload->>'$.player_id' as player_id, payload->>'$."@id"' as api_id, payload->>'$.url' as url,
       payload->>'$.name' as name, payload->>'$.avatar' as avatar, payload->>'$.league' as league,
       payload->>'$.status' as status, split_part(payload->>'$.country', '/', -1) as country,
       cast(payload->>'$.is_streamer' as boolean) as is_streamer, cast(payload->>'$.verified' as boolean) as verified,
       cast(payload->>'$.followers' as bigint) as followers, ingested_dt,
       to_timestamp(cast(payload->>'$.joined' as bigint)) at time zone 'UTC' as joined_dt,
       cast(payload->'$.streaming_platforms' as varchar) as streaming_platforms,
       rn = 1 as flag_latest_snapshot,
       case when last_game_dt is null then reported when reported is null then last_game_dt
            else greatest(last_game_dt, reported) end as last_online_dt
from s
"""


PLAYER_SNAPSHOT_SKIP_ERRORS_SQL = PLAYER_SNAPSHOT_SQL.replace(
    "ingested_at_utc, payload from player_polls",
    "ingested_at_utc, payload from player_polls where payload is not null")

PLAYER_CURRENT_SQL = f"""
with snap as ({PLAYER_SNAPSHOT_SQL})
select username, player_id, api_id, url, name, avatar, league, status, country, is_streamer, verified, followers,
       ingested_dt, joined_dt, streaming_platforms, last_online_dt
from snap where flag_latest_snapshot
"""

PLAYER_LOGINS_SQL = f"""
with snap as ({PLAYER_SNAPSHOT_SQL})
select min(id) as id, username, last_online_dt as start_dt, last_online_dt as end_dt
from snap where last_online_dt is not null
group by username, last_online_dt
"""

GAME_ARCHIVES_PREFER_FAILED_SQL = GAME_ARCHIVES_SQL.replace(
    "order by ingested_at_utc desc, payload desc) as rn\n    from archive_polls where payload is not null",
    "order by payload is null desc, ingested_at_utc desc, payload desc) as rn\n    from archive_polls").replace(
    "from ok where rn = 1", "from ok where rn = 1 and payload is not null")


LATEST_GAME_PER_PLAYER_SQL = f"""
with a as ({GAME_ARCHIVES_SQL}),
months as (
    select username, archive_month from (
        select distinct username, archive_month from a where archive_month is not null)
    qualify dense_rank() over (partition by username order by archive_month desc) <= 2
),
g as (
    select username, game_url, payload,
           case when json_type(payload->'$.start_time') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                then cast(payload->>'$.start_time' as double) end as st,
           case when json_type(payload->'$.end_time') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                then cast(payload->>'$.end_time' as double) end as et
    from src_games
),
c as (
    select g.*, case when st > 0 then st else et end as sort_time
    from g join months m on m.username = g.username
     and m.archive_month = cast(date_trunc('month', make_timestamp(cast(g.et * 1000000 as bigint))) as date)
),
best as (
    select *, row_number() over (partition by username order by sort_time desc, game_url desc) as rn
    from c where sort_time > 0
)
select username, game_url, make_timestamp(cast(sort_time * 1000000 as bigint)) as game_time,
       payload->>'$.white.username' as white_username, cast(payload->>'$.white.rating' as bigint) as white_rating,
       payload->>'$.white.result' as white_result, payload->>'$.black.username' as black_username,
       cast(payload->>'$.black.rating' as bigint) as black_rating, payload->>'$.black.result' as black_result
from best where rn = 1
"""


# Jobs over a data folder.

def player_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_snapshot(read_table(spark, data_dir, "player_polls"), read_table(spark, data_dir, "src_games"))


def player_snapshot_skip_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_snapshot(read_table(spark, data_dir, "player_polls"), read_table(spark, data_dir, "src_games"),
                           skip_errors=True)


def player_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_current(player_snapshot_job(spark, data_dir))


def player_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_logins(player_snapshot_job(spark, data_dir))


def game_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_archives(read_table(spark, data_dir, "archive_polls"))


def game_archives_prefer_failed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_archives(read_table(spark, data_dir, "archive_polls"), prefer_failed=True)


def latest_game_per_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_game_per_player(game_archives_job(spark, data_dir), read_table(spark, data_dir, "src_games"))


def last_game_asof_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_game_asof_poll(read_table(spark, data_dir, "player_polls"), read_table(spark, data_dir, "src_games"))
