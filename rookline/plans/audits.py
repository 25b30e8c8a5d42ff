"""Landing-log audits and profile history.

Poll-log reports: outcome counts, retried-insert duplicates, payload key
drift, schedule gaps and stale players.  Profile reports: follower growth,
a slowly changing profile history, and each game's as-of profile.  Ordered
per-player scans use the time-bucketed operators, so a player with an
outsized poll log does not serialize into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions.scalars import SECONDS, seconds_between, url_tail
from rookline.operators.temporal import asof_latest, previous_values, with_bucket
from rookline.plans.ingest import validate_roster
from rookline.plans.players import game_archives
from rookline.sources.schemas import PLAYER_PAYLOAD
from rookline.sources.tables import read_table

PAYLOAD_KEY_INVENTORY_SQL = """
with p as (
    select method as source, payload from player_polls
    union all select method, payload from archive_polls
    union all select 'games', payload from src_games
), objects as (
    select source, payload from p where json_valid(payload) and json_type(payload) = 'OBJECT'
), keys as (
    select source, payload, unnest(list_distinct(json_keys(payload))) as json_key from objects
), totals as (select source, count(*) as n from objects group by source)
select k.source, k.json_key, count(*) as rows,
       count(*) filter (where json_type(json_extract(k.payload, '$."' || k.json_key || '"')) = 'NULL') as null_values,
       count(*) / any_value(t.n) as share
from keys k join totals t on t.source = k.source
group by k.source, k.json_key
"""

PROFILE_ATTRIBUTES = ["name", "status", "league", "country", "is_streamer", "verified"]


def _polls(player_polls: DataFrame, archive_polls: DataFrame) -> DataFrame:
    cols = ["method", "username", "ingested_at_utc", "payload", "error"]
    return player_polls.select(*cols).unionByName(archive_polls.select(*cols))


def poll_error_summary(player_polls: DataFrame, archive_polls: DataFrame) -> DataFrame:
    """Poll outcomes per method, player and UTC day: ok, not found, failed, empty."""
    p = _polls(player_polls, archive_polls)
    ok = F.col("payload").isNotNull()
    nf = ~ok & F.col("error").startswith("not_found:")
    failed = ~ok & F.col("error").isNotNull() & ~F.col("error").startswith("not_found:")
    empty = ~ok & F.col("error").isNull()
    return p.groupBy("method", "username", F.to_date("ingested_at_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(ok).alias("ok"), F.count_if(nf).alias("not_found"),
        F.count_if(failed).alias("failed"), F.count_if(empty).alias("empty"))


def poll_latency(poll_responses: DataFrame, player_polls: DataFrame, archive_polls: DataFrame,
                 slot_seconds: int = 300) -> DataFrame:
    """For each poll run, the seconds from its scheduled slot to its responses.

    A run is a distinct method and time, whichever table has it."""
    runs = poll_responses.select("method", F.col("fetched_at").alias("run_time"))
    for log in (player_polls, archive_polls):
        runs = runs.unionByName(log.select("method", F.col("ingested_at_utc").alias("run_time")))
    micros, slot = F.unix_micros("run_time"), slot_seconds * 1000000
    scheduled = F.timestamp_micros(micros - F.pmod(micros, F.lit(slot)))
    return runs.where("run_time is not null").distinct().select(
        "method", "run_time", scheduled.alias("scheduled_at"),
        seconds_between(scheduled, "run_time").cast(SECONDS).alias("latency_seconds"))


def landing_duplicates(player_polls: DataFrame, archive_polls: DataFrame) -> DataFrame:
    """Groups of rows sharing (method, username, ingested_at_utc), with their
    count and whether payload and error agree across the group."""
    p = _polls(player_polls, archive_polls)
    content = F.struct("payload", "error")
    g = p.groupBy("method", "username", "ingested_at_utc").agg(
        F.count(F.lit(1)).alias("copies"), F.min(content).alias("lo"), F.max(content).alias("hi"))
    return g.where(F.col("copies") > 1).select(
        "method", "username", "ingested_at_utc", "copies",
        (F.col("lo").eqNullSafe(F.col("hi"))).alias("identical"))


def payload_key_inventory(player_polls: DataFrame, archive_polls: DataFrame, src_games: DataFrame) -> DataFrame:
    """Top-level JSON keys per payload source, how often present and how often null.

    Each payload is parsed once into a map of key to raw value text (a JSON
    null reads as NULL; arrays and invalid text give no map).  A key repeated
    inside one object counts once for that row, as null when any copy is."""
    polls = _polls(player_polls, archive_polls).select(F.col("method").alias("source"), "payload")
    games = src_games.select(F.lit("games").alias("source"), "payload")
    m = polls.unionByName(games).select("source", F.from_json("payload", "map<string,string>").alias("m"))
    objects = m.where(F.col("m").isNotNull())
    totals = objects.groupBy("source").agg(F.count(F.lit(1)).alias("__objects"))
    keyed = objects.select(
        "source", F.array_distinct(F.map_keys("m")).alias("keys"),
        F.array_distinct(F.map_keys(F.map_filter("m", lambda k, v: v.isNull()))).alias("null_keys"))
    k = keyed.select("source", "null_keys", F.explode("keys").alias("json_key"))
    counts = k.groupBy("source", "json_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.array_contains("null_keys", F.col("json_key"))).alias("null_values"))
    return counts.join(totals, on="source").select(
        "source", "json_key", "rows", "null_values", (F.col("rows") / F.col("__objects")).alias("share"))


def poll_gaps(player_polls: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Gaps longer than ``max_gap_seconds`` between a player's consecutive poll times."""
    t = player_polls.select("username", "ingested_at_utc").distinct()
    t = with_bucket(t, "ingested_at_utc")
    t = previous_values(t, ["username"], ["ingested_at_utc"], ["ingested_at_utc"], prefix="__prev_")
    gap = (F.unix_micros("ingested_at_utc") - F.unix_micros("__prev_ingested_at_utc")) / 1e6
    return t.where(F.col("has_previous") & (gap > max_gap_seconds)).select(
        "username", F.col("__prev_ingested_at_utc").alias("gap_start"), F.col("ingested_at_utc").alias("gap_end"),
        gap.alias("gap_seconds"))


def stale_players(roster: DataFrame, player_polls: DataFrame, max_age_seconds: int = 86400) -> DataFrame:
    """Roster players with no successful profile poll within a day of the latest run."""
    now = player_polls.agg(F.max("ingested_at_utc")).scalar()
    players = validate_roster(roster).select("username").distinct()
    per = player_polls.groupBy("username").agg(
        F.max(F.when(F.col("payload").isNotNull(), F.col("ingested_at_utc"))).alias("last_ok"),
        F.max(F.struct("ingested_at_utc", F.col("payload").isNull().alias("failed"), "error")).alias("latest"))
    j = players.join(per, on="username", how="left")
    last_error = F.when(F.col("latest.failed"), F.col("latest.error"))
    stale = F.col("last_ok").isNull() | (F.col("last_ok") < now - F.expr(f"INTERVAL {max_age_seconds} SECONDS"))
    return j.where(stale).select("username", "last_ok", last_error.alias("last_error"))


def _profiles(player_polls: DataFrame) -> DataFrame:
    p = player_polls.where(F.col("payload").isNotNull()).withColumn("p", F.from_json("payload", PLAYER_PAYLOAD))
    return p.select("username", "ingested_at_utc",
                    F.col("p.followers").cast("bigint").alias("followers"),
                    F.col("p.name").alias("name"), F.col("p.status").alias("status"),
                    F.col("p.league").alias("league"), url_tail("p.country").alias("country"),
                    F.col("p.is_streamer").cast("boolean").alias("is_streamer"),
                    F.col("p.verified").cast("boolean").alias("verified"))


def follower_growth(player_polls: DataFrame) -> DataFrame:
    """Follower change and league moves between first and last successful polls."""
    prof = _profiles(player_polls)
    t = with_bucket(prof.select("username", "ingested_at_utc", "league"), "ingested_at_utc")
    t = previous_values(t, ["username"], ["ingested_at_utc"], ["league"], prefix="__prev_")
    changed = F.col("has_previous") & ~F.col("league").eqNullSafe(F.col("__prev_league"))
    moves = t.groupBy("username").agg(F.count_if(changed).alias("league_changes"))
    ends = prof.groupBy("username").agg(F.min(F.struct("ingested_at_utc", "followers")).alias("f"),
                                         F.max(F.struct("ingested_at_utc", "followers")).alias("l"))
    days = (F.unix_micros("l.ingested_at_utc") - F.unix_micros("f.ingested_at_utc")) / 86400e6
    growth = F.col("l.followers") - F.col("f.followers")
    return ends.join(moves, on="username", how="left").select(
        "username", F.col("f.ingested_at_utc").alias("first_poll"), F.col("l.ingested_at_utc").alias("last_poll"),
        F.col("f.followers").alias("first_followers"), F.col("l.followers").alias("last_followers"),
        growth.cast("bigint").alias("growth"), F.when(days != 0, growth / days).alias("per_day"),
        F.col("league_changes").cast("bigint").alias("league_changes"))


def profile_history(player_polls: DataFrame) -> DataFrame:
    """One row per stretch of unchanged profile attributes (a type-2 history)."""
    prof = _profiles(player_polls).select("username", "ingested_at_utc", *PROFILE_ATTRIBUTES).distinct()
    attrs = F.struct(*PROFILE_ATTRIBUTES)
    t = with_bucket(prof.withColumn("__attrs", attrs), "ingested_at_utc")
    t = previous_values(t, ["username"], ["ingested_at_utc"], ["__attrs"], prefix="__prev")
    starts = t.where(~F.col("has_previous") | ~F.col("__attrs").eqNullSafe(F.col("__prev__attrs")))
    v = starts.select("username", F.col("ingested_at_utc").alias("valid_from"), *PROFILE_ATTRIBUTES)
    # The next version's start: previous value in reversed time order.
    rev = v.withColumn("__neg", -F.unix_micros("valid_from")).withColumn(
        "__nbucket", -F.floor(F.unix_micros("valid_from") / 86400e6))
    rev = previous_values(rev, ["username"], ["__neg"], ["valid_from"], bucket="__nbucket", prefix="__next_",
                          has_previous="__has_next")
    return rev.select("username", "valid_from", F.col("__next_valid_from").alias("valid_to"), *PROFILE_ATTRIBUTES,
                      (~F.col("__has_next")).alias("is_current"))


def profile_asof_game(src_games: DataFrame, player_polls: DataFrame) -> DataFrame:
    """Every landed game with the player's profile from the latest successful
    poll at or before the game's end."""
    prof = _profiles(player_polls).select("username", "ingested_at_utc", "followers", "league", "status",
                                          "country").distinct()
    games = src_games.select("username", "game_url", "end_time_utc")
    j = asof_latest(games, prof, by=["username"], left_ts="end_time_utc", right_ts="ingested_at_utc",
                    right_cols=["followers", "league", "status", "country"], out="m")
    return j.select("username", "game_url", "end_time_utc", F.col("m.ts").alias("poll_time"),
                    F.col("m.followers").alias("followers"), F.col("m.league").alias("league"),
                    F.col("m.status").alias("status"), F.col("m.country").alias("country"))


def archive_coverage(archives: DataFrame, src_games: DataFrame) -> DataFrame:
    """Listed archive months against months of landed games, per player."""
    listed = archives.select("username", F.col("archive_month").alias("month")).where(
        F.col("month").isNotNull()).distinct().withColumn("listed", F.lit(True))
    players = listed.select("username").distinct()
    landed = (src_games.where(F.col("end_time_utc").isNotNull())
              .join(players, on="username", how="left_semi")
              .groupBy("username", F.trunc("end_time_utc", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("games")).withColumn("landed", F.lit(True)))
    j = listed.join(landed, on=["username", "month"], how="full_outer")
    return j.select("username", "month", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("landed", F.lit(False)).alias("landed"),
                    F.coalesce("games", F.lit(0)).cast("bigint").alias("games"))


def ingest_lag(src_games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long after a game ends it reaches the landed table, per player and
    UTC day of the game end: games, mean, approximate p90 and maximum lag in
    seconds.  Rows without an end time are left out; a replaced row counts
    with its latest write."""
    g = src_games.where(F.col("end_time_utc").isNotNull())
    lag = (F.unix_micros("ingested_at_utc") - F.unix_micros("end_time_utc")) / 1e6
    return g.groupBy("username", F.to_date("end_time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(lag).alias("mean_lag_seconds"),
        F.percentile_approx(lag, 0.9, accuracy).alias("p90_lag_seconds"), F.max(lag).alias("max_lag_seconds"))


# Reference SQL (DuckDB) stating each result plainly, used to test the jobs.

POLL_ERROR_SUMMARY_SQL = """
with p as (
    select method, username, ingested_at_utc, payload, error from player_polls
    union all
    select method, username, ingested_at_utc, payload, error from archive_polls
)
select method, username, cast(ingested_at_utc at time zone 'UTC' as date) as day,
       count(*) as polls,
       count(*) filter (where payload is not null) as ok,
       count(*) filter (where payload is null and error like 'not_found:%') as not_found,
       count(*) filter (where payload is null and error is not null and error not like 'not_found:%') as failed,
       count(*) filter (where payload is null and error is null) as empty
from p
group by all
"""

POLL_LATENCY_SQL = """
with runs as (
    select method, fetched_at as run_time from poll_responses
    union select method, ingested_at_utc from player_polls
    union select method, ingested_at_utc from archive_polls
)
select method, run_time, time_bucket(interval 5 minutes, run_time) as scheduled_at,
       (epoch_us(run_time) % 300000000 / 1000000)::decimal(18, 6) as latency_seconds
from runs where run_time is not null
"""

LANDING_DUPLICATES_SQL = """
with p as (
    select method, username, ingested_at_utc, payload, error from player_polls
    union all
    select method, username, ingested_at_utc, payload, error from archive_polls
)
select method, username, ingested_at_utc at time zone 'UTC' as ingested_at_utc, count(*) as copies,
       count(distinct coalesce(payload, '<null>') || '|' || coalesce(error, '<null>')) = 1 as identical
from p
group by method, username, ingested_at_utc
having count(*) > 1
"""

FOLLOWER_GROWTH_SQL = """
with ok as (
    select username, ingested_at_utc, cast(payload->>'$.followers' as bigint) as followers,
           payload->>'$.league' as league
    from player_polls where payload is not null
), seq as (
    select *, lag(league) over (partition by username order by ingested_at_utc) as prev_league,
           row_number() over (partition by username order by ingested_at_utc) as n
    from ok
), ends as (
    select username, min(ingested_at_utc) as first_poll, max(ingested_at_utc) as last_poll,
           arg_min(followers, ingested_at_utc) as first_followers, arg_max(followers, ingested_at_utc) as last_followers,
           count(*) filter (where n > 1 and prev_league is distinct from league) as league_changes
    from seq group by username
)
select username, first_poll at time zone 'UTC' as first_poll, last_poll at time zone 'UTC' as last_poll,
       first_followers, last_followers, last_followers - first_followers as growth,
       case when last_poll = first_poll then null
            else (last_followers - first_followers) / ((epoch_us(last_poll) - epoch_us(first_poll)) / 86400e6) end
           as per_day,
       league_changes
from ends
"""


PROFILE_ASOF_GAME_SQL = """
with ok as (
    select distinct username, ingested_at_utc, cast(payload->>'$.followers' as bigint) as followers,
           payload->>'$.league' as league, payload->>'$.status' as status,
           split_part(payload->>'$.country', '/', -1) as country
    from player_polls where payload is not null
), m as (
    select g.username, g.game_url, g.end_time_utc, max(p.ingested_at_utc) as poll_time
    from src_games g left join ok p on p.username = g.username and p.ingested_at_utc <= g.end_time_utc
    group by g.username, g.game_url, g.end_time_utc
)
select m.username, m.game_url, m.end_time_utc at time zone 'UTC' as end_time_utc,
       m.poll_time at time zone 'UTC' as poll_time, p.followers, p.league, p.status, p.country
from m left join ok p on p.username = m.username and p.ingested_at_utc = m.poll_time
"""

ARCHIVE_COVERAGE_SQL = """
with ok as (
    select username, arg_max(payload, (ingested_at_utc, payload)) as payload
    from archive_polls where payload is not null group by username
), listed as (
    select distinct username,
           cast(strptime(substr(split_part(u, 'games/', 2), 1, 7), '%Y/%m') as date) as month
    from (select username, unnest(from_json(payload->'$.archives', '["VARCHAR"]')) as u from ok)
), landed as (
    select username, cast(date_trunc('month', end_time_utc at time zone 'UTC') as date) as month, count(*) as games
    from src_games where end_time_utc is not null group by all
)
select coalesce(l.username, g.username) as username, coalesce(l.month, g.month) as month,
       l.month is not null as listed, g.month is not null as landed, coalesce(g.games, 0) as games
from listed l full join landed g on l.username = g.username and l.month = g.month
where coalesce(l.username, g.username) in (select username from listed)
"""


STALE_PLAYERS_SQL = r"""
with players as (select distinct nullif(regexp_replace(username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') as username from roster),
now as (select max(ingested_at_utc) as t from player_polls),
latest as (
    select username, case when payload is null then error end as last_error,
           row_number() over (partition by username
                              order by ingested_at_utc desc, payload is null desc, error desc nulls last) as rn
    from player_polls
),
per as (
    select p.username, max(p.ingested_at_utc) filter (where p.payload is not null) as last_ok,
           any_value(l.last_error) as last_error
    from player_polls p join latest l on l.username = p.username and l.rn = 1
    group by p.username
)
select p.username, per.last_ok at time zone 'UTC' as last_ok, per.last_error
from players p left join per on per.username = p.username
where per.last_ok is null or per.last_ok < (select t from now) - interval 86400 second
"""


PROFILE_HISTORY_SQL = """
with p as (
    select distinct username, ingested_at_utc, payload->>'$.name' as name, payload->>'$.status' as status,
           payload->>'$.league' as league, split_part(payload->>'$.country', '/', -1) as country,
           cast(payload->>'$.is_streamer' as boolean) as is_streamer, cast(payload->>'$.verified' as boolean) as verified
    from player_polls where payload is not null
), c as (
    select *, lag(struct_pack(name, status, league, country, is_streamer, verified)) over w as prev,
           row_number() over w as n
    from p window w as (partition by username order by ingested_at_utc)
), v as (
    select * from c
    where n = 1 or prev is distinct from struct_pack(name, status, league, country, is_streamer, verified)
)
select username, ingested_at_utc at time zone 'UTC' as valid_from,
       lead(ingested_at_utc) over (partition by username order by ingested_at_utc) at time zone 'UTC' as valid_to,
       name, status, league, country, is_streamer, verified,
       lead(ingested_at_utc) over (partition by username order by ingested_at_utc) is null as is_current
from v
"""
POLL_GAPS_SQL = """
with t as (select distinct username, ingested_at_utc from player_polls),
pairs as (
    select a.username, a.ingested_at_utc as gap_start, min(b.ingested_at_utc) as gap_end
    from t a join t b on a.username = b.username and b.ingested_at_utc > a.ingested_at_utc
    group by a.username, a.ingested_at_utc
)
select username, gap_start at time zone 'UTC' as gap_start, gap_end at time zone 'UTC' as gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 as gap_seconds
from pairs
where (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 600
"""


# Jobs over a data folder.

def poll_error_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_error_summary(read_table(spark, data_dir, "player_polls"), read_table(spark, data_dir, "archive_polls"))


def poll_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_latency(*(read_table(spark, data_dir, t) for t in ("poll_responses", "player_polls", "archive_polls")))


def landing_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_duplicates(read_table(spark, data_dir, "player_polls"), read_table(spark, data_dir, "archive_polls"))


def payload_key_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_key_inventory(read_table(spark, data_dir, "player_polls"),
                                 read_table(spark, data_dir, "archive_polls"), read_table(spark, data_dir, "src_games"))


def poll_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_gaps(read_table(spark, data_dir, "player_polls"))


def stale_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_players(read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "player_polls"))


def follower_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return follower_growth(read_table(spark, data_dir, "player_polls"))


def profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_history(read_table(spark, data_dir, "player_polls"))


def profile_asof_game_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_asof_game(read_table(spark, data_dir, "src_games"), read_table(spark, data_dir, "player_polls"))


def ingest_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_lag(read_table(spark, data_dir, "src_games"))


def archive_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_coverage(game_archives(read_table(spark, data_dir, "archive_polls")),
                            read_table(spark, data_dir, "src_games"))
