"""Game activity and online sessions, and the reports built on sessions.

Activity rows are ``(id, username, start_dt, end_dt)``: whole live games as
intervals, daily rounds as points at the tracked player's move times, and
observed logins as points.  Sessions merge a player's rows with a 600 s gap
and pad each session by 60 s (``operators.temporal.sessionize``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.functions.scalars import SECONDS, seconds_between, surrogate_key
from rookline.operators.relational import union_relations
from rookline.operators.temporal import running_aggregate, sessionize, split_at_boundaries, with_bucket
from rookline.plans.analytics import with_side
from rookline.plans.games import DAILY_GAME_MOVES_SQL, TYPED_GAMES_SQL, game_times, with_daily_rounds
from rookline.plans.players import PLAYER_LOGINS_SQL, player_logins, player_snapshot
from rookline.sources.tables import read_table

ACTIVITY = ["id", "username", "start_dt", "end_dt"]


def game_activity(games: DataFrame, ignore_case: bool = False, drop_terminal: bool = False) -> DataFrame:
    """Distinct activity rows from games (``typed_games`` or ``game_times``).

    A live game gives its interval, a daily game a point for each move of the
    tracked player: all from one pass over the games.  Names match exactly
    (case-sensitive) unless ``ignore_case``; the placeholder 'TERMINAL' final
    Black move counts as activity unless ``drop_terminal``."""
    def plays(side):
        return F.lower(side) == F.lower("username") if ignore_case else F.col(side) == F.col("username")

    def row(key, start, end):
        return F.struct(key.alias("id"), start.alias("start_dt"), end.alias("end_dt"))

    def moves(mine, time):
        points = F.filter("rounds", lambda r: mine(r) & r[time].isNotNull())
        return F.transform(points, lambda r: row(surrogate_key("id", r["round"]), r[time], r[time]))

    def black(r):
        real = r["black_move"] != "TERMINATION"
        return plays("black_username") & (real & (r["black_move"] != "TERMINAL") if drop_terminal else real)

    whole = F.when((F.col("time_class") != "daily") & F.col("start_dt").isNotNull() & F.col("end_dt").isNotNull(),
                   F.array(row(F.col("id"), F.col("start_dt"), F.col("end_dt"))))
    games = with_daily_rounds(games.select("id", "username", "time_class", "time_control_seconds", "start_dt", "end_dt",
                                           "white_username", "black_username", "moves"))
    kinds = F.array(whole, moves(lambda r: plays("white_username"), "round_start_dt"), moves(black, "round_end_dt"))
    return games.select("username", F.inline(F.flatten(F.array_compact(kinds)))).select(*ACTIVITY).distinct()


def online_sessions(logins: DataFrame, activity: DataFrame, merge_overlaps: bool = False,
                    gap_seconds: int = 600, pad_seconds: int = 60) -> DataFrame:
    """Sessions from logins and game activity."""
    rows = union_relations([logins, activity], include=ACTIVITY)
    return sessionize(rows, gap_seconds=gap_seconds, pad_seconds=pad_seconds, merge_overlaps=merge_overlaps)


def landed_sessions(src_games: DataFrame, player_polls: DataFrame, **options) -> DataFrame:
    """Sessions straight from the landing tables; ``options`` are those of ``online_sessions``."""
    logins = player_logins(player_snapshot(player_polls, src_games))
    return online_sessions(logins, game_activity(game_times(src_games)), **options)


def daily_online_time(sessions: DataFrame) -> DataFrame:
    """Online seconds per player and UTC day, sessions cut at midnight."""
    pieces = split_at_boundaries(sessions, "session_start_dt", "session_end_dt", "day")
    pieces = pieces.where(F.col("piece_end") > F.col("piece_start"))
    return (pieces.groupBy("username", F.to_date("piece_start").alias("day"))
            .agg(F.sum(seconds_between("piece_start", "piece_end")).cast(SECONDS).alias("online_seconds"),
                 F.count(F.lit(1)).alias("sessions")))


def weekly_activity_heatmap(sessions: DataFrame) -> DataFrame:
    """Online seconds per player by ISO weekday (1 = Monday) and UTC hour."""
    pieces = split_at_boundaries(sessions, "session_start_dt", "session_end_dt", "hour")
    pieces = pieces.where(F.col("piece_end") > F.col("piece_start"))
    weekday = ((F.dayofweek("piece_start") + 5) % 7 + 1).cast("int")
    agg = (pieces.groupBy("username", weekday.alias("weekday"), F.hour("piece_start").cast("int").alias("hour"))
           .agg(F.sum(seconds_between("piece_start", "piece_end")).cast(SECONDS).alias("online_seconds")))
    return agg.where(F.col("online_seconds") > 0)


def concurrent_players(sessions: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Distinct players online in each slot ``[t, t + slot)``, t a multiple of the slot."""
    start_s = F.unix_micros("session_start_dt")
    end_s = F.unix_micros("session_end_dt")
    step = slot_seconds * 1000000
    first = F.floor(start_s / step)
    # The last slot that the session overlaps by more than zero time.
    last = F.ceil(end_s / step) - 1
    slots = sessions.where(last >= first).select("username", F.explode(F.sequence(first, last)).alias("__slot"))
    per = slots.distinct()
    return (per.groupBy("__slot").agg(F.count(F.lit(1)).alias("players"))
            .select(F.timestamp_micros(F.col("__slot") * step).alias("slot_start"), "players"))


def session_games(sessions: DataFrame, typed: DataFrame) -> DataFrame:
    """Live games inside each session (containment of the game interval in the
    padded session), with counts and play time; sessions without games get 0.

    The containment join is bucketed by the game's start hour: a session that
    contains a game spans that hour, so each session is exploded into the hours
    it covers and matched on (username, hour).  Pairs form only among sessions
    and games of one player-hour, never per player."""
    live = typed.where((F.col("time_class") != "daily") & F.col("start_dt").isNotNull()
                       & F.col("end_dt").isNotNull()).select(
        "username", F.col("start_dt").alias("g_start"), F.col("end_dt").alias("g_end"),
        F.date_trunc("hour", "start_dt").alias("__hour"))
    hours = sessions.select("username", "session_id", "session_start_dt", "session_end_dt",
                            F.explode(F.sequence(F.date_trunc("hour", "session_start_dt"),
                                                 F.date_trunc("hour", "session_end_dt"),
                                                 F.expr("INTERVAL 1 HOUR"))).alias("__hour"))
    pairs = hours.join(live, on=["username", "__hour"], how="inner").where(
        (F.col("g_start") >= F.col("session_start_dt")) & (F.col("g_end") <= F.col("session_end_dt")))
    per = pairs.groupBy("username", "session_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(seconds_between("g_start", "g_end")).cast(SECONDS).alias("play_seconds"))
    out = sessions.select("username", "session_id").join(per, on=["username", "session_id"], how="left")
    return out.select("username", "session_id", F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                      F.coalesce("play_seconds", F.lit(0).cast(SECONDS)).cast(SECONDS).alias("play_seconds"))


def session_length_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per player: exact session count and total, approximate median and p90
    (``percentile_approx`` returns observed values within 1/accuracy rank error)."""
    d = F.col("session_duration_seconds").cast("double")
    return sessions.groupBy("username").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_seconds").cast(SECONDS).alias("total_seconds"),
        F.percentile_approx(d, 0.5, accuracy).alias("p50"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90"))


def session_gap_distribution(sessions: DataFrame) -> DataFrame:
    """How long players stay away between sessions, by whole minutes.

    Takes sessions without padding.  A gap runs from the greatest end among a
    player's earlier sessions to the next start; overlaps leave none.  The
    running share is summed within each day of idle time; the gaps of all
    shorter days are added from one array, as long as the history has days."""
    starts = sessions.groupBy("username", "session_start_dt").agg(
        F.max("session_end_dt").alias("reached"), F.count(F.lit(1)).alias("n"))
    starts = running_aggregate(with_bucket(starts, "session_start_dt"), ["username"], ["session_start_dt"], "reached",
                               "reached_before", agg="max", include_current=False)
    idle = F.unix_micros("session_start_dt") - F.unix_micros("reached_before")
    gaps = starts.where(idle > 0).groupBy(F.floor(idle / 60000000).cast("bigint").alias("idle_minutes")).agg(
        F.sum("n").alias("gaps"))
    gaps = gaps.withColumn("idle_days", F.floor(F.col("idle_minutes") / 1440))
    within = F.sum("gaps").over(Window.partitionBy("idle_days").orderBy("idle_minutes"))
    days = (gaps.groupBy("idle_days").agg(F.sum("gaps").alias("gaps"))
            .agg(F.array_sort(F.collect_list(F.struct("idle_days", "gaps"))).alias("days"))
            .select("days", F.explode("days").alias("day")))

    def total(days):
        return F.aggregate(days, F.lit(0).cast("bigint"), lambda n, d: n + d["gaps"])

    carry = days.select(F.col("day.idle_days").alias("idle_days"), total(F.col("days")).alias("all_gaps"), total(
        F.filter("days", lambda d: d["idle_days"] < F.col("day.idle_days"))).alias("before"))
    share = (within + F.col("before")) / F.col("all_gaps")
    return gaps.join(carry, "idle_days").select("idle_minutes", "gaps", share.alias("cumulative_share"))


def monthly_player_report(src_games: DataFrame, daily: DataFrame) -> DataFrame:
    """Results and time online per player and month; ``daily`` is ``daily_online_time``."""
    def month(day):
        return F.trunc(day, "month").alias("month")

    def results(*outcomes):
        return F.count_if(F.col("outcome").isin(*outcomes))

    played = with_side(src_games).where(F.col("outcome").isNotNull() & F.col("end_time_utc").isNotNull())
    played = played.groupBy("username", month("end_time_utc")).agg(
        F.count(F.lit(1)).alias("games"), results("win").alias("wins"), results("loss").alias("losses"),
        results("draw").alias("draws"))
    online = daily.where("online_seconds > 0").groupBy("username", month("day")).agg(
        F.sum("online_seconds").alias("online_seconds"), F.count(F.lit(1)).alias("active_days"))
    both = played.unionByName(online, allowMissingColumns=True)

    def total(name, dtype="bigint"):
        return F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)

    return both.groupBy("username", "month").agg(
        *map(total, ("games", "wins", "losses", "draws")), total("online_seconds", SECONDS), total("active_days"))


def weekly_top_online(daily: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most online players of each ISO week (ties by username).

    Weeks are summed with a grouped aggregate first; the ranking window then
    sees one row per (week, player), and Spark keeps only the top rows of each
    partition before the sort."""
    weekly = (daily.groupBy(F.date_trunc("week", "day").cast("date").alias("week_start"), "username")
              .agg(F.sum("online_seconds").cast(SECONDS).alias("online_seconds")))
    w = Window.partitionBy("week_start").orderBy(F.col("online_seconds").desc(), F.col("username").asc())
    return (weekly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("week_start", F.col("rank").cast("int").alias("rank"), "username", "online_seconds"))


# Reference SQL (DuckDB), built on the typed-games, daily-moves and logins SQL.

def _activity_sql(ignore_case: bool = False, drop_terminal: bool = False) -> str:
    same = (lambda a, b: f"lower({a}) = lower({b})") if ignore_case else (lambda a, b: f"{a} = {b}")
    terminal = " and gm.black_move <> 'TERMINAL'" if drop_terminal else ""
    return f"""
select id, username, start_dt, end_dt from ({TYPED_GAMES_SQL}) g
where time_class <> 'daily' and start_dt is not null and end_dt is not null
union
select gm.id, gm.username, gm.round_start_dt, gm.round_start_dt
from ({DAILY_GAME_MOVES_SQL}) gm join ({TYPED_GAMES_SQL}) g on g.id = gm.game_id
where {same("g.white_username", "gm.username")} and gm.round_start_dt is not null
union
select gm.id, gm.username, gm.round_end_dt, gm.round_end_dt
from ({DAILY_GAME_MOVES_SQL}) gm join ({TYPED_GAMES_SQL}) g on g.id = gm.game_id
where {same("g.black_username", "gm.username")} and gm.black_move <> 'TERMINATION'{terminal}
  and gm.round_end_dt is not null
"""


GAME_ACTIVITY_SQL = _activity_sql()
GAME_ACTIVITY_IGNORE_CASE_SQL = _activity_sql(ignore_case=True)
GAME_ACTIVITY_DROP_TERMINAL_SQL = _activity_sql(drop_terminal=True)


def _sessions_sql(merged: bool) -> str:
    if merged:
        reference = "max(end_dt) over (partition by username order by start_dt, end_dt, id " \
                    "rows between unbounded preceding and 1 preceding)"
        number = "sum(opens) over (partition by username order by start_dt, end_dt, id " \
                 "rows between unbounded preceding and current row)"
    else:
        reference = "lag(end_dt) over (partition by username order by start_dt, end_dt, id)"
        number = "sum(opens) over (partition by username order by start_dt " \
                 "range between unbounded preceding and current row)"
    return f"""
with rows_ as (
    select id, username, start_dt, end_dt from ({PLAYER_LOGINS_SQL})
    union all
    select id, username, start_dt, end_dt from ({GAME_ACTIVITY_SQL})
), prev as (select *, {reference} as ref_end from rows_),
flags as (
    select *, case when ref_end is not null and (epoch_us(start_dt) - epoch_us(ref_end)) <= 600000000
                   then 0 else 1 end as opens
    from prev
), numbered as (select *, cast({number} as bigint) as sid from flags),
bounds as (
    select username, cast(sid as varchar) as session_id, min(start_dt) - interval 60 second as lo,
           max(end_dt) + interval 60 second as hi
    from numbered group by username, sid
)
select md5(username || '-' || session_id) as id, username, session_id, lo as session_start_dt,
       hi as session_end_dt,
       cast(cast(epoch_us(hi) - epoch_us(lo) as decimal(24, 6)) * 0.000001 as decimal(18, 6))
           as session_duration_seconds
from bounds
"""


ONLINE_SESSIONS_SQL = _sessions_sql(merged=False)
ONLINE_SESSIONS_MERGED_SQL = _sessions_sql(merged=True)


SESSION_GAP_DISTRIBUTION_SQL = f"""
with s as (
    select username, epoch_us(session_start_dt) + 60000000 as first_us, epoch_us(session_end_dt) - 60000000 as last_us
    from ({ONLINE_SESSIONS_SQL})
), idle as (
    select first_us - max(last_us) over (partition by username order by first_us
                                         range between unbounded preceding and 1 preceding) as us from s
), minutes as (select us // 60000000 as idle_minutes, count(*) as gaps from idle where us > 0 group by all)
select idle_minutes, gaps, sum(gaps) over (order by idle_minutes) / sum(gaps) over () as cumulative_share from minutes
"""


def _pieces_sql(unit: str) -> str:
    """Sessions cut at every ``unit`` boundary, one row per non-empty piece."""
    return f"""
with s as ({ONLINE_SESSIONS_SQL}),
cuts as (
    select username, session_id, session_start_dt as lo, session_end_dt as hi,
           unnest(generate_series(date_trunc('{unit}', session_start_dt), date_trunc('{unit}', session_end_dt),
                                  interval 1 {unit})) as cut
    from s
)
select username, session_id, greatest(lo, cut) as p_lo, least(hi, cut + interval 1 {unit}) as p_hi
from cuts where least(hi, cut + interval 1 {unit}) > greatest(lo, cut)
"""


_SECONDS = "cast(cast(epoch_us(p_hi) - epoch_us(p_lo) as decimal(24, 6)) * 0.000001 as decimal(18, 6))"

DAILY_ONLINE_TIME_SQL = f"""
select username, cast(p_lo as date) as day, cast(sum({_SECONDS}) as decimal(18, 6)) as online_seconds,
       count(*) as sessions
from ({_pieces_sql("day")}) group by 1, 2
"""

WEEKLY_ACTIVITY_HEATMAP_SQL = f"""
select username, cast(isodow(p_lo) as int) as weekday, cast(hour(p_lo) as int) as hour,
       cast(sum({_SECONDS}) as decimal(18, 6)) as online_seconds
from ({_pieces_sql("hour")}) group by 1, 2, 3 having sum({_SECONDS}) > 0
"""

WEEKLY_TOP_ONLINE_SQL = f"""
with w as (
    select cast(date_trunc('week', day) as date) as week_start, username,
           cast(sum(online_seconds) as decimal(18, 6)) as online_seconds
    from ({DAILY_ONLINE_TIME_SQL}) group by 1, 2
), r as (
    select *, cast(row_number() over (partition by week_start order by online_seconds desc, username) as int) as rank
    from w
)
select week_start, rank, username, online_seconds from r where rank <= 10
"""

CONCURRENT_PLAYERS_SQL = f"""
with s as ({ONLINE_SESSIONS_SQL}),
slots as (
    select distinct username,
           unnest(generate_series(cast(floor(epoch_us(session_start_dt) / 300000000) as bigint),
                                  cast(ceil(epoch_us(session_end_dt) / 300000000) as bigint) - 1)) as slot
    from s
)
select make_timestamp(slot * 300000000) as slot_start, count(*) as players from slots group by slot
"""

SESSION_GAMES_SQL = f"""
with s as ({ONLINE_SESSIONS_SQL}),
g as (
    select username, start_dt, end_dt from ({TYPED_GAMES_SQL}) t
    where time_class <> 'daily' and start_dt is not null and end_dt is not null
)
select s.username, s.session_id, count(g.start_dt) as games,
       cast(coalesce(sum(cast(cast(epoch_us(g.end_dt) - epoch_us(g.start_dt) as decimal(24, 6)) * 0.000001
                              as decimal(18, 6))), 0) as decimal(18, 6)) as play_seconds
from s left join g on g.username = s.username and g.start_dt >= s.session_start_dt and g.end_dt <= s.session_end_dt
group by s.username, s.session_id
"""


# Jobs over a data folder.

def game_activity_job(spark: SparkSession, data_dir: str, ignore_case: bool = False,
                      drop_terminal: bool = False) -> DataFrame:
    games = game_times(read_table(spark, data_dir, "src_games"))
    return game_activity(games, ignore_case=ignore_case, drop_terminal=drop_terminal)


def game_activity_ignore_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_activity_job(spark, data_dir, ignore_case=True)


def game_activity_drop_terminal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_activity_job(spark, data_dir, drop_terminal=True)


def sessions_from(spark: SparkSession, data_dir: str, merge_overlaps: bool = False, pad_seconds: int = 60) -> DataFrame:
    return landed_sessions(read_table(spark, data_dir, "src_games"), read_table(spark, data_dir, "player_polls"),
                           merge_overlaps=merge_overlaps, pad_seconds=pad_seconds)


def online_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_from(spark, data_dir)


def online_sessions_merged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_from(spark, data_dir, merge_overlaps=True)


def session_gap_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_gap_distribution(sessions_from(spark, data_dir, pad_seconds=0))


def monthly_player_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_player_report(read_table(spark, data_dir, "src_games"), daily_online_time_job(spark, data_dir))


def daily_online_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_online_time(sessions_from(spark, data_dir))


def weekly_activity_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_activity_heatmap(sessions_from(spark, data_dir))


def concurrent_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_players(sessions_from(spark, data_dir))


def session_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_games(sessions_from(spark, data_dir), game_times(read_table(spark, data_dir, "src_games")))


def session_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_quantiles(sessions_from(spark, data_dir))


def weekly_top_online_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_top_online(daily_online_time(sessions_from(spark, data_dir)))
