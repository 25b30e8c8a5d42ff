"""Landing: roster validation, poll capture, and the incremental game ingest.

Saved API responses stand in for live fetches.  Poll capture turns each run
of a poll method into one envelope row per roster player.  The game ingest
flattens archive responses into candidate rows, filters them against each
player's high-water mark and upserts them by ``(username, game_url)``.

The ingest applies a player's responses in fetch order, each against the
table as it stands after the earlier ones.  One pass over a summary of each
player's responses tells the mark that every response finds, so the number of
Spark jobs does not depend on the number of fetches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.functions.scalars import blank_to_null, from_epoch, is_json_number, iso_utc, variant_seconds
from rookline.operators.relational import upsert
from rookline.session import new_work_dir
from rookline.sources.schemas import GAME_RESPONSE_BODY, GAMES, POLL_METHODS
from rookline.sources.tables import materialize, read_table

PLATFORMS = ("chesscom", "lichess")
FEED_PREFIX = "chesscom_games"


def validate_roster(roster: DataFrame) -> DataFrame:
    """Trim fields, default and check the platform, blank names to NULL.

    A blank username or an unknown platform fails the job.  The check is a
    filter that raises on a bad row, so no downstream projection or bare
    count can prune it away."""
    user = blank_to_null("username")
    platform = F.coalesce(F.lower(blank_to_null("online_platform")), F.lit("chesscom"))
    check = (F.when(user.isNull(), F.raise_error(F.lit("roster has a blank username")))
             .when(~platform.isin(*PLATFORMS), F.raise_error(F.concat(
                 F.lit("unknown platform for "), user, F.lit(": "), platform)))
             .otherwise(F.lit(True)))
    return roster.where(check).select(user.alias("username"), platform.alias("online_platform"),
                                      blank_to_null("player_name").alias("player_name"))


def roster_names(roster: DataFrame) -> DataFrame:
    """One row per cleaned username with its display name (the least non-NULL
    name in byte order when the username repeats)."""
    return validate_roster(roster).groupBy("username").agg(F.min("player_name").alias("player_name"))


# Poll capture.

def _classify(body, transport_error):
    """(payload, error) of one saved poll response."""
    v = F.try_parse_json(body)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    message = F.try_variant_get(v, "$.message", "variant")
    error = F.try_variant_get(v, "$.error", "variant")
    msg_text = F.try_variant_get(message, "$", "string")
    use_error = message.isNull() | F.is_variant_null(message) | (
        (F.schema_of_variant(message) == "STRING") & (msg_text == ""))
    msg = F.when(use_error, error).otherwise(message)
    msg_is_string = F.coalesce(F.schema_of_variant(msg) == "STRING", F.lit(False))
    msg_str = F.try_variant_get(msg, "$", "string")
    code_zero = F.coalesce(is_json_number(F.try_variant_get(v, "$.code", "variant"))
                           & (F.try_variant_get(v, "$.code", "double") == 0), F.lit(False))
    not_found = is_object & msg_is_string & (
        F.lower(msg_str).contains("not found") | code_zero)
    payload = (F.when(transport_error.isNotNull(), F.lit(None).cast("string"))
               .when(not_found, F.lit(None).cast("string")).otherwise(body))
    err = (F.when(transport_error.isNotNull(), transport_error)
           .when(not_found, F.concat(F.lit("not_found: "), msg_str))
           .otherwise(F.lit(None).cast("string")))
    return payload, err


def run_grid(runs: DataFrame, players: DataFrame, buckets: int) -> DataFrame:
    """Every (run, player) pair, as a salted equi-join.

    Each run is repeated once per salt and each player carries one salt, so
    the pairs (which are the output) are produced exactly once and spread over
    ``buckets`` keys; no cartesian product operator and no single hot key."""
    salted_runs = runs.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    salted_players = players.withColumn("__salt", F.pmod(F.xxhash64("username"), F.lit(buckets)).cast("int"))
    return salted_runs.join(salted_players, on="__salt", how="inner").drop("__salt")


def capture_polls(roster: DataFrame, poll_responses: DataFrame, buckets: int = 64) -> DataFrame:
    """One envelope row per poll run and roster player.

    A run is a distinct (method, fetched_at).  No response gives NULL payload
    and error; a transport failure keeps its text as the error; a not-found
    answer becomes ``not_found: <message>``; anything else keeps the body."""
    players = validate_roster(roster).select("username").distinct()
    responses = poll_responses.join(players, on="username", how="left_semi")
    # Identical repeats count once; differing bodies keep the greatest (NULL lowest).
    best = (responses.groupBy("method", "fetched_at", "username")
            .agg(F.max(F.struct("body", "transport_error")).alias("r")))
    runs = poll_responses.select("method", "fetched_at").distinct()
    grid = run_grid(runs, players, buckets)
    # Bodies are packed tightly when stored, so Spark would send far more of them to every executor than it expects.
    joined = grid.join(best.hint("merge"), on=["method", "fetched_at", "username"], how="left")
    payload, error = _classify(F.col("r.body"), F.col("r.transport_error"))
    return joined.select("method", "username", F.col("fetched_at").alias("ingested_at_utc"),
                         payload.alias("payload"), error.alias("error"))


def poll_run_report(rows: DataFrame) -> DataFrame:
    """Players seen by each poll run, and how their polls ended."""
    answered, error = F.col("payload").isNotNull(), F.col("error")
    missing = F.coalesce(error.startswith("not_found:"), F.lit(False))
    return rows.groupBy("method", "ingested_at_utc", F.regexp_replace("method", "^get_", "").alias("log_name")).agg(
        F.count(F.lit(1)).alias("players_seen"), F.count_if(answered).alias("ok"),
        F.count_if(~answered & missing).alias("not_found"),
        F.count_if(~answered & error.isNotNull() & ~missing).alias("failed"),
        F.count_if(~answered & error.isNull()).alias("empty"))


# Game responses.

def listed_games(game_responses: DataFrame, require_ok: bool = True) -> DataFrame:
    """One row per game listed in a saved archive response, in listing order.

    ``months.<key>.games[]``; missing or null levels give no rows.  Each game
    stays a whole variant ``g``; ``month_pos`` and ``game_pos`` keep the
    listing order for 'later-listed wins'."""
    r = game_responses.where(F.col("body").isNotNull())
    if require_ok:
        r = r.where(F.col("transport_error").isNull())
    months = r.select("username", "fetched_at", *[c for c in r.columns if c.startswith("__")],
                      F.posexplode(F.from_json("body", GAME_RESPONSE_BODY)["months"]).alias(
                          "month_pos", "month_key", "month"))
    games = months.select("*", F.posexplode("month.games").alias("game_pos", "g")).drop("month")
    end = F.try_variant_get("g", "$.end_time", "variant")
    return games.select(
        "*",
        F.try_variant_get("g", "$.url", "string").alias("game_url"),
        F.when(is_json_number(end), from_epoch(variant_seconds(end))).alias("end_time_utc"),
        F.to_json("g").alias("payload"))


def game_landing_rows(roster: DataFrame, game_responses: DataFrame) -> DataFrame:
    """Candidate landing rows, one per listed game with a URL, before marks or
    de-duplication, tagged with the month key they came from."""
    names = roster_names(roster)
    rows = listed_games(game_responses.join(names.select("username"), on="username", how="left_semi"),
                        require_ok=False)
    rows = rows.where(F.col("game_url").isNotNull() & (F.col("game_url") != ""))
    rows = rows.join(names, on="username", how="left")
    return rows.select("username", "player_name", "game_url", "end_time_utc",
                       F.col("fetched_at").alias("ingested_at_utc"), "payload",
                       F.lit(None).cast("string").alias("error"), "month_key")


def high_water_marks(src_games: DataFrame) -> DataFrame:
    """Each player's newest landed game end, and the time the next fetch starts from."""
    return (src_games.groupBy("username").agg(F.max("end_time_utc").alias("mark"))
            .withColumn("fetch_from", F.col("mark") + F.expr("INTERVAL 1 SECOND")))


def passes_mark(end_time_utc, fetched_at, mark):
    """A listed game is requested unless the mark exists and its numeric end is
    before mark + 1 s or after the fetch.  Non-numeric ends always pass."""
    too_old = end_time_utc < mark + F.expr("INTERVAL 1 SECOND")
    too_new = end_time_utc > fetched_at
    return mark.isNull() | end_time_utc.isNull() | ~(too_old | too_new)


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Last write per (username, game_url): latest round, then later listing."""
    shaped = rows.select("username", "player_name", "game_url", "end_time_utc", "ingested_at_utc", "payload",
                         F.lit(None).cast("string").alias("error"), "__round", "month_pos", "game_pos")
    empty = shaped.limit(0).select(*GAMES.fieldNames())
    return upsert(empty, shaped, ["username", "game_url"], ["__round", "month_pos", "game_pos"])


class IngestResult:
    """Outcome of one ingest: the landed table afterwards and what was submitted."""

    def __init__(self, table: DataFrame, submitted: DataFrame, upserted: DataFrame):
        self.table = table
        self.submitted = submitted
        self.upserted = upserted


def _numbered_responses(responses: DataFrame) -> DataFrame:
    """Each player's responses, numbered in fetch order: username, fetched_at, __body, __round.

    Every response has a round of its own, an exact repeat too; bodies stay out of the numbering."""
    response = ["username", "fetched_at", "__body"]
    counts = responses.groupBy(*response).agg(F.count(F.lit(1)).cast("int").alias("n"))
    copies = counts.select(*response, F.explode(F.sequence(F.lit(1), "n")).alias("__copy"))
    return copies.withColumn("__round", F.row_number().over(
        Window.partitionBy("username").orderBy("fetched_at", "__body", "__copy"))).drop("__copy")


def _unsettled_keys(landed: DataFrame, listed: DataFrame) -> DataFrame:
    """Games listed with different end times, or without one though the landed row has one.

    Only these can lower a player's greatest end time when a row is replaced."""
    key = ["username", "game_url"]
    ends = listed.groupBy(*key).agg(F.min("end_time_utc").alias("lo"), F.max("end_time_utc").alias("hi"),
                                    F.count("end_time_utc").alias("timed"), F.count(F.lit(1)).alias("n"))
    differing = ends.where((F.col("lo") < F.col("hi")) | ((F.col("timed") > 0) & (F.col("timed") < F.col("n"))))
    untimed = landed.where(F.col("end_time_utc").isNotNull()).join(
        ends.where(F.col("timed") == 0), on=key, how="left_semi")
    return differing.select(*key).unionByName(untimed.select(*key))


def response_marks(landed: DataFrame, listed: DataFrame) -> DataFrame:
    """The mark that each response finds: username, __round and __mark.

    A response's mark is the player's greatest end time in the landed table after all earlier responses.  What a
    response can add to it is known beforehand: the greatest end time up to the fetch or, while the player has no mark,
    the greatest of all.  So each response is first reduced to these two times, and one pass over a player's responses
    gives all marks.  Games whose end time may change are few; the pass follows them one by one.
    """
    key = ["username", "game_url"]
    game = F.struct("game_url", "end_time_utc")
    unsettled = _unsettled_keys(landed, listed).withColumn("__moves", F.lit(True))
    end, moves = F.col("end_time_utc"), F.col("__moves")
    start = landed.join(unsettled, on=key, how="left").groupBy("username").agg(
        F.max(F.when(moves.isNull(), end)).alias("settled"), F.collect_list(F.when(moves, game)).alias("moving"))
    order = F.struct("month_pos", "game_pos", game.alias("game"))
    steps = (listed.join(unsettled, on=key, how="left").groupBy("username", "__round", "fetched_at").agg(
        F.max(F.when(moves.isNull() & (end <= F.col("fetched_at")), end)).alias("up_to_fetch"),
        F.max(F.when(moves.isNull(), end)).alias("any"),
        F.array_sort(F.collect_list(F.when(moves, order))).alias("moving"))
        .groupBy("username").agg(F.array_sort(F.collect_list(
            F.struct("__round", "fetched_at", "up_to_fetch", "any", "moving"))).alias("steps")))

    def mark_of(state):
        return F.greatest(state["settled"], F.array_max(F.transform(state["moving"], lambda g: g["end_time_utc"])))

    def apply(state, step):
        mark = mark_of(state)
        added = F.when(mark.isNull(), step["any"]).when(
            step["up_to_fetch"] >= mark + F.expr("INTERVAL 1 SECOND"), step["up_to_fetch"])
        taken = F.transform(F.filter(step["moving"], lambda m: passes_mark(
            m["game"]["end_time_utc"], step["fetched_at"], mark)), lambda m: m["game"])
        moving = F.aggregate(taken, state["moving"], lambda held, g: F.concat(
            F.filter(held, lambda h: h["game_url"] != g["game_url"]), F.array(g)))
        return F.struct(F.greatest(state["settled"], added).alias("settled"), moving.alias("moving"),
                        F.concat(state["marks"], F.array(F.struct(step["__round"].alias("__round"), mark.alias("__mark"))))
                        .alias("marks"))

    nothing = F.expr("cast(array() as array<struct<game_url string, end_time_utc timestamp>>)")
    first = F.struct(F.col("settled"), F.coalesce(F.col("start_moving"), nothing).alias("moving"),
                     F.expr("cast(array() as array<struct<__round int, __mark timestamp>>)").alias("marks"))
    passed = steps.join(start.withColumnRenamed("moving", "start_moving"), on="username", how="left").select(
        "username", F.aggregate("steps", first, apply, lambda state: state["marks"]).alias("marks"))
    return passed.select("username", F.inline("marks"))


def ingest_games(src_games: DataFrame, game_responses: DataFrame, roster: DataFrame,
                 usernames: list[str] | None = None) -> IngestResult:
    """Incrementally land new games and upsert them by (username, game_url).

    Responses of roster players are applied in fetch order.  For each, the
    mark is the player's greatest landed end time in the table as it stands;
    listed games without a URL are dropped, and numeric end times outside
    ``[mark + 1 s, fetched_at]`` are skipped.  Incoming rows replace every
    other column of an existing key; within a response the later listing wins.
    Responses with no body or a transport error add nothing.
    """
    spark = src_games.sparkSession
    names = roster_names(roster)
    if usernames is not None and len(usernames) > 0:
        names = names.where(F.col("username").isin(list(usernames)))
    responses = game_responses.join(names.select("username"), on="username", how="left_semi")
    responses = responses.where(F.col("body").isNotNull() & F.col("transport_error").isNull())
    responses = responses.withColumn("__body", F.xxhash64("body"))
    response = ["username", "fetched_at", "__body"]
    rounds = _numbered_responses(responses.select(*response))
    listed = listed_games(responses.dropDuplicates(response).join(rounds, on=response, how="inner"))
    # Both tables are stored, so that bodies are parsed once and Spark knows their real sizes.  From a mere estimate it
    # would take the listed games, payloads and all, for small enough to collect and send to every executor.
    cand = materialize(listed.where(F.col("game_url").isNotNull() & (F.col("game_url") != ""))
                       .join(names, on="username", how="left")
                       .select("username", "player_name", "game_url", "end_time_utc",
                               F.col("fetched_at").alias("ingested_at_utc"), "fetched_at", "payload",
                               "__round", "month_pos", "game_pos"), new_work_dir(spark, "listed-games"))
    landed = src_games.select("username", "game_url", "end_time_utc").join(
        cand.select("username").distinct(), on="username", how="left_semi")
    marks = materialize(response_marks(landed, cand.select(
        "username", "game_url", "end_time_utc", "fetched_at", "__round", "month_pos", "game_pos")),
        new_work_dir(spark, "response-marks"))
    submitted = (cand.join(marks, on=["username", "__round"], how="inner")
                 .where(passes_mark(F.col("end_time_utc"), F.col("fetched_at"), F.col("__mark"))).drop("__mark"))
    upserted = _latest_per_key(submitted)
    table = upsert(src_games.select(*GAMES.fieldNames()), upserted.withColumn("__o", F.lit(0)),
                   ["username", "game_url"], ["__o"])
    return IngestResult(table, submitted, upserted)


def ingest_summary(roster: DataFrame, game_responses: DataFrame, result: IngestResult) -> DataFrame:
    """One row on an ingest: players seen, responses with games, rows submitted, fetch errors."""
    names = roster_names(roster)
    responses = game_responses.join(names.select("username"), on="username", how="left_semi")
    keyed = responses.withColumn("__response", F.xxhash64("username", "fetched_at", "body", "transport_error"))
    listed = listed_games(keyed, require_ok=False)
    # Exact repeats of a response are separate rows; count each one.
    per_response = keyed.join(listed.select("__response").distinct(), on="__response", how="left_semi")
    failed = F.count_if(F.col("transport_error").isNotNull() | F.col("body").isNull())
    # Four one-row counts, combined as (metric, value) rows and folded into one row.
    metrics = {"players_seen": names.agg(F.countDistinct("username").alias("v")),
               "players_ingested": per_response.agg(F.count(F.lit(1)).alias("v")),
               "games_upserted": result.submitted.agg(F.count(F.lit(1)).alias("v")),
               "fetch_errors": responses.agg(failed.alias("v"))}
    long = reduce(DataFrame.unionByName, (df.withColumn("m", F.lit(name)) for name, df in metrics.items()))
    return long.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).cast("bigint").alias(n) for n in metrics])


def feed_key(username: str, max_end: str) -> Column:
    """The key of a change record: the player and the newest new game end."""
    return F.concat(F.lit(FEED_PREFIX + ":"), F.col(username), F.lit(":"), F.coalesce(iso_utc(max_end), F.lit("unknown")))


def new_games_feed(roster: DataFrame, src_games: DataFrame, game_responses: DataFrame,
                   feed_keys: DataFrame) -> DataFrame:
    """One change record per player fetch that brings new games, keyed by the
    player and the newest new game end, skipping keys already requested."""
    names = roster_names(roster).select("username")
    responses = game_responses.join(names, on="username", how="left_semi").where(F.col("body").isNotNull())
    # An exact repeat of a response brings nothing new.
    keyed = (responses.withColumn("__response", F.xxhash64("username", "fetched_at", "body"))
             .dropDuplicates(["__response"]))
    listed = listed_games(keyed, require_ok=False)
    marks = high_water_marks(src_games).select("username", F.col("mark").alias("__mark"))
    new = listed.join(marks, on="username", how="left").where(
        passes_mark(F.col("end_time_utc"), F.col("fetched_at"), F.col("__mark")))
    per = new.groupBy("username", "fetched_at", "__response").agg(
        F.count(F.lit(1)).alias("new_count"), F.max("end_time_utc").alias("max_end"))
    per = per.where(F.col("new_count") > 0)
    per = per.withColumn("run_key", feed_key("username", "max_end")).join(feed_keys.select("run_key"), on="run_key", how="left_anti")
    first = per.groupBy("run_key").agg(F.min(F.struct("fetched_at", "new_count", "username", "max_end")).alias("f"))
    return first.select("run_key", F.col("f.username").alias("username"), F.col("f.fetched_at").alias("fetched_at"),
                        F.col("f.new_count").cast("bigint").alias("new_count"), F.col("f.max_end").alias("max_end"))


# Reference SQL (DuckDB) stating each result plainly, used to test the jobs.

HIGH_WATER_MARKS_SQL = """
select username,
       max(end_time_utc) at time zone 'UTC' as mark,
       (max(end_time_utc) + interval 1 second) at time zone 'UTC' as fetch_from
from src_games
group by username
"""


VALIDATE_ROSTER_SQL = r"""
select nullif(regexp_replace(username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') as username,
       coalesce(lower(nullif(regexp_replace(online_platform, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')), 'chesscom') as online_platform,
       nullif(regexp_replace(player_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') as player_name
from roster
"""

GAME_LANDING_ROWS_SQL = r"""
with names as (
    select nullif(regexp_replace(username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') as username, min(nullif(regexp_replace(player_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')) as player_name
    from roster group by 1
), r as (
    select g.username, g.fetched_at, g.body from game_responses g
    where g.body is not null and g.username in (select username from names)
), months as (
    select username, fetched_at, unnest(map_entries(cast(body->'$.months' as MAP(VARCHAR, JSON)))) as e from r
), games as (
    select username, fetched_at, e.key as month_key, unnest(from_json(e.value->'$.games', '["JSON"]')) as g
    from months
)
select x.username, n.player_name, g->>'$.url' as game_url,
       case when json_type(g->'$.end_time') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
            then make_timestamp(cast(cast(g->>'$.end_time' as double) * 1000000 as bigint)) end as end_time_utc,
       x.fetched_at at time zone 'UTC' as ingested_at_utc, cast(g as varchar) as payload,
       cast(null as varchar) as error, month_key
from games x join names n on n.username = x.username
where g->>'$.url' is not null and g->>'$.url' <> ''
"""


CAPTURE_POLLS_SQL = r"""
with players as (select distinct nullif(regexp_replace(username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') as username from roster),
runs as (select distinct method, fetched_at from poll_responses),
resp as (
    select method, fetched_at, username, body, transport_error,
           row_number() over (partition by method, fetched_at, username
                              order by body desc nulls last, transport_error desc nulls last) as rn
    from poll_responses where username in (select username from players)
),
grid as (select r.method, r.fetched_at, p.username from runs r cross join players p),
j as (
    select g.method, g.fetched_at, g.username, x.body, x.transport_error,
           json_valid(x.body) and json_type(x.body) = 'OBJECT' as is_object
    from grid g left join resp x
      on x.method = g.method and x.fetched_at = g.fetched_at and x.username = g.username and x.rn = 1
),
m as (
    select *, case when is_object then
                   case when (body->'$.message') is null or json_type(body->'$.message') = 'NULL'
                             or (json_type(body->'$.message') = 'VARCHAR' and (body->>'$.message') = '')
                        then (body->'$.error') else (body->'$.message') end end as msg
    from j
),
c as (
    select *, coalesce(is_object and json_type(msg) = 'VARCHAR'
                       and (lower(msg->>'$') like '%not found%'
                            or (json_type(body->'$.code') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') and cast(body->>'$.code' as double) = 0)),
                       false) as not_found
    from m
)
select method, username, fetched_at at time zone 'UTC' as ingested_at_utc,
       case when transport_error is not null or not_found then null else body end as payload,
       case when transport_error is not null then transport_error
            when not_found then 'not_found: ' || (msg->>'$') end as error
from c
"""

POLL_RUN_REPORT_SQL = f"""
select method, ingested_at_utc, regexp_replace(method, '^get_', '') as log_name, count(*) as players_seen,
       count(payload) as ok, count(*) filter (where payload is null and error like 'not_found:%') as not_found,
       count(*) filter (where payload is null and error not like 'not_found:%') as failed,
       count(*) filter (where payload is null and error is null) as empty
from ({CAPTURE_POLLS_SQL}) group by all
"""

NEW_GAMES_FEED_SQL = r"""
with names as (select distinct nullif(regexp_replace(username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') as username from roster),
marks as (select username, max(end_time_utc) at time zone 'UTC' as mark from src_games group by username),
r as (
    select distinct username, fetched_at at time zone 'UTC' as fetched_at, body from game_responses
    where body is not null and username in (select username from names)
),
months as (select *, unnest(map_entries(cast(body->'$.months' as MAP(VARCHAR, JSON)))) as e from r),
games as (select username, fetched_at, body, unnest(from_json(e.value->'$.games', '["JSON"]')) as g from months),
listed as (
    select username, fetched_at, body,
           case when json_type(g->'$.end_time') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
                then make_timestamp(cast(cast(g->>'$.end_time' as double) * 1000000 as bigint)) end as end_ts
    from games
),
new as (
    select l.* from listed l left join marks k on k.username = l.username
    where k.mark is null or l.end_ts is null or (l.end_ts >= k.mark + interval 1 second and l.end_ts <= l.fetched_at)
),
per as (
    select username, fetched_at, count(*) as new_count, max(end_ts) as max_end
    from new group by username, fetched_at, body
),
keyed as (
    select *, 'chesscom_games:' || username || ':'
              || coalesce(strftime(max_end, '%Y-%m-%dT%H:%M:%S') || '+00:00', 'unknown') as run_key
    from per where new_count > 0
),
firsts as (
    select *, row_number() over (partition by run_key order by fetched_at, new_count, username, max_end) as rn
    from keyed where run_key not in (select run_key from feed_keys)
)
select run_key, username, fetched_at, new_count, max_end from firsts where rn = 1
"""


# Jobs over a data folder.

def validate_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_roster(read_table(spark, data_dir, "roster"))


def game_landing_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_landing_rows(read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "game_responses"))


def high_water_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_water_marks(read_table(spark, data_dir, "src_games"))


def ingest_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roster, responses = read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "game_responses")
    return ingest_summary(roster, responses, ingest_games(read_table(spark, data_dir, "src_games"), responses, roster))
