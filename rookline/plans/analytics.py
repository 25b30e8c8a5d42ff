"""Game analytics over landed games: results, ratings, openings, clocks.

A game landed for two tracked players is stored twice; per-player reports use
every row, while per-game reports first collapse rows to one per ``game_url``
(the latest-ingested copy) with a grouped max, never a per-game sort.

Clock analyses open a game's rounds as an array inside its own row (sorted by
round number) and walk it with higher-order functions: a game's rounds never
leave the row, so these reports need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.functions.scalars import (SECONDS, clock_seconds, parse_once, time_control_increment,
                                        time_control_seconds, url_tail)
from rookline.operators.temporal import previous_values, running_aggregate, with_bucket
from rookline.plans.games import round_array
from rookline.session import checkpoint_root
from rookline.sources.schemas import GAME_PAYLOAD, MOVES_MAP
from rookline.sources.tables import read_table

# Results written in parsed_pgn.result.
WHITE_WINS, BLACK_WINS, DRAW = "1-0", "0-1", "1/2-1/2"


def with_side(src_games: DataFrame) -> DataFrame:
    """Parsed games with the tracked player's ``side`` and ``outcome``.

    The side is white when the lower-cased payload White name equals the
    lower-cased username, else black when Black's does, else NULL.  The
    outcome is the player's 'win', 'loss' or 'draw', NULL for other results."""
    g = parse_once(src_games, "payload", GAME_PAYLOAD, "g")
    user = F.lower("username")
    side = (F.when(F.lower("g.white.username") == user, F.lit("white"))
            .when(F.lower("g.black.username") == user, F.lit("black")))
    res = F.col("g.parsed_pgn.result")
    won = ((side == "white") & (res == WHITE_WINS)) | ((side == "black") & (res == BLACK_WINS))
    lost = ((side == "white") & (res == BLACK_WINS)) | ((side == "black") & (res == WHITE_WINS))
    outcome = (F.when(side.isNull(), F.lit(None)).when(won, F.lit("win")).when(lost, F.lit("loss"))
               .when(res == DRAW, F.lit("draw")))
    return g.withColumn("side", side).withColumn("outcome", outcome).withColumn(
        "time_class", F.col("g.time_class"))


def _tally(df: DataFrame, by: list) -> DataFrame:
    wins = F.count_if(F.col("outcome") == "win")
    losses = F.count_if(F.col("outcome") == "loss")
    draws = F.count_if(F.col("outcome") == "draw")
    return df.groupBy(*by).agg(wins.alias("wins"), losses.alias("losses"), draws.alias("draws"))


def _score(df: DataFrame) -> DataFrame:
    games = F.col("wins") + F.col("losses") + F.col("draws")
    return (df.withColumn("games", games.cast("bigint"))
            .withColumn("score", (F.col("wins") + 0.5 * F.col("draws")) / F.col("games")))


def player_results(src_games: DataFrame) -> DataFrame:
    """Games, wins, losses, draws and score share per player and time class."""
    scored = with_side(src_games).where(F.col("outcome").isNotNull())
    return _score(_tally(scored, ["username", "time_class"])).select(
        "username", "time_class", "games", "wins", "losses", "draws", "score")


def opening_performance(src_games: DataFrame) -> DataFrame:
    """Results per player, opening (last segment of the ECO URL) and colour."""
    scored = with_side(src_games).where(F.col("outcome").isNotNull()).withColumn("opening", url_tail("g.eco"))
    return _score(_tally(scored, ["username", "opening", "side"])).select(
        "username", "opening", "side", "games", "wins", "draws", "losses", "score")


def accuracy_summary(src_games: DataFrame) -> DataFrame:
    """Mean and best analysed accuracy of the player, and their opponents' mean."""
    g = with_side(src_games).where(F.col("side").isNotNull())
    white = F.col("g.accuracies.white").cast("double")
    black = F.col("g.accuracies.black").cast("double")
    g = g.where(white.isNotNull() & black.isNotNull())
    mine = F.when(F.col("side") == "white", white).otherwise(black)
    theirs = F.when(F.col("side") == "white", black).otherwise(white)
    return g.groupBy("username", "time_class").agg(
        F.count(F.lit(1)).alias("analysed_games"), F.avg(mine).alias("avg_accuracy"),
        F.avg(theirs).alias("avg_opponent_accuracy"), F.max(mine).alias("best_accuracy"))


def tournament_participation(src_games: DataFrame) -> DataFrame:
    """Tournament games per player and tournament, with results and date range."""
    g = with_side(src_games)
    t = F.col("g.tournament")
    g = g.where(t.isNotNull() & (t != "")).withColumn("tournament_url", t)
    return g.groupBy("username", "tournament_url").agg(
        F.count(F.lit(1)).alias("games_seen"),
        F.count_if(F.col("outcome") == "win").alias("wins"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
        F.count_if(F.col("outcome") == "loss").alias("losses"),
        F.min("end_time_utc").alias("first_end"), F.max("end_time_utc").alias("last_end"))


def approx_distinct_opponents(src_games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Games and an estimate of distinct opponents per player and time class.

    HyperLogLog++ (``approx_count_distinct``) is a mergeable sketch: partial
    aggregation keeps a hot player from gathering opponents in one task."""
    g = with_side(src_games).where(F.col("side").isNotNull())
    opp = F.lower(F.when(F.col("side") == "white", F.col("g.black.username")).otherwise(F.col("g.white.username")))
    return g.groupBy("username", "time_class").agg(
        F.count(F.lit(1)).alias("games"), F.approx_count_distinct(opp, rsd).alias("opponents"))


def distinct_game_rows(src_games: DataFrame, **fields: Column) -> DataFrame:
    """One row per game_url, from the latest-ingested copy (ties: greatest username).

    ``fields`` are expressions over the parsed payload ``g``.  They are taken
    before the rows are grouped, so whole payloads never travel.  Also gives
    the greatest end time, the number of tracked players that hold the game,
    and the first and last of them by name."""
    g = parse_once(src_games, "payload", GAME_PAYLOAD, "g")
    rows = g.select("game_url", "username", "end_time_utc", F.struct(
        "ingested_at_utc", "username", *[c.alias(name) for name, c in fields.items()]).alias("copy"))
    return rows.groupBy("game_url").agg(
        F.max("copy").alias("latest"), F.max("end_time_utc").alias("end_time_utc"),
        F.countDistinct("username").alias("tracked_players"),
        F.min("username").alias("first_player"), F.max("username").alias("last_player")).select(
        "game_url", "end_time_utc", "tracked_players", "first_player", "last_player",
        *[F.col("latest")[name].alias(name) for name in fields])


def distinct_games(src_games: DataFrame) -> DataFrame:
    """Header of every distinct game and how many tracked players hold it."""
    d = distinct_game_rows(
        src_games, uuid=F.col("g.uuid"), time_class=F.col("g.time_class"), time_control=F.col("g.time_control"),
        white_username=F.col("g.white.username"), black_username=F.col("g.black.username"),
        result=F.col("g.parsed_pgn.result"))
    return d.select("game_url", "uuid", "end_time_utc", "time_class", "time_control", "white_username",
                    "black_username", "result", F.col("tracked_players").cast("bigint").alias("tracked_players"))


def termination_breakdown(src_games: DataFrame) -> DataFrame:
    """How distinct games end per time class, with each reason's share."""
    term = F.col("g.parsed_pgn.headers.Termination")
    pattern = r"(?s)^.*? (?:won|drawn) by (.*)$"
    d = distinct_game_rows(src_games, time_class=F.col("g.time_class"),
                           reason=F.when(term.rlike(pattern), F.regexp_extract(term, pattern, 1)))
    counts = d.groupBy("time_class", "reason").agg(F.count(F.lit(1)).alias("games"))
    total = F.sum("games").over(Window.partitionBy("time_class"))
    return counts.withColumn("share", F.col("games") / total)


def rating_gap_outcomes(src_games: DataFrame) -> DataFrame:
    """White's actual vs rating-expected score by 100-point band of rating difference."""
    res = F.col("g.parsed_pgn.result")
    x = distinct_game_rows(
        src_games,
        d=(F.col("g.parsed_pgn.headers.WhiteElo").try_cast("bigint")
           - F.col("g.parsed_pgn.headers.BlackElo").try_cast("bigint")),
        s=F.when(res == WHITE_WINS, 1.0).when(res == BLACK_WINS, 0.0).when(res == DRAW, 0.5))
    x = x.where(F.col("d").isNotNull() & F.col("s").isNotNull())
    band = (F.floor(F.col("d") / 100) * 100).cast("bigint")
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), -F.col("d") / 400.0))
    return x.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("games"), F.avg("s").alias("white_score"),
                                             F.avg(expected).alias("expected_score"))


def longest_games(src_games: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` longest distinct games by rounds in each time class."""
    moves = F.col("g.parsed_pgn.moves")
    x = distinct_game_rows(src_games, time_class=F.col("g.time_class"),
                           rounds=F.when(moves.isNotNull(), F.size(F.from_json(moves, MOVES_MAP))))
    x = x.where(F.col("rounds").isNotNull() & (F.col("rounds") >= 0))
    w = Window.partitionBy("time_class").orderBy(F.col("rounds").desc(), F.col("game_url").asc())
    return (x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("time_class", F.col("rank").cast("int").alias("rank"), "game_url",
                    F.col("rounds").cast("int").alias("rounds"), "end_time_utc"))


def head_to_head(src_games: DataFrame) -> DataFrame:
    """Results between pairs of tracked players, from games landed for both."""
    played = distinct_game_rows(src_games, white=F.lower("g.white.username"), black=F.lower("g.black.username"),
                                result=F.col("g.parsed_pgn.result")).where("tracked_players > 1")
    res = F.col("result")
    # Others than the two players may hold the game too.
    holders = src_games.groupBy("game_url").agg(F.collect_set("username").alias("players"))

    def holder(side):
        return F.array_min(F.filter("players", lambda name: F.lower(name) == F.col(side)))

    x = played.where(res.isin(WHITE_WINS, BLACK_WINS, DRAW)).join(holders, on="game_url").select(
        "result", "end_time_utc", holder("white").alias("white_player"), holder("black").alias("black_player"))
    x = x.where("white_player != black_player").withColumn("a_is_white", F.col("white_player") < F.col("black_player"))
    a_won = res == F.when(F.col("a_is_white"), WHITE_WINS).otherwise(BLACK_WINS)
    b_won = res == F.when(F.col("a_is_white"), BLACK_WINS).otherwise(WHITE_WINS)
    return x.groupBy(F.least("white_player", "black_player").alias("player_a"),
                     F.greatest("white_player", "black_player").alias("player_b")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(a_won).alias("a_wins"), F.count_if(b_won).alias("b_wins"),
        F.count_if(res == DRAW).alias("draws"), F.max("end_time_utc").alias("last_played"))


def rating_history(src_games: DataFrame) -> DataFrame:
    """Rating game by game per player and time class, with the change since
    the previous game (time-bucketed scan, safe for a very active player)."""
    g = with_side(src_games).where(F.col("side").isNotNull() & F.col("end_time_utc").isNotNull())
    mine = F.when(F.col("side") == "white", F.col("g.white.rating")).otherwise(F.col("g.black.rating"))
    theirs = F.when(F.col("side") == "white", F.col("g.black.rating")).otherwise(F.col("g.white.rating"))
    x = g.select("username", "game_url", "time_class", "end_time_utc", "side",
                 mine.cast("bigint").alias("rating"), theirs.cast("bigint").alias("opponent_rating"),
                 F.lit(1).alias("__one"))
    keys = ["username", "time_class"]
    order = ["end_time_utc", "game_url"]
    x = with_bucket(x, "end_time_utc")
    x = previous_values(x, keys, order, ["rating"], prefix="__prev_")
    x = running_aggregate(x, keys, order, "__one", "game_number")
    return x.select("username", "game_url", "time_class", "end_time_utc", "side", "rating", "opponent_rating",
                    F.col("game_number").cast("bigint").alias("game_number"),
                    (F.col("rating") - F.col("__prev_rating")).cast("bigint").alias("rating_change"))


def rating_trend(src_games: DataFrame, days: int = 30) -> DataFrame:
    """At every rated game, the player's games in the trailing ``days`` and the
    rating change since the first of them, per time class.

    Each game also puts a mark at the start of its window.  A running count
    over games and marks tells how many games came before the window, which
    gives its size and the number of its first game: no window is ever walked."""
    g = with_side(src_games).where(F.col("side").isNotNull() & F.col("end_time_utc").isNotNull())
    rating = F.when(F.col("side") == "white", F.col("g.white.rating")).otherwise(F.col("g.black.rating"))
    rated = g.select("username", "game_url", "time_class", "end_time_utc", rating.cast("bigint").alias("rating"))
    checkpoint_root(src_games.sparkSession)
    rated = rated.where(F.col("rating").isNotNull()).withColumn("is_game", F.lit(1)).checkpoint()

    keys = ["username", "time_class"]
    games = running_aggregate(with_bucket(rated, "end_time_utc"), keys, ["end_time_utc", "game_url"], "is_game",
                              "number").drop("__bucket")
    marks = games.withColumn("at", F.col("end_time_utc") - F.make_dt_interval(F.lit(days))).withColumn("is_game", F.lit(0))
    timeline = with_bucket(games.withColumn("at", F.col("end_time_utc")).unionByName(marks), "at")
    # A mark comes before the games of its own moment, which belong to the window.
    timeline = running_aggregate(timeline, keys, ["at", "is_game", "game_url"], "is_game", "before")
    windows = timeline.where("is_game = 0").alias("w")
    first = games.select(*keys, "number", "rating").alias("f")
    joined = windows.join(first, (F.col("w.username") == F.col("f.username"))
                          & F.col("w.time_class").eqNullSafe(F.col("f.time_class"))
                          & (F.col("w.before") + 1 == F.col("f.number")))
    return joined.select("w.username", "w.game_url", "w.time_class", "w.end_time_utc", "w.rating",
                         (F.col("w.number") - F.col("w.before")).alias("games_30d"),
                         (F.col("w.rating") - F.col("f.rating")).alias("rating_change_30d"))


def player_streaks(src_games: DataFrame) -> DataFrame:
    """Longest winning and losing runs and the current run per player.

    Runs are numbered by a running count of outcome changes over a
    time-bucketed scan, then measured with a grouped count."""
    g = with_side(src_games).where(F.col("outcome").isNotNull() & F.col("end_time_utc").isNotNull())
    x = with_bucket(g.select("username", "game_url", "end_time_utc", "outcome"), "end_time_utc")
    order = ["end_time_utc", "game_url"]
    x = previous_values(x, ["username"], order, ["outcome"], prefix="__prev_")
    change = (~F.col("has_previous")) | (F.col("outcome") != F.col("__prev_outcome"))
    x = x.withColumn("__change", F.when(change, 1).otherwise(0))
    x = running_aggregate(x, ["username"], order, "__change", "__run")
    runs = x.groupBy("username", "__run").agg(F.first("outcome").alias("outcome"), F.count(F.lit(1)).alias("len"))
    per = runs.groupBy("username").agg(
        F.sum("len").alias("games"),
        F.max(F.when(F.col("outcome") == "win", F.col("len"))).alias("longest_win"),
        F.max(F.when(F.col("outcome") == "loss", F.col("len"))).alias("longest_loss"),
        F.max(F.struct("__run", "outcome", "len")).alias("last"))
    current = (F.when(F.col("last.outcome") == "win", F.col("last.len"))
               .when(F.col("last.outcome") == "loss", -F.col("last.len")).otherwise(F.lit(0)))
    return per.select("username", F.col("games").cast("bigint").alias("games"),
                      F.coalesce("longest_win", F.lit(0)).cast("bigint").alias("longest_win"),
                      F.coalesce("longest_loss", F.lit(0)).cast("bigint").alias("longest_loss"),
                      current.cast("bigint").alias("current_streak"))


def time_control_catalog(src_games: DataFrame) -> DataFrame:
    """Every distinct (time control text, time class) with its parsed base and increment."""
    g = src_games.select(F.from_json("payload", GAME_PAYLOAD).alias("g"))
    counts = g.groupBy(F.col("g.time_control").alias("time_control"),
                       F.col("g.time_class").alias("time_class")).agg(F.count(F.lit(1)).alias("games"))
    return counts.select("time_control", "time_class",
                         time_control_seconds("time_control").alias("base_seconds"),
                         time_control_increment("time_control").alias("increment_seconds"), "games")


# Clock analyses: rounds as an in-row array.

def _sorted_rounds(moves_json: Column) -> Column:
    """Rounds of a game as an array of structs sorted by integer round number."""
    return round_array(moves_json)


def _live_sides(src_games: DataFrame) -> DataFrame:
    """Live games with a base (+ increment) time control and a known player side."""
    g = with_side(src_games)
    tc = F.col("g.time_control")
    live = (F.col("time_class").isNotNull() & (F.col("time_class") != "daily")
            & (tc.rlike(r"^\d+\z") | tc.rlike(r"^\d+\+\d+\z")))
    return g.where(live & F.col("side").isNotNull()).withColumn(
        "base", time_control_seconds(tc)).withColumn("inc", time_control_increment(tc))


def _shifted(arr: Column, first: Column) -> Column:
    """``arr`` moved one place right, with ``first`` in front (the 'previous' of each element)."""
    return F.concat(F.array(first), F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0))))


def player_moves(src_games: DataFrame) -> DataFrame:
    """The tracked player's own moves in live games, with clock and think time.

    Think time = previous clock of the side (the base time before its first
    clocked move) + increment − this clock; rounds without the clock skipped.
    The previous clock comes from a shifted copy of the clock array, so each
    game's rounds are walked once."""
    g = _live_sides(src_games)
    rounds = _sorted_rounds(F.col("g.parsed_pgn.moves"))
    is_white = F.col("side") == "white"
    mine = F.filter(F.transform(rounds, lambda r: F.struct(
        r["round"].alias("round"),
        F.when(is_white, r["white_move"]).otherwise(r["black_move"]).alias("move"),
        clock_seconds(F.when(is_white, r["white_clock"]).otherwise(r["black_clock"])).alias("clock"))),
        lambda r: r["clock"].isNotNull())
    g = g.select("username", "game_url", "time_class", "base", "inc",
                 F.inline(F.array(F.struct(mine.alias("__mine")))))
    base = F.col("base").cast(SECONDS)
    inc = F.col("inc").cast(SECONDS)
    prev = _shifted(F.transform("__mine", lambda r: r["clock"]), base)
    with_prev = F.zip_with("__mine", prev, lambda r, p: F.struct(
        r["round"].alias("round"), r["move"].alias("move"), r["clock"].alias("clock"),
        (p + inc - r["clock"]).cast(SECONDS).alias("think")))
    x = g.select("username", "game_url", "time_class", "base", F.explode(with_prev).alias("m"))
    return x.select("username", "game_url", "time_class", "base", F.col("m.round").alias("round"),
                    F.col("m.move").alias("move"), F.col("m.clock").alias("remaining_seconds"),
                    F.col("m.think").alias("think"))


def think_time_stats(src_games: DataFrame) -> DataFrame:
    """Moves, mean, lower median and maximum think time per player and time class.

    Every figure comes from one histogram of distinct think times per group
    (think times are tenths of seconds, so it stays small): games are parsed
    once, and no group's moves are sorted."""
    keys = ["username", "time_class"]
    hist = player_moves(src_games).groupBy(*keys, F.col("think").cast("double").alias("t")).agg(
        F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    hist = hist.select("*", F.sum("n").over(group.orderBy("t")).alias("up_to"), F.sum("n").over(group).alias("all"))
    return hist.groupBy(*keys).agg(
        F.sum("n").alias("moves"), (F.sum(F.col("t") * F.col("n")) / F.sum("n")).alias("mean_think"),
        F.min(F.when(F.col("up_to") >= F.ceil(F.col("all") / 2), F.col("t"))).alias("median_think"),
        F.max("t").alias("max_think"))


def think_time_quantiles(src_games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 think time per time class over all players' own moves.

    ``percentile_approx`` is a mergeable sketch with rank error 1/accuracy."""
    m = player_moves(src_games).select("time_class", F.col("think").cast("double").alias("t"))
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("time_class").agg(F.count(F.lit(1)).alias("moves"), q.alias("q")).select(
        "time_class", "moves", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# Move-number bands of a game: opening up to round 10, middlegame to round 30.
PHASES = (("opening", 10), ("middlegame", 30))


def think_time_by_phase(src_games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Think time of the player's own live moves by game phase (opening,
    middlegame, endgame by round number), per player and time class: moves,
    mean, approximate p90 and maximum."""
    m = player_moves(src_games)
    phase = F.when(F.col("round") <= PHASES[0][1], F.lit(PHASES[0][0])).when(
        F.col("round") <= PHASES[1][1], F.lit(PHASES[1][0])).otherwise(F.lit("endgame"))
    t = F.col("think").cast("double")
    return m.groupBy("username", "time_class", phase.alias("phase")).agg(
        F.count(F.lit(1)).alias("moves"), F.avg(t).alias("mean_think"),
        F.percentile_approx(t, 0.9, accuracy).alias("p90_think"), F.max(t).alias("max_think"))


def rating_volatility(src_games: DataFrame) -> DataFrame:
    """How much a player's rating moves per time class: games, lowest and highest
    rating, standard deviation, mean absolute change between consecutive games
    and the largest single change."""
    h = rating_history(src_games)
    change = F.abs(F.col("rating_change"))
    return h.groupBy("username", "time_class").agg(
        F.count(F.lit(1)).alias("games"), F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.stddev_samp(F.col("rating").cast("double")).alias("rating_stddev"),
        F.avg(change.cast("double")).alias("mean_abs_change"), F.max(change).alias("largest_change"))


def time_trouble_moves(src_games: DataFrame) -> DataFrame:
    """The player's moves made with under a tenth of the base time left."""
    m = player_moves(src_games)
    return m.where(F.col("remaining_seconds") < F.col("base") / 10).select(
        "username", "game_url", F.col("round").cast("int"), "move",
        F.col("remaining_seconds").cast(SECONDS).alias("remaining_seconds"))


def clock_anomalies(src_games: DataFrame) -> DataFrame:
    """Games with inconsistent clocks: missing White clocks, missing mid-game
    Black clocks, gaps in round numbers, or (live) clocks rising by more than
    the increment."""
    g = parse_once(src_games, "payload", GAME_PAYLOAD, "g")
    g = g.select("username", "game_url", "g", F.inline(F.array(F.struct(
        _sorted_rounds(F.col("g.parsed_pgn.moves")).alias("r"))))).where(F.col("r").isNotNull())
    tc = F.col("g.time_control")
    live = tc.rlike(r"^\d+\z") | tc.rlike(r"^\d+\+\d+\z")
    inc = time_control_increment(tc).cast(SECONDS)
    last_round = F.array_max(F.transform("r", lambda x: x["round"]))

    def clocks(side: str) -> Column:
        return F.filter(F.transform("r", lambda x: clock_seconds(x[f"{side}_clock"])), lambda c: c.isNotNull())

    def rises(side: str) -> Column:
        arr = F.col(f"__{side}_clocks")
        prev = _shifted(arr, F.lit(None).cast(SECONDS))
        flags = F.zip_with(arr, prev, lambda c, p: F.when(c > p + inc, 1).otherwise(0))
        return F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    g = g.select("username", "game_url", "r", "g", F.inline(F.array(F.struct(
        clocks("white").alias("__white_clocks"), clocks("black").alias("__black_clocks")))))
    x = g.select(
        "username", "game_url",
        F.size(F.filter("r", lambda x: x["white_clock"].isNull())).cast("bigint").alias("missing_white_clock"),
        F.size(F.filter("r", lambda x: x["black_clock"].isNull() & (x["round"] != last_round)))
        .cast("bigint").alias("missing_black_mid"),
        (last_round - F.size("r")).cast("bigint").alias("round_gaps"),
        F.when(live, rises("white") + rises("black")).otherwise(F.lit(0)).cast("bigint").alias("clock_rises"))
    return x.where((F.col("missing_white_clock") > 0) | (F.col("missing_black_mid") > 0)
                   | (F.col("round_gaps") > 0) | (F.col("clock_rises") > 0))


# Reference SQL (DuckDB) stating each result plainly, used to test the jobs.

PLAYER_RESULTS_SQL = """
with s as (
    select username, payload->>'$.time_class' as time_class, payload->>'$.parsed_pgn.result' as res,
           case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side
    from src_games
), o as (
    select username, time_class,
           case when side is null then null
                when (side = 'white' and res = '1-0') or (side = 'black' and res = '0-1') then 'win'
                when (side = 'white' and res = '0-1') or (side = 'black' and res = '1-0') then 'loss'
                when res = '1/2-1/2' then 'draw' end as outcome
    from s
)
select username, time_class, count(*) as games,
       count(*) filter (where outcome = 'win') as wins,
       count(*) filter (where outcome = 'loss') as losses,
       count(*) filter (where outcome = 'draw') as draws,
       (count(*) filter (where outcome = 'win') + 0.5 * count(*) filter (where outcome = 'draw')) / count(*) as score
from o where outcome is not null
group by username, time_class
"""

TIME_CONTROL_CATALOG_SQL = """
select payload->>'$.time_control' as time_control, payload->>'$.time_class' as time_class,
       case when regexp_full_match(payload->>'$.time_control', '[0-9]+/[0-9]+')
                 then cast(split_part(payload->>'$.time_control', '/', 2) as bigint)
            when regexp_full_match(payload->>'$.time_control', '[0-9]+[+][0-9]+')
                 then cast(split_part(payload->>'$.time_control', '+', 1) as bigint)
            when regexp_full_match(payload->>'$.time_control', '[0-9]+')
                 then cast(payload->>'$.time_control' as bigint) end as base_seconds,
       case when regexp_full_match(payload->>'$.time_control', '[0-9]+[+][0-9]+')
                 then cast(split_part(payload->>'$.time_control', '+', 2) as bigint) else 0 end as increment_seconds,
       count(*) as games
from src_games
group by 1, 2
"""

OPENING_PERFORMANCE_SQL = """
with s as (
    select username, split_part(payload->>'$.eco', '/', -1) as opening, payload->>'$.parsed_pgn.result' as res,
           case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side
    from src_games
), o as (
    select username, opening, side,
           case when (side = 'white' and res = '1-0') or (side = 'black' and res = '0-1') then 'win'
                when (side = 'white' and res = '0-1') or (side = 'black' and res = '1-0') then 'loss'
                when res = '1/2-1/2' then 'draw' end as outcome
    from s where side is not null
)
select username, opening, side, count(*) as games,
       count(*) filter (where outcome = 'win') as wins, count(*) filter (where outcome = 'draw') as draws,
       count(*) filter (where outcome = 'loss') as losses,
       (count(*) filter (where outcome = 'win') + 0.5 * count(*) filter (where outcome = 'draw')) / count(*) as score
from o where outcome is not null
group by username, opening, side
"""

HEAD_TO_HEAD_SQL = """
with holders as (
    select game_url, min(username) as player_a, max(username) as player_b, max(end_time_utc) as last_end,
           arg_max(payload, (ingested_at_utc, username)) as payload
    from src_games group by game_url having count(distinct username) = 2
), s as (
    select player_a, player_b, last_end, payload->>'$.parsed_pgn.result' as res,
           case when lower(payload->>'$.white.username') = lower(player_a) then 'white'
                when lower(payload->>'$.black.username') = lower(player_a) then 'black' end as a_side
    from holders
)
select player_a, player_b, count(*) as games,
       count(*) filter (where (a_side = 'white' and res = '1-0') or (a_side = 'black' and res = '0-1')) as a_wins,
       count(*) filter (where (a_side = 'white' and res = '0-1') or (a_side = 'black' and res = '1-0')) as b_wins,
       count(*) filter (where res = '1/2-1/2') as draws,
       max(last_end) at time zone 'UTC' as last_played
from s where a_side is not null and res in ('1-0', '0-1', '1/2-1/2')
group by player_a, player_b
"""

LONGEST_GAMES_SQL = """
with d as (
    select game_url, max(end_time_utc) as end_time_utc, arg_max(payload, (ingested_at_utc, username)) as payload
    from src_games group by game_url
), r as (
    select payload->>'$.time_class' as time_class, game_url, end_time_utc,
           cast(len(json_keys(payload->'$.parsed_pgn.moves')) as int) as rounds
    from d where json_type(payload->'$.parsed_pgn.moves') = 'OBJECT'
), ranked as (
    select *, cast(row_number() over (partition by time_class order by rounds desc, game_url) as int) as rank from r
)
select time_class, rank, game_url, rounds, end_time_utc at time zone 'UTC' as end_time_utc
from ranked where rank <= 10
"""


ACCURACY_SUMMARY_SQL = """
with s as (
    select username, payload->>'$.time_class' as time_class,
           case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side,
           cast(payload->>'$.accuracies.white' as double) as wa, cast(payload->>'$.accuracies.black' as double) as ba
    from src_games
)
select username, time_class, count(*) as analysed_games,
       avg(case when side = 'white' then wa else ba end) as avg_accuracy,
       avg(case when side = 'white' then ba else wa end) as avg_opponent_accuracy,
       max(case when side = 'white' then wa else ba end) as best_accuracy
from s where side is not null and wa is not null and ba is not null
group by username, time_class
"""

TOURNAMENT_PARTICIPATION_SQL = """
with s as (
    select username, payload->>'$.tournament' as tournament_url, end_time_utc,
           payload->>'$.parsed_pgn.result' as res, case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side
    from src_games
), o as (select *, case when side is null then null
                when (side = 'white' and res = '1-0') or (side = 'black' and res = '0-1') then 'win'
                when (side = 'white' and res = '0-1') or (side = 'black' and res = '1-0') then 'loss'
                when res = '1/2-1/2' then 'draw' end as outcome from s)
select username, tournament_url, count(*) as games_seen,
       count(*) filter (where outcome = 'win') as wins, count(*) filter (where outcome = 'draw') as draws,
       count(*) filter (where outcome = 'loss') as losses,
       min(end_time_utc) at time zone 'UTC' as first_end, max(end_time_utc) at time zone 'UTC' as last_end
from o where tournament_url is not null and tournament_url <> ''
group by username, tournament_url
"""

TERMINATION_BREAKDOWN_SQL = """
with d as (
    select game_url, arg_max(payload, (ingested_at_utc, username)) as payload from src_games group by game_url
), r as (
    select payload->>'$.time_class' as time_class,
           case when strpos(payload->>'$.parsed_pgn.headers.Termination', ' won by ') > 0
                     or strpos(payload->>'$.parsed_pgn.headers.Termination', ' drawn by ') > 0
                then regexp_extract(payload->>'$.parsed_pgn.headers.Termination', '^.*? (?:won|drawn) by (.*)$', 1)
           end as reason
    from d
)
select time_class, reason, count(*) as games,
       count(*) / sum(count(*)) over (partition by time_class) as share
from r group by time_class, reason
"""

RATING_GAP_OUTCOMES_SQL = """
with d as (
    select game_url, arg_max(payload, (ingested_at_utc, username)) as payload from src_games group by game_url
), x as (
    select try_cast(payload->>'$.parsed_pgn.headers.WhiteElo' as bigint)
               - try_cast(payload->>'$.parsed_pgn.headers.BlackElo' as bigint) as d,
           case payload->>'$.parsed_pgn.result' when '1-0' then 1.0 when '0-1' then 0.0 when '1/2-1/2' then 0.5 end as s
    from d
)
select cast(floor(d / 100.0) * 100 as bigint) as band, count(*) as games, avg(s) as white_score,
       avg(1.0 / (1.0 + pow(10.0, -d / 400.0))) as expected_score
from x where d is not null and s is not null
group by 1
"""

RATING_HISTORY_SQL = """
with s as (
    select username, game_url, payload->>'$.time_class' as time_class, end_time_utc, case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side,
           cast(payload->>'$.white.rating' as bigint) as wr, cast(payload->>'$.black.rating' as bigint) as br
    from src_games where end_time_utc is not null
), r as (
    select username, game_url, time_class, end_time_utc, side,
           case when side = 'white' then wr else br end as rating,
           case when side = 'white' then br else wr end as opponent_rating
    from s where side is not null
)
select username, game_url, time_class, end_time_utc at time zone 'UTC' as end_time_utc, side, rating, opponent_rating,
       row_number() over w as game_number,
       rating - lag(rating) over w as rating_change
from r
window w as (partition by username, time_class order by end_time_utc, game_url)
"""

RATING_TREND_30D_SQL = f"""
with r as (
    select username, game_url, time_class, end_time_utc, rating,
           row_number() over (partition by username, time_class order by end_time_utc, game_url) as place
    from ({RATING_HISTORY_SQL}) where rating is not null
)
select a.username, a.game_url, a.time_class, a.end_time_utc, a.rating, count(*) as games_30d,
       a.rating - arg_min(b.rating, b.place) as rating_change_30d
from r a join r b on a.username = b.username and a.time_class is not distinct from b.time_class
    and b.place <= a.place and b.end_time_utc >= a.end_time_utc - interval 30 days
group by a.username, a.game_url, a.time_class, a.end_time_utc, a.rating
"""

PLAYER_STREAKS_SQL = """
with s as (
    select username, game_url, end_time_utc, payload->>'$.parsed_pgn.result' as res, case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side
    from src_games where end_time_utc is not null
), o as (
    select username, game_url, end_time_utc, case when side is null then null
                when (side = 'white' and res = '1-0') or (side = 'black' and res = '0-1') then 'win'
                when (side = 'white' and res = '0-1') or (side = 'black' and res = '1-0') then 'loss'
                when res = '1/2-1/2' then 'draw' end as outcome from s
), seq as (
    select *, row_number() over (partition by username order by end_time_utc, game_url) as n,
           row_number() over (partition by username, outcome order by end_time_utc, game_url) as k
    from o where outcome is not null
), runs as (
    select username, outcome, n - k as grp, count(*) as len, max(n) as last_n from seq group by username, outcome, n - k
), per as (
    select username, sum(len) as games,
           coalesce(max(len) filter (where outcome = 'win'), 0) as longest_win,
           coalesce(max(len) filter (where outcome = 'loss'), 0) as longest_loss,
           arg_max(case outcome when 'win' then len when 'loss' then -len else 0 end, last_n) as current_streak
    from runs group by username
)
select username, cast(games as bigint) as games, cast(longest_win as bigint) as longest_win,
       cast(longest_loss as bigint) as longest_loss, cast(current_streak as bigint) as current_streak
from per
"""


RATING_VOLATILITY_SQL = f"""
select username, time_class, count(*) as games, min(rating) as min_rating, max(rating) as max_rating,
       stddev_samp(cast(rating as double)) as rating_stddev, avg(cast(abs(rating_change) as double)) as mean_abs_change,
       max(abs(rating_change)) as largest_change
from ({RATING_HISTORY_SQL}) group by username, time_class
"""

_PLAYER_MOVES_SQL = """
with s as (
    select username, game_url, payload->>'$.time_class' as time_class, payload->>'$.time_control' as tc, payload,
           case when lower(payload->>'$.white.username') = lower(username) then 'white'
                when lower(payload->>'$.black.username') = lower(username) then 'black' end as side
    from src_games
), live as (
    select *, case when regexp_full_match(tc, '[0-9]+[+][0-9]+') then cast(split_part(tc, '+', 1) as bigint)
                   else cast(tc as bigint) end as base,
           case when regexp_full_match(tc, '[0-9]+[+][0-9]+') then cast(split_part(tc, '+', 2) as bigint)
                else 0 end as inc
    from s
    where time_class is not null and time_class <> 'daily' and side is not null
      and (regexp_full_match(tc, '[0-9]+') or regexp_full_match(tc, '[0-9]+[+][0-9]+'))
), r as (
    select username, game_url, time_class, base, inc, cast(e.key as int) as round,
           e.value->>('$.' || side || '.move') as move, e.value->>('$.' || side || '.clock') as clock
    from (select *, unnest(map_entries(cast(payload->'$.parsed_pgn.moves' as MAP(VARCHAR, JSON)))) as e from live)
), c as (
    select *, cast(split_part(clock, ':', 1) as bigint) * 3600 + cast(split_part(clock, ':', 2) as bigint) * 60
              + cast(split_part(clock, ':', 3) as decimal(18, 6)) as secs
    from r where clock is not null
)
select *, coalesce(lag(secs) over (partition by username, game_url order by round), base) + inc - secs as think
from c
"""

THINK_TIME_STATS_SQL = f"""
with m as ({_PLAYER_MOVES_SQL}),
ranked as (
    select username, time_class, cast(think as double) as t,
           row_number() over (partition by username, time_class order by think) as k,
           count(*) over (partition by username, time_class) as n
    from m
)
select username, time_class, count(*) as moves, avg(t) as mean_think,
       max(t) filter (where k = cast(ceil(n / 2.0) as bigint)) as median_think, max(t) as max_think
from ranked group by username, time_class
"""

TIME_TROUBLE_MOVES_SQL = f"""
select username, game_url, round, move, cast(secs as decimal(18, 6)) as remaining_seconds
from ({_PLAYER_MOVES_SQL}) where secs < base / 10.0
"""


CLOCK_ANOMALIES_SQL = """
with g as (
    select username, game_url, payload->>'$.time_control' as tc,
           cast(payload->'$.parsed_pgn.moves' as MAP(VARCHAR, JSON)) as m
    from src_games where json_type(payload->'$.parsed_pgn.moves') = 'OBJECT'
), r as (
    select username, game_url, tc, cast(e.key as int) as round,
           e.value->>'$.white.clock' as wc, e.value->>'$.black.clock' as bc
    from (select *, unnest(map_entries(m)) as e from g)
), s as (
    select *, max(round) over (partition by username, game_url) as last,
           case when regexp_full_match(tc, '[0-9]+[+][0-9]+') then cast(split_part(tc, '+', 2) as bigint) else 0 end
               as inc,
           regexp_full_match(tc, '[0-9]+') or regexp_full_match(tc, '[0-9]+[+][0-9]+') as live
    from r
), side_clocks as (
    select username, game_url, live, inc, round, 'w' as side,
           cast(split_part(wc, ':', 1) as bigint) * 3600 + cast(split_part(wc, ':', 2) as bigint) * 60
           + cast(split_part(wc, ':', 3) as decimal(18, 6)) as c from s where wc is not null
    union all
    select username, game_url, live, inc, round, 'b',
           cast(split_part(bc, ':', 1) as bigint) * 3600 + cast(split_part(bc, ':', 2) as bigint) * 60
           + cast(split_part(bc, ':', 3) as decimal(18, 6)) from s where bc is not null
), rises as (
    select username, game_url,
           count(*) filter (where live and c > prev + inc) as clock_rises
    from (select *, lag(c) over (partition by username, game_url, side order by round) as prev from side_clocks)
    group by username, game_url
), counts as (
    select username, game_url, count(*) filter (where wc is null) as missing_white_clock,
           count(*) filter (where bc is null and round <> last) as missing_black_mid,
           max(round) - count(*) as round_gaps
    from s group by username, game_url
)
select c.username, c.game_url, c.missing_white_clock, c.missing_black_mid, cast(c.round_gaps as bigint) as round_gaps,
       coalesce(r.clock_rises, 0) as clock_rises
from counts c left join rises r on r.username = c.username and r.game_url = c.game_url
where c.missing_white_clock > 0 or c.missing_black_mid > 0 or c.round_gaps > 0 or coalesce(r.clock_rises, 0) > 0
"""

DISTINCT_GAMES_SQL = """
with ranked as (
    select *, row_number() over (partition by game_url order by ingested_at_utc desc, username desc) as rn,
           count(distinct username) over (partition by game_url) as tracked_players,
           max(end_time_utc) over (partition by game_url) as last_end
    from src_games
)
select game_url, payload->>'$.uuid' as uuid, last_end at time zone 'UTC' as end_time_utc,
       payload->>'$.time_class' as time_class, payload->>'$.time_control' as time_control,
       payload->>'$.white.username' as white_username, payload->>'$.black.username' as black_username,
       payload->>'$.parsed_pgn.result' as result, tracked_players
from ranked where rn = 1
"""


# Jobs over a data folder.

def _games(spark, data_dir):
    return read_table(spark, data_dir, "src_games")


def player_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_results(_games(spark, data_dir))


def opening_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening_performance(_games(spark, data_dir))


def accuracy_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_summary(_games(spark, data_dir))


def tournament_participation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tournament_participation(_games(spark, data_dir))


def approx_distinct_opponents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_opponents(_games(spark, data_dir))


def distinct_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_games(_games(spark, data_dir))


def termination_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return termination_breakdown(_games(spark, data_dir))


def rating_gap_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_gap_outcomes(_games(spark, data_dir))


def longest_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_games(_games(spark, data_dir))


def head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_to_head(_games(spark, data_dir))


def rating_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_history(_games(spark, data_dir))


def rating_trend_30d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_trend(_games(spark, data_dir))


def player_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_streaks(_games(spark, data_dir))


def time_control_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_control_catalog(_games(spark, data_dir))


def think_time_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return think_time_stats(_games(spark, data_dir))


def think_time_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return think_time_quantiles(_games(spark, data_dir))


def time_trouble_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_trouble_moves(_games(spark, data_dir))


def think_time_by_phase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return think_time_by_phase(_games(spark, data_dir))


def rating_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_volatility(_games(spark, data_dir))


def clock_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_anomalies(_games(spark, data_dir))
