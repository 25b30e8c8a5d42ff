"""An opening explorer: every line of moves that several games share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.plans.analytics import BLACK_WINS, DRAW, WHITE_WINS, distinct_game_rows
from rookline.plans.games import round_array
from rookline.sources.tables import read_table

#: Lines of up to this many moves are counted for all games; longer ones only where games still agree.
SHORT = 8


def move_texts(moves_json: Column) -> Column:
    """White's and Black's moves of rounds 1, 2, 3 and so on, up to the first one missing or empty."""
    rounds = F.filter(round_array(moves_json), lambda x: x["round"] >= 1)
    texts = F.flatten(F.transform(rounds, lambda x, i: F.when(
        x["round"] == i + 1, F.array(x["white_move"], x["black_move"])).otherwise(F.array(F.lit(None), F.lit(None)))))
    gap = F.array_position(F.transform(texts, lambda t: F.coalesce(t == "", F.lit(True))), True)
    return F.when(gap > 0, F.slice(texts, F.lit(1), (gap - 1).cast("int"))).otherwise(texts)


def opening_tree(src_games: DataFrame) -> DataFrame:
    """Lines shared by at least two chess games, with their results; a line may be as long as a game.

    To write out all lines of all games would take the square of a game's length.  So games first compare their
    openings of 8, 16, 32, ... moves, by hash: a game that shares 16 moves but not 32 can only share lines of under 32,
    and only these are written out and counted.  A chance agreement of hashes adds lines to count, never to the result."""
    games = distinct_game_rows(src_games, rules=F.col("g.rules"), result=F.col("g.parsed_pgn.result"),
                               moves=move_texts(F.col("g.parsed_pgn.moves"))).where(F.col("rules") == "chess")
    games = games.where(F.size("moves") > 0).select("game_url", "result", "moves")
    doubled = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size("moves") / SHORT)).cast("int")),
                          lambda k: (SHORT * F.pow(F.lit(2), k)).cast("int"))
    marks = games.where(F.size("moves") >= SHORT).select("game_url", F.explode(doubled).alias("n"), "moves").select(
        "game_url", "n", F.xxhash64(F.slice("moves", F.lit(1), F.col("n"))).alias("opening"))
    shared = marks.groupBy("n", "opening").agg(F.count(F.lit(1)).alias("games")).where(F.col("games") > 1)
    reach = marks.join(shared, on=["n", "opening"], how="left_semi").groupBy("game_url").agg(F.max("n").alias("n"))
    depth = F.least(F.size("moves"), F.coalesce(2 * F.col("n"), F.lit(SHORT)) - 1)
    lines = games.join(reach, on="game_url", how="left").select("result", F.explode(F.transform(
        F.sequence(F.lit(1), depth), lambda n: F.struct(
            F.array_join(F.slice("moves", F.lit(1), n), " ").alias("line"), n.alias("ply")))).alias("l"))

    def ended(result):
        return F.count_if(F.col("result") == result)

    return lines.groupBy("l.line", "l.ply").agg(
        F.count(F.lit(1)).alias("games"), ended(WHITE_WINS).alias("white_wins"), ended(DRAW).alias("draws"),
        ended(BLACK_WINS).alias("black_wins")).where(F.col("games") > 1)


# Reference SQL (DuckDB): every line of every game, counted.

OPENING_TREE_SQL = """
with latest as (
    select payload from src_games
    qualify row_number() over (partition by game_url order by ingested_at_utc desc, username desc) = 1
), games as (
    select row_number() over () as id, payload->>'$.parsed_pgn.result' as result,
           map_entries(cast(cast(payload->'$.parsed_pgn.moves' as json) as MAP(VARCHAR, JSON))) as rounds
    from latest where payload->>'$.rules' = 'chess'
), moves as (
    select id, result, 2 * cast(e.key as int) - 1 as ply, e.value->>'$.white.move' as move
    from (select id, result, unnest(rounds) as e from games)
    union all
    select id, result, 2 * cast(e.key as int), e.value->>'$.black.move' from (select id, result, unnest(rounds) as e from games)
), unbroken as (
    select *, row_number() over (partition by id order by ply) as n from moves where move <> ''
), lines as (
    select result, ply, string_agg(move, ' ') over (partition by id order by ply) as line from unbroken where n = ply
)
select line, ply, count(*) as games, count(*) filter (where result = '1-0') as white_wins,
       count(*) filter (where result = '1/2-1/2') as draws, count(*) filter (where result = '0-1') as black_wins
from lines group by all having count(*) > 1
"""


def opening_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening_tree(read_table(spark, data_dir, "src_games"))
