"""Fixed schemas of the landing tables, the saved responses and the JSON payloads.

Payload schemas read every leaf as text: a JSON number, boolean or object then
arrives as its JSON text, and the typed projections cast it explicitly.  This
matches text extraction of JSON (a quoted "1500" still reads as 1500) and keeps
one parse per payload.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _struct(*names: str, dtype=S) -> T.StructType:
    return T.StructType([T.StructField(n, dtype) for n in names])


# Landing poll logs: player, archives, player_stats, games_to_move, tournaments.
POLL_LOG = T.StructType([
    T.StructField("method", S, False),
    T.StructField("username", S, False),
    T.StructField("ingested_at_utc", TS, False),
    T.StructField("payload", S),
    T.StructField("error", S),
])

# Landed games, unique on (username, game_url).
GAMES = T.StructType([
    T.StructField("username", S, False),
    T.StructField("player_name", S),
    T.StructField("game_url", S, False),
    T.StructField("end_time_utc", TS),
    T.StructField("ingested_at_utc", TS, False),
    T.StructField("payload", S),
    T.StructField("error", S),
])

ROSTER = T.StructType([
    T.StructField("username", S),
    T.StructField("online_platform", S),
    T.StructField("player_name", S),
])

# Saved responses of the five poll methods.
POLL_RESPONSES = T.StructType([
    T.StructField("method", S),
    T.StructField("username", S),
    T.StructField("fetched_at", TS),
    T.StructField("body", S),
    T.StructField("transport_error", S),
])

# Saved responses of the monthly game-archive endpoint.
GAME_RESPONSES = T.StructType([
    T.StructField("username", S),
    T.StructField("fetched_at", TS),
    T.StructField("body", S),
    T.StructField("transport_error", S),
])

FEED_KEYS = T.StructType([
    T.StructField("run_key", S),
    T.StructField("requested_at", TS),
])

# The five poll methods and the landing log each one appends to.
POLL_METHODS = {
    "get_player": "player",
    "get_archives": "archives",
    "get_player_stats": "player_stats",
    "get_games_to_move": "games_to_move",
    "get_tournaments": "tournaments",
}

# One move of one side, and the round map keyed by round number as text.
SIDE_MOVE = _struct("move", "clock")
ROUND = T.StructType([T.StructField("white", SIDE_MOVE), T.StructField("black", SIDE_MOVE)])
MOVES_MAP = T.MapType(S, ROUND)

GAME_SIDE = _struct("username", "rating", "result", "@id", "uuid")

PGN_HEADERS = _struct("Event", "Termination", "CurrentPosition", "White", "Black",
                      "WhiteElo", "BlackElo", "StartTime", "Result")

# Game JSON as landed in src_games.payload.  ``moves`` stays JSON text here and
# is parsed into MOVES_MAP only by the jobs that open the rounds.  The two epoch
# fields are variants so a JSON number can be told from a quoted one.
GAME_PAYLOAD = T.StructType([
    T.StructField("url", S), T.StructField("uuid", S), T.StructField("time_class", S),
    T.StructField("eco", S), T.StructField("fen", S), T.StructField("tcn", S),
    T.StructField("rated", S), T.StructField("rules", S), T.StructField("time_control", S),
    T.StructField("initial_setup", S), T.StructField("tournament", S),
    T.StructField("start_time", T.VariantType()), T.StructField("end_time", T.VariantType()),
    T.StructField("accuracies", _struct("white", "black")),
    T.StructField("white", GAME_SIDE), T.StructField("black", GAME_SIDE),
    T.StructField("parsed_pgn", T.StructType([
        T.StructField("result", S),
        T.StructField("headers", PGN_HEADERS),
        T.StructField("moves", S),
    ])),
])

# The part of a game's JSON that tells who played when.
GAME_TIMES_PAYLOAD = T.StructType([
    *_struct("uuid", "time_class", "time_control"), T.StructField("start_time", T.VariantType()),
    T.StructField("parsed_pgn", T.StructType([
        T.StructField("headers", _struct("White", "Black", "StartTime")), T.StructField("moves", S)])),
])

# Profile JSON of a get_player poll.
PLAYER_PAYLOAD = _struct("player_id", "@id", "url", "name", "username", "title",
                         "followers", "country", "last_online", "joined", "status",
                         "is_streamer", "verified", "league", "avatar",
                         "streaming_platforms")

ARCHIVES_PAYLOAD = T.StructType([T.StructField("archives", T.ArrayType(S))])

# A monthly-archive response: months keyed by "YYYY/MM", each with a games list.
# Each listed game stays a whole variant, so it lands as the object returned.
GAME_RESPONSE_BODY = T.StructType([
    T.StructField("months", T.MapType(S, T.StructType([
        T.StructField("games", T.ArrayType(T.VariantType()))]))),
])
