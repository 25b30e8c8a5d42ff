"""Small hand-built landing rows for tests (players, games and polls are made up)."""

import json
from datetime import datetime, timezone

from rookline.sources.schemas import GAME_RESPONSES, GAMES, POLL_LOG, POLL_RESPONSES, ROSTER


def ts(text):
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM:SS[.f]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt)


def epoch(text):
    return int(ts(text).replace(tzinfo=timezone.utc).timestamp())


def game_payload(url, time_class, time_control, end, moves, white="alice", black="bob", start_time=None,
                 pgn_start=None, result="1-0", **extra):
    headers = {"White": white, "Black": black, "WhiteElo": "1500", "BlackElo": "1480", "Event": "Live Chess",
               "Termination": f"{white} won by resignation", "CurrentPosition": "8/8/8/8/8/8/8/8 w - - 0 1"}
    if pgn_start:
        headers["StartTime"] = pgn_start
    p = {"url": url, "uuid": url.rsplit("/", 1)[-1], "time_class": time_class, "time_control": time_control,
         "rated": True, "end_time": end, "rules": "chess",
         "white": {"username": white, "rating": 1500, "result": "win"},
         "black": {"username": black, "rating": 1480, "result": "resigned"},
         "parsed_pgn": {"result": result, "headers": headers, "moves": moves}}
    if start_time is not None:
        p["start_time"] = start_time
    p.update(extra)
    return json.dumps(p)


def games_df(spark, rows):
    """rows: (username, game_url, end_time_utc, ingested_at_utc, payload)."""
    data = [(u, None, url, end, ing, payload, None) for (u, url, end, ing, payload) in rows]
    return spark.createDataFrame(data, GAMES)


def polls_df(spark, rows, method="get_player"):
    """rows: (username, ingested_at_utc, payload or None, error or None)."""
    return spark.createDataFrame([(method, u, t, p, e) for (u, t, p, e) in rows], POLL_LOG)


def roster_df(spark, rows):
    return spark.createDataFrame(rows, ROSTER)


def game_responses_df(spark, rows):
    """rows: (username, fetched_at, body or None, transport_error or None)."""
    return spark.createDataFrame(rows, GAME_RESPONSES)


def poll_responses_df(spark, rows):
    return spark.createDataFrame(rows, POLL_RESPONSES)


def months_body(games_by_month):
    return json.dumps({"months": {k: {"games": v} for k, v in games_by_month.items()}})


# The worked live game: alice (White) against bob, 180+2, ending 2024-03-02 00:00:10.
LIVE_MOVES = {
    "1": {"white": {"move": "e4", "clock": "0:03:00"}, "black": {"move": "e5", "clock": "0:02:58.5"}},
    "2": {"white": {"move": "Nf3", "clock": "0:02:52"}, "black": {"move": "Nc6", "clock": "0:02:55.5"}},
    "3": {"white": {"move": "Bb5", "clock": "0:02:50"}},
}
LIVE_URL = "https://example.test/game/1"

# The worked daily game: alice is Black, 1/86400, ending 2024-03-05 12:00:00.
DAILY_MOVES = {
    "1": {"white": {"move": "d4", "clock": "1:00:00"}, "black": {"move": "d5", "clock": "2:00:00"}},
    "2": {"white": {"move": "c4", "clock": "0:30:00"}},
}
DAILY_URL = "https://example.test/game/daily/2"


def live_game_row(end="2024-03-02 00:00:10"):
    payload = game_payload(LIVE_URL, "blitz", "180+2", epoch(end.split(".")[0]), LIVE_MOVES,
                           white="alice", black="bob", pgn_start="23:59:30")
    return ("alice", LIVE_URL, ts(end), ts("2024-03-02 00:30:00"), payload)


def daily_game_row():
    payload = game_payload(DAILY_URL, "daily", "1/86400", epoch("2024-03-05 12:00:00"), DAILY_MOVES,
                           white="carol", black="alice", start_time=epoch("2024-03-01 08:00:00"))
    return ("alice", DAILY_URL, ts("2024-03-05 12:00:00"), ts("2024-03-05 12:30:00"), payload)
