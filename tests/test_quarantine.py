"""Rows that cannot be typed are named and left out of the build (all rows are made up, some broken on purpose)."""

import json

import pytest

from rookline.plans.quarantine import build_without_bad_rows, field_report, judge_rows
from tests.builders import LIVE_MOVES, games_df, live_game_row, polls_df, ts

T1 = ts("2024-06-01 00:00:00")


def bad_fields(rows, log):
    return [r.bad_fields for r in judge_rows(rows, log).collect()]


def game(**parsed):
    return {"parsed_pgn": parsed}


@pytest.mark.parametrize("payload, bad", [
    (None, []), ("", ["payload"]), ("no json", ["payload"]), ("[1]", ["payload"]), (" {}", []),
    ({"accuracies": {"white": 91.5, "black": "88"}, "start_time": "1.7e9"}, []),
    ({"accuracies": {"white": "high", "black": None}, "start_time": [1]}, ["accuracies.white", "start_time"]),
    ({"accuracies": "none", "parsed_pgn": 7}, []),
    (game(headers={"WhiteElo": "1500", "BlackElo": 1480, "StartTime": "23:59:30"}, moves=LIVE_MOVES), []),
    (game(headers={"WhiteElo": "?", "BlackElo": 1480.5, "StartTime": "24:00:00"}), ["WhiteElo", "BlackElo", "StartTime"]),
    (game(headers={"WhiteElo": 2**63, "BlackElo": str(2**63), "StartTime": 5}), ["WhiteElo", "BlackElo", "StartTime"]),
    (game(moves=[]), ["moves"]), (game(moves={}), []),
    (game(moves={"1": {"white": {"clock": "soon"}}, "one": {}}), ["moves"]),
    (game(moves={"1": {"white": {"clock": "100:00:59.25"}, "black": None}, "2": 5}), []),
    (game(moves={"1": {"white": {"clock": "0:01:00"}}, "2": {"black": {"clock": "0:60"}}}), ["clock"]),
    (game(moves={"1": {"white": {"clock": {}}}}), ["clock"]), (game(moves={"1": {"white": {"clock": 5}}, "2": 5}), ["clock"]),
    (game(moves={"1": {"white": "e4", "black": {"clock": ["0:01:00"]}}}), ["clock"]),
])
def test_games_name_their_bad_fields(spark, payload, bad):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    assert bad_fields(games_df(spark, [("alice", "g", T1, T1, text)]), "games") == [bad]


def test_polls_name_their_bad_fields(spark):
    polls = [{"followers": "12", "joined": 5, "last_online": None, "is_streamer": True},
             {"followers": 1.5, "joined": "May", "last_online": {}, "is_streamer": "true", "verified": 0}]
    rows = polls_df(spark, [("alice", T1, json.dumps(p), None) for p in polls])
    assert bad_fields(rows.coalesce(1), "player") == [[], ["followers", "joined", "last_online", "is_streamer", "verified"]]
    lists = [["https://example.test/games/2024/01"], [], {}, ["games/2024/13"], [None], None]
    rows = polls_df(spark, [("alice", T1, json.dumps({"archives": a}), None) for a in lists], method="get_archives")
    assert bad_fields(rows.coalesce(1), "archives") == [[], [], ["archives"], ["archives"], ["archives"], []]
    assert [tuple(r) for r in field_report(judge_rows(rows, "archives"), "archives").collect()] == [
        ("archives", "payload", 6, 0), ("archives", "archives", 5, 3)]


def test_the_report_reads_stored_findings(spark, tmp_path, capsys):
    games = games_df(spark, [live_game_row()])
    polls = polls_df(spark, [("alice", T1, '{"followers": 3}', None)])
    _, report = build_without_bad_rows(games, polls, polls_df(spark, [], method="get_archives"), str(tmp_path / "m"))
    report.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "parse_json" not in plan
