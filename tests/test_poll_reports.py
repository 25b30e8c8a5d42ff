"""Statistics, deadlines, tournaments and shared openings on small made-up inputs."""

import json
import random
from collections import Counter

from rookline.plans.openings import opening_tree
from rookline.plans.poll_reports import move_deadlines, player_stats_history, tournament_placements
from tests.builders import game_payload, games_df, polls_df, ts

T1, T2, T3 = ts("2024-06-01 00:00:00"), ts("2024-06-02 00:00:00"), ts("2024-06-03 00:00:00")


def test_any_category_with_a_record_gives_a_history(spark):
    def stats(rating):
        return json.dumps({"chess_on_the_moon": {"last": {"rating": rating, "rd": 50, "date": 60}, "record": {"win": 1}},
                           "puzzles": {"best": 3}, "fide": 0})
    polls = polls_df(spark, [("a", T1, stats(1500), None), ("a", T2, stats(None), None), ("a", T3, stats(1490), None),
                             ("b", T1, "[]", None), ("b", T2, None, "timeout")], method="get_player_stats")
    rows = player_stats_history(polls).orderBy("ingested_at_utc").collect()
    assert [(r.username, r.category, r.rating, r.wins, r.losses, r.rating_change) for r in rows] == [
        ("a", "chess_on_the_moon", 1500, 1, None, None), ("a", "chess_on_the_moon", None, 1, None, None),
        ("a", "chess_on_the_moon", 1490, 1, None, None)]
    assert rows[0].rated_dt == ts("1970-01-01 00:01:00")


def test_deadlines_come_from_the_latest_answered_poll(spark):
    def waiting(*games):
        return json.dumps({"games": games})
    due = {"url": "g", "move_by": 1717286400}
    polls = polls_df(spark, [
        ("a", T1, waiting({"url": "old"}), None), ("a", T2, waiting({"url": "g", "move_by": 5}, due, {"url": "h", "move_by": 0}, {}), None),
        ("a", T3, None, "timeout"), ("b", T1, "{}", None)], method="get_games_to_move")
    rows = move_deadlines(polls).orderBy("game_url").collect()
    assert [(r.game_url, r.move_by, r.seconds_left, r.draw_offer) for r in rows] == [
        ("g", ts("2024-06-02 00:00:00"), 0, None), ("h", None, None, None)]


def test_tournaments_keep_their_first_sight_and_latest_values(spark):
    def finished(*placements):
        return json.dumps({"finished": [{"url": "t", "placement": p} for p in placements]})
    polls = polls_df(spark, [("a", T1, finished(9), None), ("a", T2, finished(4, 3), None), ("a", T3, '{"finished": null}', None)],
                     method="get_tournaments")
    assert [(r.tournament_url, r.placement, r.first_seen) for r in tournament_placements(polls).collect()] == [("t", 3, T1)]


def test_opening_tree_equals_counting_every_line(spark):
    # Made-up games that branch off each other at any depth, some equal to the end, some with a gap.
    r = random.Random(5)
    games = []
    for _ in range(60):
        stem = r.choice(games)[:r.randint(0, 90)] if games else []
        games.append(stem + [r.choice("abc") for _ in range(r.randint(0, 40))])
    games += games[:3]
    results = [r.choice(["1-0", "0-1", "1/2-1/2", "*"]) for _ in games]
    rows = []
    for i, (moves, result) in enumerate(zip(games, results)):
        rounds = {str(k // 2 + 1): {"white": {"move": moves[k]}, **({"black": {"move": moves[k + 1]}} if k + 1 < len(moves) else {})}
                  for k in range(0, len(moves), 2)}
        rounds["500"] = {"white": {"move": "after a gap"}}
        rows.append(("alice", f"u{i}", T1, T1, game_payload(f"u{i}", "blitz", "60", 1, rounds, result=result)))
    lines = Counter((" ".join(m[:n]), n) for m in games for n in range(1, len(m) + 1))
    won = Counter((" ".join(m[:n]), n) for m, x in zip(games, results) if x == "1-0" for n in range(1, len(m) + 1))
    expected = {(line, n, count, won[line, n]) for (line, n), count in lines.items() if count > 1}
    got = [(x.line, x.ply, x.games, x.white_wins) for x in opening_tree(games_df(spark, rows)).collect()]
    assert len(got) == len(expected) and set(got) == expected
