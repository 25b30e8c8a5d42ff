"""Roster validation, poll capture and the incremental game ingest (all data made up)."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rookline.plans.ingest import (capture_polls, game_landing_rows, high_water_marks, ingest_games, new_games_feed,
                                   validate_roster)
from rookline.sources.schemas import FEED_KEYS
from tests.builders import epoch, game_responses_df, games_df, months_body, poll_responses_df, roster_df, ts


def test_validate_roster_cleans_fields(spark):
    out = validate_roster(roster_df(spark, [(" bob ", " LiChess ", ""), ("\tann ", None, " Ann B "),
                                            ("ann", "", None)])).collect()
    assert [tuple(r) for r in out] == [("bob", "lichess", None), ("ann", "chesscom", "Ann B"),
                                       ("ann", "chesscom", None)]


@pytest.mark.parametrize("row", [("  ", "chesscom", "x"), (None, None, None), ("bob", "x", None)])
def test_validate_roster_fails_on_bad_rows(spark, row):
    with pytest.raises(Exception):
        validate_roster(roster_df(spark, [("ok", None, None), row])).collect()


def test_capture_classifies_responses(spark):
    t = ts("2024-06-27 00:35:00")
    responses = poll_responses_df(spark, [
        ("get_player", "a", t, '{"error": "Not Found"}', None),
        ("get_player", "b", t, '{"code": 0, "message": "gone"}', None),
        ("get_player", "c", t, '{"message": "ok"}', None),
        ("get_player", "d", t, None, "timeout after 30s"),
        ("get_player", "stranger", t, '{"x": 1}', None),
        ("get_player", "a", t, '{"error": "Not Found"}', None),
    ])
    roster = roster_df(spark, [(u, None, None) for u in ["a", "b", "c", "d", "e"]])
    got = {r.username: (r.payload, r.error) for r in capture_polls(roster, responses, buckets=3).collect()}
    assert got == {"a": (None, "not_found: Not Found"), "b": (None, "not_found: gone"),
                   "c": ('{"message": "ok"}', None), "d": (None, "timeout after 30s"), "e": (None, None)}


def test_capture_never_collects_response_bodies(spark):
    responses = poll_responses_df(spark, [("get_player", "a", ts("2024-06-27 00:35:00"), '{"x": 1}', None)])
    plan = capture_polls(roster_df(spark, [("a", None, None)]), responses)._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" in plan and not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftOuter" in line]


def game(url, end, **kw):
    return {"url": url, "end_time": end, "time_class": "blitz", **kw}


def test_landing_rows_drop_missing_url_and_type_end_time(spark):
    body = months_body({"2024/06": [game("u1", 100), {"end_time": 5}, game("", 7), game("u2", "17")],
                        "2024/05": None})
    resp = game_responses_df(spark, [("alice", ts("2024-06-30 00:00:00"), body, None)])
    rows = game_landing_rows(roster_df(spark, [("alice", None, "Alice")]), resp).collect()
    got = {r.game_url: r for r in rows}
    assert sorted(got) == ["u1", "u2"]
    assert got["u1"].end_time_utc == ts("1970-01-01 00:01:40") and got["u2"].end_time_utc is None
    assert got["u1"].player_name == "Alice" and json.loads(got["u1"].payload)["url"] == "u1"


def test_ingest_upsert_marks_and_replay(spark):
    mark_end = ts("2024-06-01 12:00:00")
    base = games_df(spark, [("alice", "old", mark_end, ts("2024-06-01 13:00:00"), '{"url": "old"}'),
                            ("bob", "shared", mark_end, ts("2024-06-01 13:00:00"), '{"url": "shared"}')])
    m = epoch("2024-06-01 12:00:00")
    first = months_body({"2024/06": [game("at_mark", m), game("next", m + 1), game("dup", m + 5, v=1),
                                     game("dup", m + 5, v=2), game("shared", m + 9), game("late", m - 99)]})
    second = months_body({"2024/06": [game("again", m + 3), game("newer", m + 20)]})
    resp = game_responses_df(spark, [("alice", ts("2024-06-02 00:00:00"), first, None),
                                     ("alice", ts("2024-06-03 00:00:00"), second, None),
                                     ("alice", ts("2024-06-04 00:00:00"), None, "HTTP 500")])
    roster = roster_df(spark, [("alice", None, None), ("bob", None, None)])
    result = ingest_games(base, resp, roster)
    got = {(r.username, r.game_url): r for r in result.table.collect()}
    # 'again' ends before the mark left by the first fetch, so only 'newer' lands from the second.
    assert sorted(k[1] for k in got if k[0] == "alice") == ["dup", "newer", "next", "old", "shared"]
    assert json.loads(got[("alice", "dup")].payload)["v"] == 2
    assert ("bob", "shared") in got
    assert result.submitted.count() == 5
    replay = ingest_games(result.table, resp, roster).table
    key = ["username", "game_url", "end_time_utc", "payload"]
    assert sorted(replay.select(*key).collect()) == sorted(result.table.select(*key).collect())


def test_split_ingest_equals_one_shot(spark):
    m = epoch("2024-06-01 12:00:00")
    base = games_df(spark, [("alice", "old", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), '{}')])
    bodies = [months_body({"2024/06": [game(f"g{i}", m + 10 * i), game("dup", m + i)]}) for i in range(1, 4)]
    rows = [("alice", ts(f"2024-06-0{i + 1} 00:00:00"), b, None) for i, b in enumerate(bodies, start=1)]
    roster = roster_df(spark, [("alice", None, None)])
    one_shot = ingest_games(base, game_responses_df(spark, rows), roster).table
    step = base
    for r in rows:
        step = ingest_games(step, game_responses_df(spark, [r]), roster).table.checkpoint()
    key = ["username", "game_url", "end_time_utc", "ingested_at_utc", "payload"]
    assert sorted(one_shot.select(*key).collect()) == sorted(step.select(*key).collect())


def step_by_step(landed, responses):
    """The ingest as its rules say it, one response after the other: landed maps urls to end times (seconds)."""
    submitted = 0
    for fetched, games in sorted(responses, key=lambda r: r[0]):
        mark = max((e for e in landed.values() if e is not None), default=None)
        for url, end in games:
            if end is None or mark is None or mark + 1 <= end <= fetched:
                landed[url] = end
                submitted += 1
    return landed, submitted


@pytest.mark.parametrize("seed", range(3))
def test_marks_follow_every_replacement(spark, seed):
    # Made-up listings in which games change or lose their end time, end after the fetch or between two seconds.
    r = random.Random(seed)
    base, rows, expected, total = [], [], {}, 0
    for player in (f"p{i}" for i in range(60)):
        landed = {f"g{r.randint(0, 5)}": r.choice([None, 10, 12, 14.5]) for _ in range(r.randint(0, 3))}
        responses = []
        for k in range(r.randint(1, 5)):
            games = [(f"g{r.randint(0, 9)}", r.choice([None, *range(8, 40), 15.5, 16.25])) for _ in range(r.randint(0, 4))]
            responses.append((20 + 4 * k, games))
        base += [(player, url, end and ts("1970-01-01 00:00:00") + timedelta(seconds=end), ts("1970-01-01 00:00:00"), "{}")
                 for url, end in landed.items()]
        rows += [(player, ts(f"1970-01-01 00:00:{at}"), months_body({"1970/01": [
            game(url, "unknown" if end is None else end) for url, end in games]}), None) for at, games in responses]
        after, n = step_by_step(dict(landed), responses)
        expected.update({(player, url): end for url, end in after.items()})
        total += n
    result = ingest_games(games_df(spark, base), game_responses_df(spark, rows),
                          roster_df(spark, [(f"p{i}", None, None) for i in range(60)]))
    got = {(x.username, x.game_url): x.end_time_utc and (x.end_time_utc - ts("1970-01-01 00:00:00")).total_seconds()
           for x in result.table.collect()}
    assert got == expected
    assert result.submitted.count() == total


def test_number_of_jobs_does_not_depend_on_fetches(spark):
    def jobs(fetches):
        group = f"ingest of {fetches}"
        rows = [("alice", ts(f"2024-06-02 00:00:{i:02}"), months_body({"2024/06": [game(f"g{i}", 100 + i)]}), None)
                for i in range(fetches)]
        spark.sparkContext.setJobGroup(group, group)
        assert ingest_games(games_df(spark, []), game_responses_df(spark, rows),
                            roster_df(spark, [("alice", None, None)])).table.count() == fetches
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    # Adaptive execution may add or save a job or two.
    assert jobs(12) <= jobs(2) + 3


def test_backfill_subset_leaves_others_untouched(spark):
    m = epoch("2024-06-01 12:00:00")
    base = games_df(spark, [])
    body = months_body({"2024/06": [game("x", m)]})
    resp = game_responses_df(spark, [("alice", ts("2024-06-02 00:00:00"), body, None),
                                     ("bob", ts("2024-06-02 00:00:00"), body, None)])
    roster = roster_df(spark, [("alice", None, None), ("bob", None, None)])
    out = ingest_games(base, resp, roster, usernames=["bob", "nobody"]).table.collect()
    assert [r.username for r in out] == ["bob"]


def test_marks_and_feed(spark):
    games = games_df(spark, [("alice", "a", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), "{}"),
                             ("alice", "b", None, ts("2024-06-01 13:00:00"), "{}")])
    marks = high_water_marks(games).collect()
    assert [(r.mark, r.fetch_from) for r in marks] == [(ts("2024-06-01 12:00:00"), ts("2024-06-01 12:00:01"))]
    m = epoch("2024-06-01 12:00:00")
    body = months_body({"2024/06": [game("a", m), game("c", m + 1), {"end_time": "soon"}]})
    resp = game_responses_df(spark, [("alice", ts("2024-06-02 00:00:00"), body, None),
                                     ("alice", ts("2024-06-03 00:00:00"), body, None)])
    roster = roster_df(spark, [("alice", None, None)])
    keys = spark.createDataFrame([], FEED_KEYS)
    feed = new_games_feed(roster, games, resp, keys).collect()
    assert [(r.run_key, r.new_count, r.fetched_at) for r in feed] == [
        ("chesscom_games:alice:2024-06-01T12:00:01+00:00", 2, ts("2024-06-02 00:00:00"))]
    seen = spark.createDataFrame([(feed[0].run_key, ts("2024-06-02 00:00:00"))], FEED_KEYS)
    assert new_games_feed(roster, games, resp, seen).collect() == []


def test_roster_check_survives_a_bare_count(spark):
    with pytest.raises(Exception):
        validate_roster(roster_df(spark, [("ok", None, None), (" ", None, None)])).count()


def test_generic_upsert_last_write_wins_and_replaces_nulls(spark):
    from rookline.operators.relational import upsert
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    batch = spark.createDataFrame([("a", 5, None, 1), ("a", 6, None, 2), ("c", 7, "z", 1)],
                                  "k string, v int, w string, o int")
    out = sorted(tuple(r) for r in upsert(target, batch, ["k"], ["o"]).collect())
    assert out == [("a", 6, None), ("b", 2, "y"), ("c", 7, "z")]


def test_ingest_summary_counts(spark):
    from rookline.plans.ingest import ingest_summary
    m = epoch("2024-06-01 12:00:00")
    base = games_df(spark, [("alice", "old", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), "{}")])
    body = months_body({"2024/06": [game("new", m + 5), game("stale", m - 5), game("new", m + 5)]})
    resp = game_responses_df(spark, [
        ("alice", ts("2024-06-02 00:00:00"), body, None),
        ("alice", ts("2024-06-02 00:00:00"), body, None),     # an exact repeat of the row above
        ("bob", ts("2024-06-02 00:00:00"), months_body({}), None),
        ("bob", ts("2024-06-03 00:00:00"), None, "HTTP 502"),
        ("stranger", ts("2024-06-02 00:00:00"), body, None),
    ])
    roster = roster_df(spark, [("alice", None, None), (" bob", None, None), ("carol", None, None)])
    r = ingest_summary(roster, resp, ingest_games(base, resp, roster)).first()
    # Three roster players; two alice responses list games, of which the first submits 'new' twice and the repeat finds
    # it landed; one fetch failed.
    assert tuple(r) == (3, 2, 2, 1)


def test_ingest_never_collects_listed_games_to_join_marks(spark):
    """Payloads of one response outgrow the row that lists them, so only stored sizes tell that they are large."""
    end = epoch("2024-06-01 12:00:00")
    noise = random.Random(1)
    games = [game(f"u{i}", end + i, note=f"{noise.getrandbits(4000):x}") for i in range(200)]
    resp = game_responses_df(spark, [("alice", ts("2024-06-30 00:00:00"), months_body({"2024/06": games}), None)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        submitted = ingest_games(games_df(spark, []), resp, roster_df(spark, [("alice", None, None)])).submitted
        plan = submitted._jdf.queryExecution().executedPlan().toString()
        assert "BuildRight" in plan and "BuildLeft" not in plan
        assert submitted.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
