"""Worked examples: one player, a live game, a daily game, profile polls and sessions."""

import pytest
from rookline.plans.players import game_archives, player_current, player_logins, player_snapshot
from rookline.plans.sessions import online_sessions
from tests.builders import ( daily_game_row, epoch, games_df, live_game_row, polls_df,
                            ts)


def clock(seconds):
    return f"0:{seconds // 60:02}:{seconds % 60:02}"


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def snapshot_polls(spark):
    def prof(last_online):
        return '{"player_id": 7, "@id": "x", "url": "u", "name": "Alice", "followers": 3, ' \
               '"country": "https://example.test/country/SE", "last_online": %d, "joined": 1, ' \
               '"status": "basic", "is_streamer": false, "verified": true, "league": "Wood", ' \
               '"streaming_platforms": []}' % epoch(last_online)
    return polls_df(spark, [
        ("alice", ts("2024-03-01 12:00:00"), prof("2024-03-01 11:00:00"), None),
        ("alice", ts("2024-03-02 00:05:00"), prof("2024-03-01 11:00:00"), None),
        ("alice", ts("2024-03-02 00:15:00"), prof("2024-03-02 00:10:10"), None),
        ("alice", ts("2024-03-02 00:20:00"), None, "not_found: gone"),
    ])


def test_snapshots_current_and_logins(spark):
    games = games_df(spark, [live_game_row(), daily_game_row()])
    snap = player_snapshot(snapshot_polls(spark), games)
    got = {r.ingested_dt: r for r in snap.collect()}
    assert got[ts("2024-03-01 12:00:00")].last_online_dt == ts("2024-03-01 11:00:00")
    assert got[ts("2024-03-02 00:05:00")].last_online_dt == ts("2024-03-02 00:00:10")
    assert got[ts("2024-03-02 00:15:00")].last_online_dt == ts("2024-03-02 00:10:10")
    assert got[ts("2024-03-02 00:20:00")].last_online_dt == ts("2024-03-02 00:00:10")
    assert got[ts("2024-03-01 12:00:00")].country == "SE"
    assert [r.ingested_dt for r in snap.collect() if r.flag_latest_snapshot] == [ts("2024-03-02 00:20:00")]
    cur = player_current(snap).collect()
    assert len(cur) == 1 and cur[0].name is None and cur[0].last_online_dt == ts("2024-03-02 00:00:10")
    assert len(player_current(snap).columns) == 16
    assert len(player_logins(snap).collect()) == 3
    skip = player_snapshot(snapshot_polls(spark), games, skip_errors=True).collect()
    assert [r.ingested_dt for r in skip if r.flag_latest_snapshot] == [ts("2024-03-02 00:15:00")]


def test_point_inside_long_game_splits_unless_merged(spark):
    rows = [("g", "alice", ts("2024-03-01 10:00:00"), ts("2024-03-01 11:00:00")),
            ("p1", "alice", ts("2024-03-01 10:01:00"), ts("2024-03-01 10:01:00")),
            ("p2", "alice", ts("2024-03-01 10:30:00"), ts("2024-03-01 10:30:00"))]
    act = spark.createDataFrame(rows, "id string, username string, start_dt timestamp, end_dt timestamp")
    empty = act.limit(0)
    plain = sorted((r.session_start_dt, r.session_end_dt) for r in online_sessions(empty, act).collect())
    assert plain == [(ts("2024-03-01 09:59:00"), ts("2024-03-01 11:01:00")),
                     (ts("2024-03-01 10:29:00"), ts("2024-03-01 10:31:00"))]
    merged = [(r.session_start_dt, r.session_end_dt) for r in
              online_sessions(empty, act, merge_overlaps=True).collect()]
    assert merged == [(ts("2024-03-01 09:59:00"), ts("2024-03-01 11:01:00"))]


def test_archives_latest_success_and_prefer_failed(spark):
    good = '{"archives": ["https://example.test/player/alice/games/2024/09", ' \
           '"https://example.test/player/alice/games/2024/10"]}'
    polls = polls_df(spark, [("alice", ts("2024-10-02 00:00:00"), None, "boom"),
                             ("alice", ts("2024-10-03 00:00:00"), good, None)], method="get_archives")
    rows = game_archives(polls).collect()
    assert len(rows) == 2
    flagged = [str(r.archive_month) for r in rows if r.flag_most_recent_archive]
    assert flagged == ["2024-10-01"]
    assert game_archives(polls, prefer_failed=True).collect() == []


def test_login_keeps_least_snapshot_id(spark):
    from rookline.functions.scalars import surrogate_key
    from pyspark.sql import functions as F
    games = games_df(spark, [live_game_row()])
    snap = player_snapshot(snapshot_polls(spark), games)
    logins = {r.start_dt: r.id for r in player_logins(snap).collect()}
    both = [r.id for r in snap.collect() if r.last_online_dt == ts("2024-03-02 00:00:10")]
    assert len(both) == 2 and logins[ts("2024-03-02 00:00:10")] == min(both)
    expected = snap.select(surrogate_key("username", "ingested_dt").alias("k"), "id").where(F.col("k") != F.col("id"))
    assert expected.count() == 0
