"""Streaming jobs: a stop and restart from the checkpoint equals the batch job (made-up data)."""

import json
import os

from rookline.plans.ingest import capture_polls, ingest_games, new_games_feed
from rookline.sources.schemas import FEED_KEYS, GAME_RESPONSES, POLL_RESPONSES
from rookline.streaming import sessions
from rookline.streaming.capture import capture_polls_stream
from rookline.streaming.feed import new_games_feed_stream
from rookline.streaming.ingest import ingest_batch, ingest_games_stream, init_landed, read_landed
from rookline.streaming.sessions import online_sessions_stream, sessions_for
from tests.builders import (daily_game_row, epoch, games_df, live_game_row, months_body, polls_df, roster_df, ts)


def write_file(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def rows(df, cols):
    return sorted(df.select(*cols).collect(), key=lambda r: tuple(str(x) for x in r))


def test_capture_stream_resumes_and_equals_batch(spark, tmp_path):
    t1, t2 = ts("2024-06-27 00:35:00"), ts("2024-06-27 00:40:00")
    part1 = [("get_player", "a", t1, '{"name": "A"}', None), ("get_archives", "a", t1, None, "timeout")]
    # The second file completes run t1 for player b and opens run t2.
    part2 = [("get_player", "b", t1, '{"error": "Not Found"}', None), ("get_player", "a", t2, '{"name": "A2"}', None)]
    roster = roster_df(spark, [("a", None, None), ("b", None, None)])
    src = str(tmp_path / "responses")
    work = str(tmp_path / "job")
    write_file(spark.createDataFrame(part1, POLL_RESPONSES), src)
    capture_polls_stream(spark, src, roster, work)
    write_file(spark.createDataFrame(part2, POLL_RESPONSES), src)
    out = capture_polls_stream(spark, src, roster, work)
    batch = capture_polls(roster, spark.createDataFrame(part1 + part2, POLL_RESPONSES), buckets=2)
    cols = ["method", "username", "ingested_at_utc", "payload", "error"]
    assert rows(out, cols) == rows(batch, cols)
    assert out.count() == 6


def responses(spark):
    m = epoch("2024-06-01 12:00:00")
    bodies = [months_body({"2024/06": [{"url": f"g{i}", "end_time": m + 10 * i},
                                       {"url": "dup", "end_time": m + i, "v": i}]}) for i in range(1, 5)]
    return [("alice", ts(f"2024-06-0{i + 1} 00:00:00"), b, None) for i, b in enumerate(bodies, start=1)]


def test_ingest_stream_resumes_and_equals_batch(spark, tmp_path):
    base = games_df(spark, [("alice", "old", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), "{}")])
    roster = roster_df(spark, [("alice", None, None)])
    resp = responses(spark)
    src, work = str(tmp_path / "responses"), str(tmp_path / "job")
    for r in resp[:2]:
        write_file(spark.createDataFrame([r], GAME_RESPONSES), src)
    ingest_games_stream(spark, src, roster, base, work, buckets=4)
    for r in resp[2:]:
        write_file(spark.createDataFrame([r], GAME_RESPONSES), src)
    out = ingest_games_stream(spark, src, roster, base, work, buckets=4)
    batch = ingest_games(base, spark.createDataFrame(resp, GAME_RESPONSES), roster).table
    cols = ["username", "game_url", "end_time_utc", "ingested_at_utc", "payload"]
    assert rows(out, cols) == rows(batch, cols)


def test_replayed_ingest_batch_changes_nothing(spark, tmp_path):
    base = games_df(spark, [("alice", "old", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), "{}")])
    roster = roster_df(spark, [("alice", None, None)])
    landed = str(tmp_path / "landed")
    init_landed(base, landed, 4)
    batch = spark.createDataFrame(responses(spark), GAME_RESPONSES)
    ingest_batch(roster, landed, str(tmp_path / "stage"), 4, batch, 0)
    cols = ["username", "game_url", "end_time_utc", "ingested_at_utc", "payload"]
    once = rows(read_landed(spark, landed), cols)
    ingest_batch(roster, landed, str(tmp_path / "stage"), 4, batch, 0)
    assert rows(read_landed(spark, landed), cols) == once


def test_feed_stream_never_repeats_a_key(spark, tmp_path):
    base = games_df(spark, [("alice", "old", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), "{}")])
    roster = roster_df(spark, [("alice", None, None)])
    resp = responses(spark)
    resp.append(("alice", ts("2024-06-09 00:00:00"), resp[-1][2], None))
    keys = spark.createDataFrame([], FEED_KEYS)
    src, work = str(tmp_path / "responses"), str(tmp_path / "job")
    for r in resp[:3]:
        write_file(spark.createDataFrame([r], GAME_RESPONSES), src)
    new_games_feed_stream(spark, src, roster, base, keys, work)
    for r in resp[3:]:
        write_file(spark.createDataFrame([r], GAME_RESPONSES), src)
    out = new_games_feed_stream(spark, src, roster, base, keys, work)
    batch = new_games_feed(roster, base, spark.createDataFrame(resp, GAME_RESPONSES), keys)
    cols = ["run_key", "username", "fetched_at", "new_count", "max_end"]
    assert rows(out, cols) == rows(batch, cols)
    assert out.select("run_key").distinct().count() == out.count()


def test_sessions_stream_renumbers_after_late_rows(spark, tmp_path):
    games = [live_game_row(), daily_game_row()]
    polls = [("alice", ts("2024-03-01 12:00:00"), '{"last_online": %d}' % epoch("2024-03-01 11:00:00"), None),
             ("alice", ts("2024-03-06 12:00:00"), '{"last_online": %d}' % epoch("2024-03-06 11:00:00"), None)]
    pdir, gdir, work = str(tmp_path / "polls"), str(tmp_path / "games"), str(tmp_path / "job")
    # The later poll lands first; the earlier poll and the games arrive late.
    write_file(polls_df(spark, polls[1:]), pdir)
    write_file(games_df(spark, games[1:]), gdir)
    online_sessions_stream(spark, pdir, gdir, work, buckets=4)
    write_file(polls_df(spark, polls[:1]), pdir)
    write_file(games_df(spark, games[:1]), gdir)
    out = online_sessions_stream(spark, pdir, gdir, work, buckets=4)
    batch = sessions_for(polls_df(spark, polls), games_df(spark, games))
    cols = ["id", "username", "session_id", "session_start_dt", "session_end_dt", "session_duration_seconds"]
    assert rows(out, cols) == rows(batch, cols)
    assert out.count() == 5


def test_sessions_stream_parses_each_game_once(spark, tmp_path, monkeypatch):
    parsed, game_times = [], sessions.game_times
    monkeypatch.setattr(sessions, "game_times", lambda games: parsed.append(games.count()) or game_times(games))
    pdir, gdir, work = str(tmp_path / "polls"), str(tmp_path / "games"), str(tmp_path / "job")
    write_file(polls_df(spark, []), pdir)
    for game in (daily_game_row(), live_game_row()):
        write_file(games_df(spark, [game]), gdir)
        online_sessions_stream(spark, pdir, gdir, work, buckets=4)
    assert [n for n in parsed if n] == [1, 1]


def test_ingest_stream_writes_new_rows_only(spark, tmp_path):
    base = games_df(spark, [("alice", f"old{i}", ts("2024-06-01 12:00:00"), ts("2024-06-01 13:00:00"), "{}")
                            for i in range(20)])
    landed = str(tmp_path / "landed")
    init_landed(base, landed, 4)
    before = {p for p in (tmp_path / "landed").rglob("*.parquet") if p.is_file()}
    batch = spark.createDataFrame(responses(spark)[:1], GAME_RESPONSES)
    ingest_batch(roster_df(spark, [("alice", None, None)]), landed, str(tmp_path / "stage"), 4, batch, 0)
    after = {p for p in (tmp_path / "landed").rglob("*.parquet") if p.is_file()}
    assert before < after
    assert spark.read.parquet(*map(str, after - before)).count() == 2
    assert read_landed(spark, landed).count() == 22
