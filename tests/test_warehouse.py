"""The warehouse cycle: what it writes, what a repeat changes, and what a stop leaves (all data made up)."""

import pytest

from rookline.plans.build import QualityCheckError
from rookline.plans.warehouse import Warehouse, ingest_audit, replay_landing
from rookline.sources.schemas import FEED_KEYS, GAME_RESPONSES, POLL_RESPONSES
from rookline.sources.tables import StoredTable
from rookline.streaming.cycle import keep_current
from tests.builders import (epoch, game_responses_df, games_df, live_game_row, months_body, poll_responses_df, polls_df,
                            roster_df, ts)

T1, T2, T3 = ts("2024-06-01 00:00:00"), ts("2024-06-02 00:00:00"), ts("2024-06-03 00:00:00")
END = epoch("2024-05-01 12:00:00")


def listing(*games):
    return months_body({"2024/05": [{"url": url, "end_time": end, "time_class": "blitz"} for url, end in games]})


@pytest.fixture
def roster(spark):
    return roster_df(spark, [("alice", None, "Alice"), ("bob", None, None)])


@pytest.fixture
def polls(spark):
    return poll_responses_df(spark, [
        ("get_player", "alice", T1, "{}", None), ("get_player", "alice", T2, '{"last_online": 1}', None),
        ("get_player", "bob", T2, None, "timeout"), ("get_player_stats", "bob", T2, '{"error": "Not Found"}', None)])


@pytest.fixture
def responses(spark):
    return game_responses_df(spark, [("alice", T2, listing(("new", END + 5), ("late", END - 5)), None),
                                     ("bob", T2, None, "HTTP 500"), ("bob", T3, listing(("b", END)), None)])


def seeded(spark, root):
    warehouse = Warehouse(spark, str(root))
    landed = [("alice", "old", ts("2024-05-01 12:00:00"), T1, "{}"), live_game_row()]
    # The log holds the run at T1 already, and an exact repeat of its row.
    warehouse.take_over(games_df(spark, landed), polls_df(spark, [("alice", T1, "{}", None)] * 2),
                        polls_df(spark, [], method="get_archives"), spark.createDataFrame([], FEED_KEYS))
    return warehouse


def state(warehouse):
    return {name: table.parts() for name, table in
            {**warehouse.landing, "keys": warehouse.feed_keys, "builds": warehouse.builds}.items()}


def test_a_failed_check_marks_the_build_and_keeps_the_tables(spark, tmp_path):
    warehouse = seeded(spark, tmp_path / "w")   # the repeated poll repeats a snapshot's id
    with pytest.raises(QualityCheckError):
        warehouse.build(strict=True)
    assert [(r.failed_checks, r.status) for r in warehouse.builds.read().collect()] == [(1, "failed")]
    assert warehouse.build()["player_snapshot"].count() == 2


def test_replay_starts_from_empty_tables_and_repeats(spark, tmp_path, roster, polls, responses):
    warehouse = seeded(spark, tmp_path / "w")
    report = [sorted(map(tuple, replay_landing(warehouse, roster, polls, responses).collect())) for _ in range(2)]
    assert report[0] == report[1] == [
        ("archives", 0, 0, 0, None, None), ("games", 3, 2, 0, T2, T3), ("games_to_move", 0, 0, 0, None, None),
        ("player", 4, 2, 1, T1, T2), ("player_stats", 2, 2, 1, T2, T2), ("tournaments", 0, 0, 0, None, None)]


def test_audit_tells_all_four_outcomes(spark, roster):
    before = games_df(spark, [("alice", "kept", ts("2024-05-01 12:00:00"), T1, "{}"), ("alice", "again", None, T1, "{}")])
    after = games_df(spark, [("alice", "kept", ts("2024-05-01 12:00:00"), T1, "{}"), ("alice", "again", None, T2, "{}"),
                             ("alice", "new", None, T2, "{}")])
    body = listing(("kept", END), ("again", "soon"), ("new", END + 9), ("late", END - 9))
    rows = ingest_audit(roster, game_responses_df(spark, [("alice", T2, body, None), ("alice", T3, body, None)]), before, after)
    assert sorted((r.game_url, r.outcome, r.responses) for r in rows.collect()) == [
        ("again", "replaced", 2), ("kept", "unchanged", 2), ("late", "missed", 2), ("new", "inserted", 2)]


def test_a_stopped_write_leaves_the_old_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "n bigint")
    assert table.read().count() == 0
    table.replace(spark.range(3).withColumnRenamed("id", "n"))
    table.append(spark.range(2).withColumnRenamed("id", "n"))
    broken = spark.range(4).selectExpr("if(id = 3, raise_error('stopped for the test'), id) as n")
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped for the test"):
            write(broken)
        assert table.read().count() == 5
    # The table may be replaced by rows that are computed from it.
    assert table.replace(table.read().where("n > 0")).count() == table.read().count() == 3


def test_responses_start_a_cycle_as_they_are_saved(spark, tmp_path, roster, polls, responses):
    warehouse = seeded(spark, tmp_path / "w")
    folders = str(tmp_path / "polls"), str(tmp_path / "games")
    spark.createDataFrame([], POLL_RESPONSES).write.parquet(folders[0])
    spark.createDataFrame([], GAME_RESPONSES).write.parquet(folders[1])

    def run():
        keep_current(spark, warehouse.root, roster, *folders, until_done=True)
        return state(warehouse)

    polls.write.mode("append").parquet(folders[0])
    responses.write.mode("append").parquet(folders[1])
    first = run()
    assert warehouse.landing["games"].read().count() == 4
    assert run() == first
