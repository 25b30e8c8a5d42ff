"""Late and changed games against a plain re-reading of the responses; revised sessions (players and games are made up)."""

import json
import os
from datetime import datetime, timedelta

import pytest

from rookline.plans.revisions import session_revisions
from rookline.plans.standings import rating_percentiles
from rookline.plans.warehouse import Warehouse, reconcile_landed_games_job, session_revisions_job
from rookline.plans.sessions import online_sessions_job
from rookline.sources.tables import read_table
from tests.builders import epoch, game_payload, game_responses_df, games_df, months_body, roster_df, ts

T1, T2, T3 = ts("2024-06-01 00:00:00"), ts("2024-06-02 00:00:00"), ts("2024-06-03 00:00:00")
END = epoch("2024-05-01 12:00:00")


def body(*games):
    return months_body({"2024/05": list(games)})


def game(url, end=END, **more):
    return {"url": url, "end_time": end, **more}


def reconciled(rows):
    return {(r.username, r.game_url): (r.change, r.ingested_at_utc, r.payload) for r in rows.collect()}


def test_late_games_are_added_and_later_changes_taken_over(spark, tmp_path):
    roster = roster_df(spark, [(" alice ", None, "Alice"), ("bob", None, None)])
    landed = games_df(spark, [
        ("alice", "same", ts("2024-05-01 12:00:00"), T1, f'{{ "url":"same",  "n": 1.0, "end_time":{END} }}'),
        ("alice", "changed", ts("2024-05-01 12:00:00"), T1, json.dumps(game("changed"))),
        ("alice", "newer", ts("2024-05-01 12:00:00"), T3, json.dumps(game("newer"))),
        ("alice", "blank", None, T1, None), ("gone", "changed", None, T1, "no json")])
    responses = game_responses_df(spark, [
        ("alice", T2, body(game("same", n=1), game("changed", accuracies={"white": 9}), game("newer", n=2),
                           game("blank"), game("late", END - 10**6), game("late", END - 10**6, n="last"),
                           game("future", epoch("2024-06-02 00:00:01")), game("", n=1), {"n": "no url"}), None),
        ("alice", T1, body(game("late", n="older"), game("untimed", "soon")), None),
        ("alice", T2, None, None), ("bob", T2, body(game("failed")), "HTTP 500"), ("gone", T2, body(game("changed")), None)])
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    warehouse.landing["games"].replace(landed)
    rows = reconciled(warehouse.reconcile(roster, responses))
    assert {url: change for (_, url), (change, *_) in rows.items() if url != "changed"} == {
        "same": "kept", "newer": "kept", "blank": "replaced", "late": "added", "untimed": "added"}
    assert rows["alice", "changed"][:2] == ("replaced", T2) and rows["gone", "changed"] == ("kept", T1, "no json")
    assert json.loads(rows["alice", "late"][2])["n"] == "last"
    parts = warehouse.landing["games"].parts()
    assert {change for change, *_ in reconciled(warehouse.reconcile(roster, responses)).values()} == {"kept"}
    assert warehouse.landing["games"].parts() == parts


def test_of_responses_of_one_moment_the_greatest_body_counts(spark, tmp_path):
    responses = [("alice", T2, body(game("g", n=n)), None) for n in (2, 3, 1)]
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    rows = reconciled(warehouse.reconcile(roster_df(spark, [("alice", None, None)]), game_responses_df(spark, responses * 2)))
    assert [json.loads(payload)["n"] for *_, payload in rows.values()] == [3]


def brute_force(roster, landed, responses):
    """Key -> (change, ingested_at_utc, parsed payload), reading every response in order."""
    names = {r.username.strip() for r in roster}
    newest = {}
    for r in sorted((r for r in responses if r.body and r.transport_error is None and r.username in names),
                    key=lambda r: (r.fetched_at, r.body.encode())):
        for month in (json.loads(r.body).get("months") or {}).values():
            for g in (month or {}).get("games") or []:
                end = g.get("end_time")
                if g.get("url") and not (isinstance(end, (int, float)) and
                                         datetime(1970, 1, 1) + timedelta(seconds=end) > r.fetched_at):
                    newest[r.username, g["url"]] = (r.fetched_at, g)
    out = {(r.username, r.game_url): ("kept", r.ingested_at_utc, r.payload and json.loads(r.payload)) for r in landed}
    for key, (at, g) in newest.items():
        if key not in out:
            out[key] = ("added", at, g)
        elif at > out[key][1] and g != out[key][2]:
            out[key] = ("replaced", at, g)
    return out


def test_reconciled_games_equal_a_plain_reading_of_all_responses(spark, sf001):
    tables = [read_table(spark, sf001, name).collect() for name in ("roster", "src_games", "game_responses")]
    got = {key: (change, at, payload and json.loads(payload))
           for key, (change, at, payload) in reconciled(reconcile_landed_games_job(spark, sf001)).items()}
    assert got == brute_force(*tables)
    assert {change for change, *_ in got.values()} == {"added", "replaced", "kept"}


def test_revisions_lead_from_the_old_sessions_to_the_new(spark):
    schema = "username string, session_start_dt timestamp, session_end_dt timestamp, session_id int"
    before = spark.createDataFrame([("a", T1, T2, 1), ("a", T2, T3, 2), ("b", T2, T3, 1)], schema)
    after = spark.createDataFrame([("a", T1, T3, 1), ("b", T1, T3, 1), ("c", T1, T2, 1)], schema)
    assert sorted(map(tuple, session_revisions(before, after).collect()), key=str) == sorted([
        ("a", T1, T2, T3), ("a", T2, T3, None), ("b", T1, None, T3), ("b", T2, T3, None), ("c", T1, None, T2)], key=str)
    assert session_revisions(before, before.withColumn("session_id", before.session_id + 1)).isEmpty()


def test_a_cycle_revises_sessions_of_the_landing_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = session_revisions_job(spark, folder).collect()
    old = {(r.username, r.session_start_dt): r.session_end_dt for r in online_sessions_job(spark, folder).collect()}
    assert rows and all(old.get((r.username, r.session_start_dt)) == r.old_end_dt != r.new_end_dt for r in rows)


def test_percentiles_rank_tracked_players_in_the_whole_field(spark):
    def rated(n, end, white, black, ratings, time_class="blitz"):
        payload = json.loads(game_payload(f"g{n}", time_class, "180", epoch(end), {}, white=white, black=black))
        payload["white"]["rating"], payload["black"]["rating"] = ratings
        return "alice", f"g{n}", ts(end), ts(end), json.dumps(payload)

    rows = rating_percentiles(games_df(spark, [
        rated(1, "2024-01-01 00:00:00", "Alice", "bob", (900, 1500)),
        rated(2, "2024-01-02 00:00:00", "carol", "ALICE", (1250, 1250)),    # alice's latest rating, shared with carol
        rated(3, "2024-01-03 00:00:00", "dan", " ", (800, 2000)), rated(4, "2024-01-04 00:00:00", "eve", "bob", (None, 700)),
        rated(5, "2024-01-01 00:00:00", "alice", "", (1000, 5), "rapid")])).collect()
    assert sorted(map(tuple, rows)) == [("alice", "blitz", 1250, 4, 1, pytest.approx(2 / 3)), ("alice", "rapid", 1000, 1, 1, None)]
