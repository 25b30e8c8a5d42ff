"""Reports on small hand-built histories (all players and games are made up)."""

from decimal import Decimal

from rookline.plans.analytics import head_to_head, rating_trend
from rookline.plans.sessions import monthly_player_report, session_gap_distribution
from tests.builders import epoch, game_payload, games_df, ts


def game(n, end, rating=1500, result="1-0", time_class="blitz"):
    url = f"https://example.test/game/{n}"
    payload = game_payload(url, time_class, "180", epoch(end), {}, result=result,
                           white="alice")
    return "alice", url, ts(end), ts(end), payload.replace('"rating": 1500', f'"rating": {rating}')


def test_rating_trend_window_is_inclusive_and_ordered_by_url_within_a_moment(spark):
    games = games_df(spark, [game(1, "2024-01-01 00:00:00", 1400), game(2, "2024-01-31 00:00:00", 1450),
                             game(3, "2024-01-31 00:00:00", 1460), game(4, "2024-01-31 00:00:01", 1430),
                             game(5, "2024-06-01 00:00:00", 1500)])
    rows = {r["game_url"][-1]: (r["games_30d"], r["rating_change_30d"]) for r in rating_trend(games).collect()}
    assert rows == {"1": (1, 0), "2": (2, 50), "3": (3, 60), "4": (3, -20), "5": (1, 0)}


def test_session_gaps_start_at_the_greatest_end_so_far(spark):
    sessions = spark.createDataFrame(
        [("a", ts("2024-01-01 00:00:00"), ts("2024-01-01 05:00:00")),
         ("a", ts("2024-01-01 01:00:00"), ts("2024-01-01 02:00:00")),
         ("a", ts("2024-01-01 05:11:59"), ts("2024-01-01 05:12:00")),
         ("a", ts("2024-01-03 05:12:00"), ts("2024-01-03 05:12:00")),
         ("b", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))],
        "username string, session_start_dt timestamp, session_end_dt timestamp")
    assert [tuple(r) for r in session_gap_distribution(sessions).orderBy("idle_minutes").collect()] == [
        (11, 1, 0.5), (2880, 1, 1.0)]


def test_monthly_report_joins_results_and_time_online(spark):
    games = games_df(spark, [game(1, "2024-01-31 23:59:59"), game(2, "2024-02-01 00:00:00", result="0-1"),
                             game(3, "2024-02-02 00:00:00", result="1/2-1/2"), game(4, "2024-02-03 00:00:00", result="*")])
    daily = spark.createDataFrame([("alice", ts("2024-02-01 00:00:00").date(), Decimal(60)),
                                   ("alice", ts("2024-02-09 00:00:00").date(), Decimal(30)),
                                   ("carol", ts("2024-03-01 00:00:00").date(), Decimal(5)),
                                   ("carol", ts("2024-04-01 00:00:00").date(), Decimal(0))],
                                  "username string, day date, online_seconds decimal(18,6)")
    rows = sorted((r["username"], str(r["month"]), *r[2:6], float(r[6]), r[7])
                  for r in monthly_player_report(games, daily).collect())
    assert rows == [("alice", "2024-01-01", 1, 1, 0, 0, 0.0, 0), ("alice", "2024-02-01", 2, 0, 1, 1, 90.0, 2),
                    ("carol", "2024-03-01", 0, 0, 0, 0, 5.0, 1)]


def test_head_to_head_needs_both_sides_and_allows_other_holders(spark):
    def held(user, url, white, black, result="1-0"):
        payload = game_payload(url, "blitz", "60", 1, {}, white=white, black=black, result=result)
        return user, url, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), payload

    rows = [held(user, "u1", "Bob", "alice") for user in ("alice", "bob", "carol")]
    rows += [held(user, "u2", "alice", "stranger") for user in ("alice", "bob")]
    rows += [held(user, "u3", "alice", "bob", "1/2-1/2") for user in ("alice", "bob")]
    assert [tuple(r)[:6] for r in head_to_head(games_df(spark, rows)).collect()] == [("alice", "bob", 2, 0, 1, 1)]
