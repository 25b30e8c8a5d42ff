"""The warehouse as stored tables, and one cycle that brings all of them up to date.

Under one root folder lie the landing area (landed games, five poll logs, requested feed keys), the ten models, and
what is known about each run: how polls ended, what each ingest landed, and which builds passed their checks.  Every
step can be repeated after a stop: polls are logged once per run, feed keys once, games are upserted, and models are
built again whenever the landing area is newer than they are.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.operators.relational import upsert
from rookline.plans.build import BUILDS, MODELS, build_models, row_counts
from rookline.plans.ingest import (IngestResult, capture_polls, game_landing_rows, ingest_games, ingest_summary,
                                   new_games_feed, poll_run_report)
from rookline.plans.revisions import GAME_KEY, game_changes, session_revisions
from rookline.plans.sessions import landed_sessions
from rookline.session import new_work_dir
from rookline.sources.schemas import FEED_KEYS, GAMES, POLL_LOG, POLL_METHODS
from rookline.sources.tables import StoredTable, materialize, read_table

LANDING = {"games": GAMES, **{log: POLL_LOG for log in POLL_METHODS.values()}}
INGESTS = "players_seen bigint, players_ingested bigint, games_upserted bigint, fetch_errors bigint"
POLL_RUNS = ("method string, ingested_at_utc timestamp, log_name string, players_seen bigint, ok bigint, "
             "not_found bigint, failed bigint, empty bigint")


class Warehouse:
    """The stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.landing = {name: self._table("landing", name, schema) for name, schema in LANDING.items()}
        self.feed_keys = self._table("landing", "feed_keys", FEED_KEYS)
        self.poll_runs = self._table("runs", "polls", POLL_RUNS)
        self.ingests = self._table("runs", "ingests", INGESTS)
        self.builds = self._table("models", "builds", BUILDS)

    def _table(self, area: str, name: str, schema=None) -> StoredTable:
        return StoredTable(self.spark, os.path.join(self.root, area, name), schema)

    def reset_landing(self) -> None:
        """Empty the six landing tables, whatever they hold; their columns stay."""
        for table in self.landing.values():
            table.clear()

    def take_over(self, src_games: DataFrame, player_polls: DataFrame, archive_polls: DataFrame,
                  feed_keys: DataFrame) -> None:
        """Start from landing tables kept elsewhere, row for row."""
        self.landing["games"].replace(src_games)
        self.landing["player"].replace(player_polls)
        self.landing["archives"].replace(archive_polls)
        self.feed_keys.replace(feed_keys)

    def capture(self, roster: DataFrame, poll_responses: DataFrame) -> DataFrame:
        """Append saved poll runs to the logs of their methods; returns the rows appended.

        A run whose time is already in its log is left out, so nothing is logged twice.  How each run ended is
        recorded, from the rows as they were written."""
        logged = reduce(DataFrame.unionByName, (
            self.landing[log].read().select(F.lit(method).alias("method"), F.col("ingested_at_utc").alias("fetched_at"))
            for method, log in POLL_METHODS.items())).distinct()
        fresh = poll_responses.where(F.col("method").isin(*POLL_METHODS)).join(
            logged, on=["method", "fetched_at"], how="left_anti")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Stored once, so that five logs are filled from one capture.
        captured = materialize(capture_polls(roster, fresh, buckets), new_work_dir(self.spark, "captured-polls"))
        if captured.isEmpty():
            return captured
        rows = [self.landing[log].append(captured.where(F.col("method") == method))
                for method, log in POLL_METHODS.items()]
        appended = reduce(DataFrame.unionByName, rows)
        self.poll_runs.append(poll_run_report(appended))
        return appended

    def request_games(self, roster: DataFrame, game_responses: DataFrame, landed: DataFrame | None = None) -> DataFrame:
        """Change records of players with new games, measured against the games landed so far.

        Their keys join those already requested, so a repeated key is never given again.  ``landed`` stands in for the
        stored games."""
        landed = self.landing["games"].read() if landed is None else landed
        feed = materialize(new_games_feed(roster, landed, game_responses, self.feed_keys.read()),
                           new_work_dir(self.spark, "feed"))
        if not feed.isEmpty():
            self.feed_keys.append(feed.select("run_key", F.col("fetched_at").alias("requested_at")))
        return feed

    def ingest(self, roster: DataFrame, game_responses: DataFrame, usernames: list[str] | None = None,
               landed: DataFrame | None = None) -> DataFrame:
        """Land new games, write the landed table back and return it.

        If no row is new or differs, the table stays as it is.  ``landed`` stands in for the stored games of before."""
        games = self.landing["games"]
        before = games.read() if landed is None else landed
        result = ingest_games(before, game_responses, roster, usernames=usernames)
        self.ingests.append(ingest_summary(roster, game_responses, result))
        if landed is None and not self._changes(result, before):
            return before
        return games.replace(result.table)

    @staticmethod
    def _changes(result: IngestResult, before: DataFrame) -> bool:
        new, old = result.upserted.alias("new"), before.alias("old")
        values = [c for c in GAMES.fieldNames() if c not in ("username", "game_url")]
        same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ("username", "game_url")] + [
            F.struct(*(f"new.{c}" for c in values)).eqNullSafe(F.struct(*(f"old.{c}" for c in values)))]
        return not new.join(old, on=same, how="left_anti").isEmpty()

    def reconcile(self, roster: DataFrame, game_responses: DataFrame, landed: DataFrame | None = None) -> DataFrame:
        """Add late games and take over later changes, whatever the marks say; write the landed table back.

        Returns all landed games, each with its ``change``: 'added', 'replaced' or 'kept'.  If nothing changed, the table
        stays as it is.  ``landed`` stands in for the stored games of before."""
        games = self.landing["games"]
        before = games.read() if landed is None else landed
        changes = materialize(game_changes(before, roster, game_responses), new_work_dir(self.spark, "changed-games"))
        if landed is None and changes.isEmpty():
            return before.withColumn("change", F.lit("kept"))
        after = games.replace(upsert(before, changes, GAME_KEY, ["ingested_at_utc"]))
        return after.join(changes.select(*GAME_KEY, "change"), on=GAME_KEY, how="left").select(
            *GAMES.fieldNames(), F.coalesce("change", F.lit("kept")).alias("change"))

    def build(self, strict: bool = False) -> dict[str, DataFrame]:
        """The ten models of the landing area as it stands, built and checked unless they have been already."""
        sources = [self.landing[name] for name in ("games", "player", "archives")]
        landed = ";".join(",".join(table.parts()) for table in sources)
        if not self.builds.read().where(F.col("landed") == landed).isEmpty():
            return {name: self._table("models", name).read() for name in MODELS}
        return build_models(*(table.read() for table in sources), out_root=os.path.join(self.root, "models"),
                            landed=landed, strict=strict)

    def update(self, roster: DataFrame, poll_responses: DataFrame, game_responses: DataFrame) -> dict[str, DataFrame]:
        """One full cycle: log polls, record feed keys, land games, build and check the models."""
        self.capture(roster, poll_responses)
        self.request_games(roster, game_responses)
        self.ingest(roster, game_responses)
        return self.build()

    def landing_report(self) -> DataFrame:
        """Rows, players, errors and the time span of each landing table, also of empty ones."""
        return reduce(DataFrame.unionByName, (
            table.read().agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("username").alias("players"),
                             F.count("error").alias("error_rows"), F.min("ingested_at_utc").alias("first_ingested"),
                             F.max("ingested_at_utc").alias("last_ingested"))
            .select(F.lit(name).alias("table_name"), "*") for name, table in self.landing.items()))


def replay_landing(warehouse: Warehouse, roster: DataFrame, poll_responses: DataFrame,
                   game_responses: DataFrame) -> DataFrame:
    """Refill a lost landing area from the saved responses alone and report its tables.

    All six tables start empty, so a player has no mark at first and every listed game lands."""
    warehouse.reset_landing()
    warehouse.capture(roster, poll_responses)
    warehouse.ingest(roster, game_responses)
    return warehouse.landing_report()


def ingest_audit(roster: DataFrame, game_responses: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What an ingest did with every listed game: inserted, replaced, left unchanged, or missed as too late.

    ``before`` and ``after`` are the landed games around the ingest.  One row for each player and game, however often
    it was listed."""
    key = ["username", "game_url"]
    listed = game_landing_rows(roster, game_responses).groupBy(*key).agg(
        F.max("end_time_utc").alias("end_time_utc"), F.countDistinct("ingested_at_utc").alias("responses"))
    both = listed.join(before.select(*key, F.col("ingested_at_utc").alias("was")), on=key, how="left").join(
        after.select(*key, F.col("ingested_at_utc").alias("is")), on=key, how="left")
    outcome = (F.when(F.col("is").isNull(), "missed").when(F.col("was").isNull(), "inserted")
               .when(F.col("was") == F.col("is"), "unchanged").otherwise("replaced"))
    return both.select(*key, outcome.alias("outcome"), "end_time_utc", "responses")


# Jobs over a data folder.  Each works on a warehouse under `root`, a new folder if none is given.

def _opened(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_work_dir(spark, "warehouse"))


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def warehouse_update_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take over the given landing tables and run one cycle over the saved responses.

    Returns the rows of each landing table and model before and after; models have none before."""
    warehouse = _opened(spark, root)
    warehouse.take_over(*_read(spark, data_dir, "src_games", "player_polls", "archive_polls", "feed_keys"))
    tables = {**warehouse.landing, "feed_keys": warehouse.feed_keys}

    def counts(column):
        return reduce(DataFrame.unionByName, (
            table.read().agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
            for name, table in tables.items()))

    before = counts("rows_before")
    models = warehouse.update(*_read(spark, data_dir, "roster", "poll_responses", "game_responses"))
    after = counts("row_count").unionByName(row_counts(models).withColumnRenamed("model", "table_name"))
    return after.join(before, on="table_name", how="left").select("table_name", "rows_before", "row_count")


def replay_landing_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The landing tables refilled from the saved responses, with their sizes."""
    return replay_landing(_opened(spark, root), *_read(spark, data_dir, "roster", "poll_responses", "game_responses"))


def reconcile_landed_games_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The landed games, brought up to date with all saved responses and written back."""
    roster, landed, responses = _read(spark, data_dir, "roster", "src_games", "game_responses")
    return _opened(spark, root).reconcile(roster, responses, landed)


def session_revisions_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What landing the saved polls and games does to the online sessions."""
    warehouse = _opened(spark, root)
    warehouse.take_over(*_read(spark, data_dir, "src_games", "player_polls", "archive_polls", "feed_keys"))
    roster, polls, responses = _read(spark, data_dir, "roster", "poll_responses", "game_responses")

    def sessions():
        return landed_sessions(warehouse.landing["games"].read(), warehouse.landing["player"].read())

    before = sessions()
    warehouse.capture(roster, polls)
    warehouse.ingest(roster, responses)
    return session_revisions(before, sessions())


def ingest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every game in the saved responses."""
    roster, landed, responses = _read(spark, data_dir, "roster", "src_games", "game_responses")
    return ingest_audit(roster, responses, landed, ingest_games(landed, responses, roster).table)


def ingest_games_job(spark: SparkSession, data_dir: str, usernames: list[str] | None = None,
                     root: str | None = None) -> DataFrame:
    """The landed games after the saved responses were ingested and the table was written back."""
    roster, landed, responses = _read(spark, data_dir, "roster", "src_games", "game_responses")
    return _opened(spark, root).ingest(roster, responses, usernames, landed)


def new_games_feed_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Change records of the saved responses; their keys are stored with those requested before."""
    roster, landed, responses, requested = _read(spark, data_dir, "roster", "src_games", "game_responses", "feed_keys")
    warehouse = _opened(spark, root)
    warehouse.feed_keys.replace(requested)
    return warehouse.request_games(roster, responses, landed)


def capture_polls_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All saved polls, as appended to the landing logs."""
    return _opened(spark, root).capture(*_read(spark, data_dir, "roster", "poll_responses"))


def poll_run_report_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append all saved poll runs to the landing logs and report how each ended."""
    warehouse = _opened(spark, root)
    warehouse.capture(*_read(spark, data_dir, "roster", "poll_responses"))
    return warehouse.poll_runs.read()
