"""Rebuild the ten warehouse models and run their 24 data checks.

Models are written in dependency order, each fully replaced and read back, so
later models start from the stored table (typed games feed four others) and
late landing rows always take effect.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.operators.quality import not_null, unique
from rookline.plans.games import daily_moves, game_moves, live_moves, start_time_check, typed_games
from rookline.plans.players import game_archives, player_current, player_logins, player_snapshot
from rookline.plans.sessions import game_activity, online_sessions
from rookline.session import new_work_dir
from rookline.sources.tables import StoredTable, materialize, read_table

MODELS = ["typed_games", "live_game_moves", "daily_game_moves", "game_moves", "player_snapshot",
          "player_current", "player_logins", "game_activity", "online_sessions", "game_archives"]

# The 24 checks: (model, check, column, severity).
CHECKS = (
    [(m, "not_null", "id", "error") for m in MODELS if m != "player_current"]
    + [("player_current", "not_null", "username", "error"),
       ("game_activity", "not_null", "username", "error"),
       ("online_sessions", "not_null", "username", "error"),
       ("online_sessions", "not_null", "session_id", "error")]
    + [(m, "unique", "id", "error") for m in MODELS if m not in ("player_current", "game_activity")]
    + [("player_current", "unique", "username", "error"),
       ("game_activity", "unique", "id", "error"),
       ("typed_games", "ratio_condition", "start_dt", "warn")]
)


#: One row for each build: what it was built from, and how many error-severity checks failed.
BUILDS = "landed string, failed_checks bigint, status string"


class QualityCheckError(RuntimeError):
    """Raised by a strict build when an error-severity check fails."""


def compute_models(src_games: DataFrame, player_polls: DataFrame, archive_polls: DataFrame,
                   out_root: str | None = None) -> dict[str, DataFrame]:
    """All ten models; with ``out_root`` each is written there and read back."""
    def store(name, df):
        return materialize(df, os.path.join(out_root, name)) if out_root else df

    m: dict[str, DataFrame] = {}
    m["typed_games"] = store("typed_games", typed_games(src_games))
    typed = m["typed_games"]
    m["live_game_moves"] = store("live_game_moves", live_moves(typed))
    m["daily_game_moves"] = store("daily_game_moves", daily_moves(typed))
    m["game_moves"] = store("game_moves", game_moves(m["daily_game_moves"], m["live_game_moves"]))
    m["player_snapshot"] = store("player_snapshot", player_snapshot(player_polls, src_games))
    m["player_current"] = store("player_current", player_current(m["player_snapshot"]))
    m["player_logins"] = store("player_logins", player_logins(m["player_snapshot"]))
    m["game_activity"] = store("game_activity", game_activity(typed))
    m["online_sessions"] = store("online_sessions", online_sessions(m["player_logins"], m["game_activity"]))
    m["game_archives"] = store("game_archives", game_archives(archive_polls))
    return m


def quality_checks(models: dict[str, DataFrame]) -> DataFrame:
    """One row per check: failing rows (NULL rows, repeated values, or 1 when
    the ratio check returns a row), severity and pass flag."""
    parts = []
    for model, check, column, severity in CHECKS:
        df = models[model]
        if check == "not_null":
            failing = not_null(df, column).agg(F.count(F.lit(1)).alias("n"))
        elif check == "unique":
            failing = unique(df, column).agg(F.count(F.lit(1)).alias("n"))
        else:
            failing = start_time_check(df).agg(F.count(F.lit(1)).alias("n"))
            failing = failing.select(F.when(F.col("n") > 0, 1).otherwise(0).alias("n"))
        parts.append(failing.select(F.lit(model).alias("model"), F.lit(check).alias("check_name"),
                                    F.lit(column).alias("column_name"), F.lit(severity).alias("severity"),
                                    F.col("n").cast("bigint").alias("failing_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def row_counts(models: dict[str, DataFrame]) -> DataFrame:
    parts = [models[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("model"), "row_count") for name in MODELS]
    return reduce(DataFrame.unionByName, parts)


def build_models(src_games: DataFrame, player_polls: DataFrame, archive_polls: DataFrame, out_root: str,
                 landed: str = "", strict: bool = False) -> dict[str, DataFrame]:
    """Replace the ten model tables under ``out_root`` and run the checks on them.

    The report is stored beside the models as ``quality_checks`` before anything follows from it.  Then the build is
    entered in the table ``builds``, with what it was built from (``landed``) and how many error-severity checks
    failed.  A failed build keeps its tables; with ``strict`` it ends in a QualityCheckError."""
    models = compute_models(src_games, player_polls, archive_polls, out_root=out_root)
    checks = materialize(quality_checks(models), os.path.join(out_root, "quality_checks"))
    failed = F.count_if((F.col("severity") == "error") & ~F.col("passed")).alias("failed_checks")
    status = F.when(F.col("failed_checks") > 0, "failed").otherwise("passed").alias("status")
    builds = StoredTable(src_games.sparkSession, os.path.join(out_root, "builds"), BUILDS)
    built = builds.append(checks.agg(failed).select(F.lit(landed).alias("landed"), "failed_checks", status)).first()
    if strict and built["status"] == "failed":
        raise QualityCheckError(f"{built['failed_checks']} checks failed; see the stored report")
    return models


# Reference SQL (DuckDB): row counts and checks over the ten model statements.

def _model_sql() -> dict[str, str]:
    from rookline.plans import games, players, sessions
    return {
        "typed_games": games.TYPED_GAMES_SQL, "live_game_moves": games.LIVE_ROUND_IDS_SQL,
        "daily_game_moves": games.DAILY_GAME_MOVES_SQL, 
        "game_moves": f"select id from ({games.DAILY_GAME_MOVES_SQL}) "
                      f"union all select id from ({games.LIVE_ROUND_IDS_SQL})",
        "player_snapshot": players.PLAYER_SNAPSHOT_SQL, "player_current": players.PLAYER_CURRENT_SQL,
        "player_logins": players.PLAYER_LOGINS_SQL, "game_activity": sessions.GAME_ACTIVITY_SQL,
        "online_sessions": sessions.ONLINE_SESSIONS_SQL, "game_archives": players.GAME_ARCHIVES_SQL,
    }


def _check_sql(model: str, check: str, column: str, severity: str, sql: str) -> str:
    if check == "not_null":
        failing = f"select count(*) from ({sql}) where {column} is null"
    elif check == "unique":
        failing = (f"select count(*) from (select {column} from ({sql}) where {column} is not null "
                   f"group by {column} having count(*) > 1)")
    else:
        failing = (f"select case when count(*) filter (where start_dt is null or start_dt > end_dt) * 1.0 "
                   f"/ nullif(count(*), 0) > 0.01 then 1 else 0 end from ({sql})")
    return (f"select '{model}' as model, '{check}' as check_name, '{column}' as column_name, "
            f"'{severity}' as severity, cast(({failing}) as bigint) as failing_rows")


BUILD_MODELS_SQL = "\nunion all\n".join(
    f"select '{name}' as model, cast(count(*) as bigint) as row_count from ({sql})"
    for name, sql in _model_sql().items())

QUALITY_CHECKS_SQL = "select *, failing_rows = 0 as passed from (\n" + "\nunion all\n".join(
    _check_sql(m, c, col, sev, _model_sql()[m]) for m, c, col, sev in CHECKS) + "\n)"


# Jobs over a data folder.

def _build(spark: SparkSession, data_dir: str, out_root: str, strict: bool) -> dict[str, DataFrame]:
    landing = (read_table(spark, data_dir, name) for name in ("src_games", "player_polls", "archive_polls"))
    return build_models(*landing, out_root=out_root, strict=strict)


def quality_checks_job(spark: SparkSession, data_dir: str, out_root: str | None = None, strict: bool = False) -> DataFrame:
    """Build the models under ``out_root`` (a new folder if not given) and return the stored report of their checks."""
    out_root = out_root or new_work_dir(spark, "models")
    _build(spark, data_dir, out_root, strict)
    return StoredTable(spark, os.path.join(out_root, "quality_checks")).read()


def build_models_job(spark: SparkSession, data_dir: str, out_root: str | None = None, strict: bool = False) -> DataFrame:
    """Build and check the models under ``out_root`` (a new folder if not given); returns each table's row count."""
    return row_counts(_build(spark, data_dir, out_root or new_work_dir(spark, "models"), strict))
