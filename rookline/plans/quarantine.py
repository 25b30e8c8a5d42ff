"""Landed rows that the models cannot type are set aside, so that one of them does not stop the whole build.

The models cast JSON values strictly: a rating of ``"?"`` ends a build.  The rules below say what each typed field must
look like.  Rows that break one go to a quarantine with the names of their bad fields, and the models are built from
the rest.  The landing tables stay as they are.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions.scalars import is_json_number
from rookline.plans.build import build_models
from rookline.session import new_work_dir
from rookline.sources.tables import materialize, read_table

PARSED, ROUNDS, CLOCKS = "__parsed", "__rounds", "__clocks"


def _text(value: Column, pattern: str) -> Column:
    """Whether a JSON value is a text that matches."""
    return (F.schema_of_variant(value) == "STRING") & F.try_variant_get(value, "$", "string").rlike(pattern)


def _number(value: Column) -> Column:
    return is_json_number(value) | _text(value, r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z")


def _whole_number(value: Column) -> Column:
    fits = F.try_variant_get(value, "$", "string").try_cast("bigint").isNotNull()
    return (F.schema_of_variant(value) == "BIGINT") | (_text(value, r"^[+-]?\d+\z") & fits)


def _boolean(value: Column) -> Column:
    return F.schema_of_variant(value) == "BOOLEAN"


def _time_of_day(value: Column) -> Column:
    return _text(value, r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")


def _rounds(value: Column) -> Column:
    """An object's rounds by number; NULL for anything else."""
    rounds = F.try_variant_get(value, "$", "map<string,variant>")
    return F.when(F.forall(F.map_keys(rounds), lambda k: k.rlike(r"^\d+\z") & k.try_cast("int").isNotNull()), rounds)


def _archive_list(value: Column) -> Column:
    return F.forall(F.try_variant_get(value, "$", "array<variant>"),
                    lambda url: F.coalesce(_text(url, r"games/\d{4}/(0[1-9]|1[0-2])\z"), F.lit(False)))


# What the models type from each log: field name -> (JSON path, rule).
RULES = {
    "games": {
        "accuracies.white": ("$.accuracies.white", _number), "accuracies.black": ("$.accuracies.black", _number),
        "start_time": ("$.start_time", _number),
        "WhiteElo": ("$.parsed_pgn.headers.WhiteElo", _whole_number),
        "BlackElo": ("$.parsed_pgn.headers.BlackElo", _whole_number),
        "StartTime": ("$.parsed_pgn.headers.StartTime", _time_of_day),
        "moves": ("$.parsed_pgn.moves", lambda _: F.col(ROUNDS).isNotNull())},
    "player": {
        "followers": ("$.followers", _whole_number), "joined": ("$.joined", _whole_number),
        "last_online": ("$.last_online", _whole_number),
        "is_streamer": ("$.is_streamer", _boolean), "verified": ("$.verified", _boolean)},
    "archives": {"archives": ("$.archives", _archive_list)},
}


def _given(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _fence(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind a one-row generator, so that whatever reads it does not work it out again."""
    return rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _with_clocks(parsed: DataFrame) -> DataFrame:
    """Add a game's rounds, and for each of its clocks whether it is a clock text."""
    parsed = _fence(parsed, ROUNDS, _rounds(F.try_variant_get(PARSED, "$.parsed_pgn.moves", "variant")))
    clocks = F.filter(F.flatten(F.transform(F.map_values(ROUNDS), lambda r: F.array(
        F.try_variant_get(r, "$.white.clock", "variant"), F.try_variant_get(r, "$.black.clock", "variant")))), _given)
    return _fence(parsed, CLOCKS, F.transform(clocks, lambda c: _text(c, r"^\d+:[0-5]\d:[0-5]\d(\.\d+)?\z")))


def judge_rows(rows: DataFrame, log: str) -> DataFrame:
    """Landed rows with ``present_fields`` and ``bad_fields``, the names of typed fields given and of those ill-typed.

    A missing or null value is never bad.  Fields inside a bad one count as missing."""
    parsed = _fence(rows, PARSED, F.try_parse_json("payload"))
    if log == "games":
        parsed = _with_clocks(parsed)
    is_object = F.col(PARSED).isNotNull() & F.col("payload").rlike(r"^\s*\{")
    judged = {"payload": (F.col("payload").isNotNull(), ~is_object)}
    for name, (path, rule) in RULES[log].items():
        value = F.try_variant_get(PARSED, path, "variant")
        judged[name] = (is_object & _given(value), ~F.coalesce(rule(value), F.lit(False)))
    if log == "games":
        judged["clock"] = (is_object & (F.size(CLOCKS) > 0), F.exists(CLOCKS, lambda is_clock: ~is_clock))

    def names(conditions):
        return F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in conditions.items())))

    return parsed.select(*rows.columns, names({n: present for n, (present, _) in judged.items()}).alias("present_fields"),
                         names({n: present & bad for n, (present, bad) in judged.items()}).alias("bad_fields"))


def field_report(judged: DataFrame, log: str) -> DataFrame:
    """For each typed field of a log, how many rows have it and in how many it is bad; fields never seen have 0."""
    fields = ["payload", *RULES[log], *(["clock"] if log == "games" else [])]
    counts = judged.agg(F.array(*(F.struct(
        F.lit(log).alias("log_name"), F.lit(name).alias("field"),
        F.count_if(F.array_contains("present_fields", name)).alias("present"),
        F.count_if(F.array_contains("bad_fields", name)).alias("bad")) for name in fields)).alias("fields"))
    return counts.select(F.inline("fields"))


def build_without_bad_rows(src_games: DataFrame, player_polls: DataFrame, archive_polls: DataFrame,
                           out_root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build the ten models from the rows that they can type; returns the models and the report on all fields.

    The others are stored under ``quarantine`` in ``out_root``, one table for each log, with their ``bad_fields``."""
    good, reports = [], []
    for log, rows in zip(RULES, (src_games, player_polls, archive_polls)):
        # Stored once, so that rows are not judged again for the quarantine, for the report and for every model.
        judged = materialize(judge_rows(rows, log), new_work_dir(rows.sparkSession, f"judged-{log}"))
        materialize(judged.where(F.size("bad_fields") > 0).drop("present_fields"),
                    os.path.join(out_root, "quarantine", log))
        good.append(judged.where(F.size("bad_fields") == 0).select(*rows.columns))
        reports.append(field_report(judged, log))
    return build_models(*good, out_root=out_root), reduce(DataFrame.unionByName, reports)


def quarantine_landing_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the models from all rows of the landing tables that can be typed, and report on the fields."""
    tables = (read_table(spark, data_dir, name) for name in ("src_games", "player_polls", "archive_polls"))
    return build_without_bad_rows(*tables, out_root=out_root or new_work_dir(spark, "models"))[1]
