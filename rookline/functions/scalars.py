"""Scalar column functions shared by the models.

All of them return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation.  Time arithmetic goes through integer
microseconds and ``decimal(18,6)`` seconds, never doubles: move timing branches
on an exact zero residual.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "surrogate_key", "time_control_seconds", "time_control_increment",
    "impute_start", "from_epoch", "clock_seconds", "clock_text", "add_seconds",
    "seconds_between", "archive_month", "url_tail", "blank_to_null", "iso_utc",
    "parse_once", "json_field", "SECONDS",
    "is_json_number", "variant_seconds", "SURROGATE_NULL",
]

# Decimal type of all second counts.
SECONDS = "decimal(18,6)"

# Placeholder written for a NULL field inside a surrogate key (the value used by
# the dbt_utils generate_surrogate_key macro).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Leading or trailing white space of any kind (Unicode White_Space plus the
# ASCII separators that Python's str.strip also removes).
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"

# Whole-text time-control patterns.  ``\z`` anchors at the true end: Java's
# ``$`` would also accept a trailing newline.
_TC_DAILY = r"^\d+/\d+\z"
_TC_INCREMENT = r"^\d+\+\d+\z"
_TC_BASE = r"^\d+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_once(df, source: str, schema, alias: str):
    """Add the JSON text ``source`` parsed with ``schema`` as struct ``alias``.

    The parse runs inside a one-row generator.  Spark pushes filters below
    plain projections by substituting their expressions, which would parse a
    large payload once in the filter and again in the projection; filters on
    generator output stay above it, so each payload is parsed exactly once."""
    return df.select("*", F.inline(F.array(F.struct(F.from_json(source, schema).alias(alias)))))


def json_field(payload, path: str, dtype: str = "string") -> Column:
    """One field of a JSON text by path (``$.a.b``, ``$['@id']``), cast to ``dtype``.

    A missing path or JSON null gives NULL; a value that cannot be cast fails,
    as a bad cast should.  For many fields of one payload, parse once with a
    schema instead (``parse_once``)."""
    return F.variant_get(F.try_parse_json(col_of(payload)), path, dtype)


def surrogate_key(*fields) -> Column:
    """MD5 hex of the fields as text joined by '-', NULL written as a placeholder."""
    parts = [F.coalesce(col_of(f).cast("string"), F.lit(SURROGATE_NULL)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def time_control_seconds(tc) -> Column:
    """Base seconds of a time control: 'a/b' -> b, 'a+b' -> a, 'a' -> a, else NULL."""
    tc = col_of(tc)
    return (F.when(tc.rlike(_TC_DAILY), F.split_part(tc, F.lit("/"), F.lit(2)).cast("bigint"))
            .when(tc.rlike(_TC_INCREMENT), F.split_part(tc, F.lit("+"), F.lit(1)).cast("bigint"))
            .when(tc.rlike(_TC_BASE), tc.cast("bigint"))
            .otherwise(F.lit(None).cast("bigint")))


def time_control_increment(tc) -> Column:
    """Increment seconds: b for 'a+b', else 0 (NULL included)."""
    tc = col_of(tc)
    return (F.when(tc.rlike(_TC_INCREMENT), F.split_part(tc, F.lit("+"), F.lit(2)).cast("bigint"))
            .otherwise(F.lit(0).cast("bigint")))


def clock_seconds(clock) -> Column:
    """A clock text 'H:MM:SS[.f]' as seconds, decimal(18,6); hours may exceed 24
    (a two-part text reads as H:MM)."""
    text = col_of(clock)
    parts = F.split(text, ":")
    n = F.size(parts)
    h = F.when(n >= 2, parts.getItem(0)).cast("bigint")
    m = F.when(n >= 2, parts.getItem(1)).cast("bigint")
    s = F.when(n == 3, parts.getItem(2)).otherwise(F.lit("0")).cast(SECONDS)
    return ((h * 3600 + m * 60).cast(SECONDS) + s).cast(SECONDS)


def clock_text(seconds) -> Column:
    """Interval text of a second count, '[-]HH:MM:SS[.ffffff]' with trailing
    fractional zeros removed, without its first character (so '00:02:40'
    reads '0:02:40' and '-00:00:01.5' reads '00:00:01.5')."""
    seconds = col_of(seconds)
    micros = (seconds * 1000000).cast("bigint")
    a = F.abs(micros)
    whole = (a / 1000000).cast("bigint")
    frac = a % 1000000
    hh = (whole / 3600).cast("bigint")
    mm = ((whole % 3600) / 60).cast("bigint")
    ss = whole % 60
    body = F.format_string("%02d:%02d:%02d", hh, mm, ss)
    frac_txt = F.when(frac > 0, F.concat(F.lit("."), F.regexp_replace(
        F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))).otherwise(F.lit(""))
    full = F.concat(F.when(micros < 0, F.lit("-")).otherwise(F.lit("")), body, frac_txt)
    return F.when(seconds.isNotNull(), F.substring(full, 2, 1 << 20))


def add_seconds(ts, seconds) -> Column:
    """Timestamp plus a (fractional, possibly negative) second count, exact to the microsecond."""
    micros = (col_of(seconds).cast("decimal(24,6)") * 1000000).cast("bigint")
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + micros)


def seconds_between(start, end) -> Column:
    """end minus start in seconds, decimal(18,6), fractions kept."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return (diff.cast("decimal(24,0)") / F.lit(1000000)).cast(SECONDS)


def from_epoch(seconds) -> Column:
    """Epoch seconds (number, numeric text or decimal) to a UTC timestamp, fractions kept."""
    return F.timestamp_micros((col_of(seconds).cast("decimal(24,6)") * 1000000).cast("bigint"))


def is_json_number(v) -> Column:
    """True when a variant holds a JSON number (not a quoted one); NULL-safe false."""
    kind = F.schema_of_variant(col_of(v))
    return F.coalesce(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit(False))


def variant_seconds(v) -> Column:
    """A variant epoch value (number or numeric text) as decimal seconds."""
    return F.try_variant_get(col_of(v), "$", "decimal(24,6)")


def impute_start(start_dt, end_dt, pgn_start_time) -> Column:
    """Explicit start if present; else end's date plus the header time of day,
    one day earlier when the end hour is below the header hour."""
    start_dt, end_dt, t = col_of(start_dt), col_of(end_dt), col_of(pgn_start_time)
    day = F.date_trunc("day", end_dt)
    at_day = add_seconds(day, clock_seconds(t))
    header_hour = F.substring(t, 1, 2).cast("int")
    rolled = F.when(F.hour(end_dt) < header_hour, add_seconds(at_day, F.lit(-86400))).otherwise(at_day)
    return F.coalesce(start_dt, rolled)


def archive_month(url) -> Column:
    """First day of the 'YYYY/MM' month written after 'games/' in an archive URL."""
    tail = F.split_part(col_of(url), F.lit("games/"), F.lit(2))
    return F.try_to_date(F.substring(tail, 1, 7), "yyyy/MM")


def url_tail(url) -> Column:
    """Text after the last '/' (the country code of a country URL)."""
    return F.split_part(col_of(url), F.lit("/"), F.lit(-1))


def blank_to_null(text) -> Column:
    """Strip surrounding white space of any kind; empty becomes NULL."""
    stripped = F.regexp_replace(col_of(text), _EDGE_SPACE, "")
    return F.when(stripped != "", stripped)


def iso_utc(ts) -> Column:
    """ISO-8601 text of a UTC timestamp, seconds precision, ending '+00:00'."""
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
