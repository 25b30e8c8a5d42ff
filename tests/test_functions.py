from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rookline.functions import scalars as S
from tests.builders import ts


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("tc, base, inc", [
    ("600", 600, 0), ("180+2", 180, 2), ("1/86400", 86400, 0), ("-", None, 0), (None, None, 0),
    ("600\n", None, 0), ("180+2 ", None, 0),
])
def test_time_control(spark, tc, base, inc):
    assert one(spark, S.time_control_seconds, tc) == base
    assert one(spark, S.time_control_increment, tc) == inc


@pytest.mark.parametrize("text, secs", [
    ("0:03:00", Decimal("180")), ("0:02:58.5", Decimal("178.5")), ("26:00:01", Decimal("93601")),
    (None, None)])
def test_clock_seconds(spark, text, secs):
    got = one(spark, S.clock_seconds, text)
    assert (got is None and secs is None) or got == secs


@pytest.mark.parametrize("secs, text", [
    ("160", "0:02:40"), ("-1.5", "00:00:01.5"), ("0", "0:00:00"), ("3723.25", "1:02:03.25"),
    ("360000", "00:00:00")])
def test_clock_text_drops_first_character(spark, secs, text):
    assert one(spark, S.clock_text, Decimal(secs), "decimal(18,6)") == text


def test_surrogate_key_matches_md5_of_joined_text(spark):
    import hashlib
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    got = df.select(S.surrogate_key("x", "y", "z")).first()[0]
    assert got == hashlib.md5(f"a-{S.SURROGATE_NULL}-3".encode()).hexdigest()


def test_surrogate_key_of_timestamp_trims_fraction_zeros(spark):
    import hashlib
    df = spark.createDataFrame([("u", ts("2024-01-02 20:20:00.500000"))], "u string, t timestamp")
    got = df.select(S.surrogate_key("u", "t")).first()[0]
    assert got == hashlib.md5(b"u-2024-01-02 20:20:00.5").hexdigest()


def test_blank_to_null_strips_unicode_space(spark):
    assert one(spark, S.blank_to_null, "  bob\t ") == "bob"
    assert one(spark, S.blank_to_null, " ") is None
    assert one(spark, S.blank_to_null, "  Zoë Ann ") == "Zoë Ann"


def test_impute_start_rolls_back_over_midnight_and_not_otherwise(spark):
    df = spark.createDataFrame([(None, ts("2024-03-02 00:00:10"), "23:59:30"),
                                (None, ts("2024-03-02 10:20:00"), "10:50:00"),
                                (ts("2024-03-01 08:00:00"), ts("2024-03-02 10:20:00"), "10:50:00")],
                               "s timestamp, e timestamp, h string")
    got = [r[0] for r in df.select(S.impute_start("s", "e", "h")).collect()]
    assert got == [ts("2024-03-01 23:59:30"), ts("2024-03-02 10:50:00"), ts("2024-03-01 08:00:00")]


def test_archive_month_and_url_tail(spark):
    url = "https://example.test/player/alice/games/2024/03"
    df = spark.createDataFrame([(url,)], "u string")
    r = df.select(S.archive_month("u"), S.url_tail("u")).first()
    assert str(r[0]) == "2024-03-01" and r[1] == "03"


def test_iso_utc(spark):
    df = spark.createDataFrame([(ts("2024-01-10 06:17:08"),)], "t timestamp")
    assert df.select(S.iso_utc("t")).first()[0] == "2024-01-10T06:17:08+00:00"


def test_json_field(spark):
    df = spark.createDataFrame([('{"a": {"b": "1500"}, "@id": "x", "n": null}',)], "p string")
    r = df.select(S.json_field("p", "$.a.b", "bigint"), S.json_field("p", "$['@id']"),
                  S.json_field("p", "$.n"), S.json_field("p", "$.missing")).first()
    assert tuple(r) == (1500, "x", None, None)
