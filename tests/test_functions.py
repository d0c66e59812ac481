import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.functions import normalize_key, parse_event_time, utc_text, value_type, window_start
from sitepulse.functions.json_values import attribute_time

UTC = dt.timezone.utc


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("number,expected", [
    ("1", "integer"), ("1.0", "integer"), ("1e3", "integer"), ("1e30", "integer"), ("123456789012345678901234", "integer"),
    ("0.99999999999999999999", "double"), ("1.5", "double"), ("1e-3", "double"), ("true", "boolean"), ('"1"', "string")])
def test_number_types(spark, number, expected):
    assert one(spark, value_type(F.parse_json("x")), number) == expected


def test_event_time_ends_with_its_z(spark):
    assert one(spark, parse_event_time("x"), "2024-01-01T00:00:01.5Z\n") is None


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T00:00:01.5Z", dt.datetime(2024, 1, 1, 0, 0, 1, 500000)),
    ("2024-01-01T00:00:01.123Z", dt.datetime(2024, 1, 1, 0, 0, 1, 123000)),
    ("2024-01-01T00:00:01.123456Z", dt.datetime(2024, 1, 1, 0, 0, 1, 123456)),
    ("2024-01-01T00:00:01Z", None),
    ("2024-01-01T00:00:01.1234567Z", None),
    ("2024-01-01T00:00:01.123+01:00", None),
    ("2024-01-01T00:00:01.5+01", None),
    ("2024-02-30T00:00:01.5Z", None),
    ("2024-1-1T0:0:1.5Z", None),
    ("", None),
    (None, None),
])
def test_parse_event_time(spark, text, expected):
    got = one(spark, parse_event_time(F.col("x")), text)
    assert got == expected


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, F.unix_micros(parse_event_time(F.col("x"))), "2024-01-01T00:00:00.0Z")
        text = one(spark, utc_text(parse_event_time(F.col("x"))), "2024-07-01T23:59:59.999Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1704067200 * 1_000_000
    assert text == "2024-07-01T23:59:59.999Z"


def test_utc_text_pads_fields(spark):
    assert one(spark, utc_text(parse_event_time(F.col("x"))), "2026-03-05T04:07:09.12Z") == \
        "2026-03-05T04:07:09.120Z"


@pytest.mark.parametrize("key,expected", [
    ("temperature_1", "temperature"), ("relativeHumidity", "relative humidity"),
    ("relative_humidity", "relativehumidity"), ("CO2Level", "co level"), ("air-flow", "air flow"),
    ("@context", "context"), ("ABCDef", "abc def"), ("  spaced  out ", "spaced out"),
])
def test_normalize_key(spark, key, expected):
    assert one(spark, normalize_key(F.col("x")), key) == expected


@pytest.mark.parametrize("text,expected", [
    ("1", "integer"), ("1.0", "integer"), ("1e3", "integer"), ("4512.0", "integer"),
    ("1.5", "double"), ("-0.25", "double"), ("true", "boolean"), ("false", "boolean"),
    ('"1"', "string"), ("null", "string"), ("[1]", "string"), ('{"a":1}', "string"),
])
def test_value_type(spark, text, expected):
    assert one(spark, value_type(F.parse_json(F.col("x"))), text) == expected


def test_value_type_missing_is_string(spark):
    expr = value_type(F.try_variant_get(F.parse_json(F.col("x")), "$.value", "variant"))
    assert one(spark, expr, '{"type":"Property"}') == "string"


@pytest.mark.parametrize("doc,expected", [
    ('{"observedAt":"o","modifiedAt":"m","createdAt":"c"}', "o"),
    ('{"observedAt":null,"modifiedAt":"m"}', "m"),
    ('{"createdAt":"c"}', "c"),
    ('{"value":1}', ""),
    ('"plain text"', ""),
])
def test_attribute_time(spark, doc, expected):
    assert one(spark, attribute_time(F.parse_json(F.col("x"))), doc) == expected


def test_window_start_half_open(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:29.999Z",), ("2024-01-01T00:00:30.0Z",)], "x string")
    got = [r[0] for r in df.select(window_start(parse_event_time("x"), 30)).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 30)]


@pytest.mark.parametrize("text,seconds", [("30 seconds", 30), ("1 minute", 60), ("5 minutes", 300),
                                          ("1 hour", 3600), (45, 45)])
def test_duration_seconds(text, seconds):
    from sitepulse.functions.times import duration_seconds
    assert duration_seconds(text) == seconds
