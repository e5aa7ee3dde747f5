"""Per-row expressions: split rules, strict integers, event days, amounts."""

from decimal import Decimal

import pytest

from skein.functions.messages import with_message_day
from skein.functions.money import amount_value, format_amount
from skein.functions.text import field, first_token, parse_integer, split_tokens, utf16_length

SPLIT_CASES = [
    ("", [""], [""], [""]),
    (" ", [], [], []),
    ("  a", ["", "", "a"], ["", "", "a"], ["", "a"]),
    ("a  b  ", ["a", "", "b"], ["a", "", "b"], ["a", "b"]),
    ("a\tb", ["a\tb"], ["a", "b"], ["a", "b"]),
    ("a\r", ["a\r"], ["a"], ["a"]),
    ("\t", ["\t"], [], []),
]


@pytest.mark.parametrize("line,space,ws,ws_plus", SPLIT_CASES)
def test_split_modes(spark, line, space, ws, ws_plus):
    df = spark.createDataFrame([(line,)], "line string")
    r = df.select(
        split_tokens("line", "space").alias("a"),
        split_tokens("line", "ws").alias("b"),
        split_tokens("line", "ws_plus").alias("c"),
    ).first()
    assert (r["a"], r["b"], r["c"]) == (space, ws, ws_plus)


def test_fields_drop_trailing_empties(spark):
    df = spark.createDataFrame([("u1#news",), ("u1#",), ("x",), ("a#b#c",), ("#g",), ("",)], "line string")
    got = [r["g"] for r in df.select(field("line", "#", 1).alias("g")).collect()]
    assert got == ["news", None, None, "b", "g", None]


def test_first_token(spark):
    df = spark.createDataFrame([("hadoop x",), (" hive x",), ("",), ("  ",), ("a\tb",)], "line string")
    assert [r[0] for r in df.select(first_token("line")).collect()] == ["hadoop", "", "", None, "a"]


def test_strict_integers(spark):
    lines = ["+5", "007", " 5", "5 ", "5.0", "", "9223372036854775808", "-9223372036854775808",
             "1e6", "0x1F", "12,000", "١٢", "-0"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(parse_integer("line")).collect()]
    assert got == [5, 7, None, None, None, None, None, -9223372036854775808, None, None, None, None, 0]


def test_utf16_length(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("é",), ("",)], "line string")
    assert [r[0] for r in df.select(utf16_length("line")).collect()] == [3, 1, 0]


# Message bodies made up for the test, including deliberately broken JSON.
DAY_CASES = [
    ('{"timestamp":1704067200}', "ok", 1704067200, "20240101"),
    ('{"timestamp":1704153599.9}', "ok", 1704153599, "20240101"),
    ('{"timestamp":1704153600}', "ok", 1704153600, "20240102"),
    ('{"timestamp":-1}', "ok", -1, "19691231"),
    ('{"timestamp":"1704067200"}', "ok", 0, "19700101"),
    ('{"timestamp":null}', "ok", 0, "19700101"),
    ('{"k":1}', "ok", 0, "19700101"),
    ("[1]", "ok", 0, "19700101"),
    ('  {"timestamp": 5}  ', "ok", 5, "19700101"),
    ('{"timestamp":1704067200000}', "out_of_range", None, None),
    ('{"timestamp":1e30}', "out_of_range", None, None),
    ("{bad", "invalid_json", None, None),
    ("   ", "invalid_json", None, None),
    ("", "empty", None, None),
    (None, "null", None, None),
]


@pytest.mark.parametrize("value,status,seconds,dt", DAY_CASES)
def test_message_day(spark, value, status, seconds, dt):
    df = spark.createDataFrame([(value,)], "value string")
    r = with_message_day(df).first()
    assert (r["status"], r["seconds"], r["dt"]) == (status, seconds, dt)


def test_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([('{"timestamp":1704153599}',)], "value string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert with_message_day(df).first()["dt"] == "20240101"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_amounts_exact_and_formatted(spark):
    df = spark.createDataFrame(
        [(Decimal("617.25"), 2), (Decimal("10.00"), -1), (Decimal("0.01"), 4611686018427387904), (None, 3), (Decimal("1.00"), None)],
        "p decimal(12,2), c bigint",
    )
    rows = df.select(amount_value("p", "c").alias("v")).select("v", format_amount("v").alias("s")).collect()
    assert [r["s"] for r in rows] == ["1,234.50", "-10.00", "46,116,860,184,273,879.04", None, None]
    assert rows[2]["v"] == Decimal("46116860184273879.04")


def test_message_day_in_other_zone_and_field(spark):
    # Made-up bodies: 2024-01-01T02:00:00Z is still 2023-12-31 in Los Angeles.
    df = spark.createDataFrame([('{"t":1704074400}',), ('{"timestamp":1704074400}',)], "value string")
    rows = with_message_day(df, field="t", tz="America/Los_Angeles").collect()
    assert [(r.status, r.seconds, r.dt) for r in rows] == [("ok", 1704074400, "20231231"), ("ok", 0, "19691231")]
    assert with_message_day(df, field="t").first().dt == "20240101"


def test_only_one_json_document_counts_with_any_setting(spark):
    from skein.functions.messages import with_message_day

    values = ['{"timestamp":5} x', '{"timestamp":5}{"timestamp":6}', "1 2", "1,2", '1,"#end"', ' {"timestamp":5} ', "[1]",
              '{"timestamp":1,"timestamp":86400}']
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    rows = with_message_day(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.status for r in rows] == ["invalid_json"] * 5 + ["ok"] * 3
    assert rows[-1].seconds == 86400
    assert spark.conf.get(name) == before
