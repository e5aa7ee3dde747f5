"""Expressions over message-log values: JSON bodies with an epoch-seconds
``timestamp`` field, reduced to a UTC event day ``yyyyMMdd``.

Rules:

* a NULL value, an empty value and text that is not one JSON document are
  malformed (``null``, ``empty``, ``invalid_json``);
* if the document is an object whose top-level ``timestamp`` is a JSON number,
  the event time is that number truncated toward zero; any other document
  (missing or null field, quoted number, array, scalar) falls back to 0,
  that is 1970-01-01;
* event times whose UTC date falls outside years 1 to 9999 (for example
  millisecond values far in the future) are malformed (``out_of_range``).

Days are computed with integer arithmetic on a DATE, so the session time zone
never influences them.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range of valid event times.
MIN_EVENT_SECONDS = -62135596800
MAX_EVENT_SECONDS = 253402300799

SECONDS_PER_DAY = 86400

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

STATUS_OK = "ok"

#: Held while a session setting is changed, as loads run in several threads.
_setting = threading.Lock()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(value) -> Column:
    """The value parsed as a VARIANT, or NULL when it is not one JSON document.

    The parser stops after the first document, so the value is parsed as the
    first element of an array whose second and last element marks its end.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(value), F.lit(',"#end"]')))
    alone = (F.try_variant_get(whole, "$[1]", "string") == "#end") & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))


@contextmanager
def last_key_wins(spark: SparkSession) -> Iterator[None]:
    """JSON columns made in this context take the last of an object's repeated keys.

    Spark fixes the choice when a column is added to a DataFrame, so the
    session's own setting is restored afterwards.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    with _setting:
        before = spark.conf.get(name)
        spark.conf.set(name, "true")
        try:
            yield
        finally:
            spark.conf.set(name, before)


def _is_number(variant_field: Column) -> Column:
    t = F.schema_of_variant(variant_field)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def json_number(doc: Column, name: str, to: str = "double") -> Column:
    """Top-level field ``name`` when it is a JSON number, cast to ``to``; else NULL."""
    f = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(_is_number(f), F.try_variant_get(doc, f"$.{name}", to))


def json_integer(doc: Column, name: str) -> Column:
    """Top-level field ``name`` when it is a JSON integer of up to 38 digits, as a decimal; else NULL.

    Integers beyond 64 bits are decimals with no places after the point and at least 19 digits.
    """
    f = F.try_variant_get(doc, f"$.{name}", "variant")
    whole = F.schema_of_variant(f).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[23]\d),0\))$")
    return F.when(whole, F.try_variant_get(doc, f"$.{name}", "decimal(38,0)"))


def json_string(doc: Column, name: str) -> Column:
    """Top-level field ``name`` when it is a JSON string, exact text; else NULL."""
    f = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(doc, f"$.{name}", "string"))


def utc_date_of_seconds(seconds) -> Column:
    """UTC calendar date (DATE) of epoch seconds, independent of the session time zone."""
    s = _col(seconds)
    days = (s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_of_seconds(seconds, tz: str = "UTC") -> Column:
    """Calendar day of epoch seconds in time zone ``tz`` as ``yyyyMMdd`` text.

    UTC uses integer arithmetic; other zones convert a zone-free UTC wall
    clock with ``convert_timezone``, so the session time zone never matters.
    """
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return F.date_format(utc_date_of_seconds(seconds), "yyyyMMdd")
    wall_utc = F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc)
    return F.date_format(F.to_date(local), "yyyyMMdd")


def message_status(value, doc: Column | None = None) -> tuple[Column, Column]:
    """``(status, seconds)`` for a message value, as standalone expressions.

    ``status`` is ``ok`` or the reason the message is malformed; ``seconds``
    is the event time for well-formed messages and NULL otherwise. Prefer
    ``with_message_day`` on DataFrames: it computes each part once per row.
    """
    v = _col(value)
    doc = parse_json(v) if doc is None else doc
    is_num = _is_number(F.try_variant_get(doc, "$.timestamp", "variant"))
    raw = F.when(is_num, F.try_variant_get(doc, "$.timestamp", "bigint"))
    status = _status(v, doc, is_num, raw)
    return status, F.when(status == STATUS_OK, F.coalesce(raw, F.lit(0).cast("bigint")))


def _status(v: Column, doc: Column, is_num: Column, raw: Column) -> Column:
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v == "", F.lit("empty"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(
            is_num & (raw.isNull() | ~raw.between(MIN_EVENT_SECONDS, MAX_EVENT_SECONDS)),
            F.lit("out_of_range"),
        )
        .otherwise(F.lit(STATUS_OK))
    )


def with_message_day(df, value: str = "value", keep_doc: bool = False, field: str = "timestamp", tz: str = "UTC"):
    """Add ``status``, ``seconds`` and ``dt`` (NULL unless well formed) to ``df``.

    Each step is its own column, so the JSON document is parsed once and its
    ``timestamp`` field inspected once per row. The results leave through a
    one-row generator: later filters on them cannot be pushed below it, which
    would otherwise substitute the whole parse into every pushed predicate.
    With ``keep_doc`` the parsed document stays available as ``doc``.
    ``field`` names the top-level epoch-seconds field and ``tz`` the zone of
    the calendar day.
    """
    base = df.columns
    v = F.col(value)
    with last_key_wins(df.sparkSession):
        out = df.withColumn("_doc", parse_json(value))
    path = f"$.{field}"
    out = out.withColumn("_ts_num", _is_number(F.try_variant_get(F.col("_doc"), path, "variant")))
    out = out.withColumn("_ts_raw", F.when(F.col("_ts_num"), F.try_variant_get(F.col("_doc"), path, "bigint")))
    out = out.withColumn("_status", _status(v, F.col("_doc"), F.col("_ts_num"), F.col("_ts_raw")))
    out = out.withColumn(
        "_seconds", F.when(F.col("_status") == STATUS_OK, F.coalesce(F.col("_ts_raw"), F.lit(0).cast("bigint")))
    )
    out = out.withColumn("_dt", F.when(F.col("_status") == STATUS_OK, day_of_seconds("_seconds", tz)))
    fields = [F.col("_status").alias("status"), F.col("_seconds").alias("seconds"), F.col("_dt").alias("dt")]
    if keep_doc:
        fields.append(F.col("_doc").alias("doc"))
    return out.select(*base, F.inline(F.array(F.struct(*fields))))
