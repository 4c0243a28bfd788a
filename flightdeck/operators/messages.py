"""Flight messages: encoding delivered rows as keyed JSON, decoding and enriching them.

Encoding and decoding are projections over Spark's JSON functions, so the
same code runs on a batch table and on a live stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.values import (calendar_parts, delay_flag, finite_or_null, is_bad_number,
                                         parse_loose_date, to_flag, to_float)
from flightdeck.schema import EVENT_FIELDS, EVENT_NAMES

# Raw fields that must be empty or a number for a line to be sent.
ENCODED_NUMBER_FIELDS = ["DepDelay", "ArrDelay", "Cancelled", "Diverted", "Distance", "TaxiOut",
                         "TaxiIn", "AirTime"]


def _encoded_value(json_name: str, kind: T.DataType, raw: str, zero_fill: bool) -> Column:
    text = F.col(raw)
    if isinstance(kind, T.FloatType):
        value = to_float(text)
        return F.coalesce(value, F.lit(0.0).cast("float")) if zero_fill else value
    if isinstance(kind, T.IntegerType):
        value = to_flag(text)
        return F.coalesce(value, F.lit(0)) if zero_fill else value
    return text


def encode_messages(raw_rows: DataFrame, zero_fill: bool = False) -> tuple[DataFrame, DataFrame]:
    """Keyed flight messages from raw rows, and the rows refused for unparsable numbers.

    ``key`` is the UTF-8 flight date text (NULL when empty); ``value`` a UTF-8
    JSON object of the 13 event fields with missing values written as null, or
    with ``zero_fill`` as 0 (numbers and flags), the convention of zero-filling senders.
    """
    bad = F.lit(False)
    for name in ENCODED_NUMBER_FIELDS:
        bad = bad | F.coalesce(is_bad_number(F.col(name)), F.lit(False))
    marked = raw_rows.withColumn("_bad_number", bad)
    body = F.struct(*[_encoded_value(j, k, raw, zero_fill).alias(j) for j, _, k, raw in EVENT_FIELDS])
    good = marked.where(~F.col("_bad_number")).select(
        "file_name", "line_no",
        F.encode(F.col("FlightDate"), "UTF-8").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )
    rejects = marked.where(F.col("_bad_number")).select(
        "file_name", "line_no", F.lit("bad_number").alias("reason"))
    return good, rejects


def with_source_headers(encoded: DataFrame) -> DataFrame:
    """Attach the source file and line number as message headers, as Kafka carries them."""
    header = lambda k, v: F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value"))
    return encoded.withColumn("headers", F.array(header("file_name", F.col("file_name")),
                                                 header("line_no", F.col("line_no"))))


def _text() -> Column:
    return F.col("value").cast("string")


_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


# Plain JSON: no single quotes and no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with their text and one strict JSON parse of the event fields (``_json``).

    The text is read as a member of an object that goes on with a hash of the text.
    Only a text that is one complete object leads to that hash.  Of a repeated key
    the last value counts.  The parse is emitted by a one-row generator so that the
    acceptance check and every field read the same parsed value.
    """
    text = _text()
    member = F.concat(F.lit('{"event":'), text, F.lit(',"end":"'), _mark(text), F.lit('"}'))
    fields = ", ".join(f"{name} variant" for name, *_ in EVENT_FIELDS)
    parse = F.when(F.is_valid_utf8(text), F.from_json(member, f"event struct<{fields}>, end string", _STRICT))
    return messages.select("*", F.inline(F.array(F.struct(text.alias("_text"), parse.alias("_json")))))


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _status(parsed: DataFrame) -> Column:
    """NULL for a decodable message, else the reason it cannot be decoded."""
    is_object = F.col("_json.event").isNotNull() & (F.col("_json.end") == _mark(F.col("_text")))
    return (F.when(F.col("value").isNull(), "null_value")
            .when(~F.is_valid_utf8(F.col("_text")), "not_utf8")
            .when(~F.coalesce(is_object, F.lit(False)), "not_json"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason; key and value unchanged."""
    parsed = _parsed(messages)
    return (parsed.withColumn("reason", _status(parsed))
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "key", "value"))


def _typed(name: str, kind: T.DataType) -> Column:
    """A field's value (column ``name`` holds its JSON value), NULL for the wrong JSON type."""
    value = F.col(name)
    json_type = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        return F.when(json_type == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, T.IntegerType):
        return F.when(json_type.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "int"))
    number = json_type.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | json_type.startswith("DECIMAL")
    return F.when(number, finite_or_null(F.try_variant_get(value, "$", "float")))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The 13 typed event fields of every decodable message, with its partition and offset.

    Fields map by exact name; a missing field, JSON null or a value of the wrong
    JSON type (text for a number, 1.0 for an integer field, a number for a text
    field) gives NULL, and extra fields are ignored.
    """
    parsed = _parsed(messages)
    accepted = parsed.where(_status(parsed).isNull())
    return (accepted.select(*keep, "_json.event.*")
            .select(*keep, *[_typed(json_name, k).alias(name) for json_name, name, k, _ in EVENT_FIELDS]))


def enrich_events(events: DataFrame) -> DataFrame:
    """Add the parsed flight date, its calendar parts and the actual delay flag."""
    date = parse_loose_date(F.col("fl_date"))
    return (events.withColumn("fl_date_ts", date)
            .withColumns(calendar_parts(F.col("fl_date_ts")))
            .withColumn("is_delay_actual", delay_flag(F.col("arr_delay"))))


ENRICHED_NAMES = ["partition", "offset", *EVENT_NAMES, "fl_date_ts", "year", "month", "dayofmonth",
                  "dayofweek", "is_delay_actual"]


def monthly_stats(enriched: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Running statistics per carrier, year and month (NULL keys form their own groups).

    With ``zero_fill`` a missing delay, distance or flag counts as 0, matching
    consumers of zero-filled messages (cancelled flights then look on time).
    """
    def measure(name: str, zero) -> Column:
        c = F.col(name)
        return F.coalesce(c, F.lit(zero).cast(enriched.schema[name].dataType)) if zero_fill else c

    return enriched.groupBy("op_carrier", "year", "month").agg(
        F.avg(measure("dep_delay", 0.0)).alias("avg_dep_delay"),
        F.avg(measure("arr_delay", 0.0)).alias("avg_arr_delay"),
        F.sum(measure("cancelled", 0)).cast("long").alias("total_cancelled"),
        F.sum(measure("diverted", 0)).cast("long").alias("total_diverted"),
        F.sum(measure("distance", 0.0).cast("double")).alias("total_distance"),
    )


def late_messages_by_month(messages: DataFrame) -> DataFrame:
    """Per carrier and flight month: messages, and those appended after the month had ended.

    Late messages still update their month in the running statistics; this
    report shows how much of each month arrived after it closed.  Appended
    dates are read in the session time zone.
    """
    enriched = enrich_events(decode_messages(messages, keep=("timestamp",)))
    late = F.to_date(F.col("timestamp")) > F.last_day(F.col("fl_date_ts"))
    return (enriched.where(F.col("fl_date_ts").isNotNull())
            .groupBy("op_carrier", "year", "month")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages")))
