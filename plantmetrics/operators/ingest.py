"""From landed telemetry records to typed machine readings.

Each record is decoded, parsed once against the fixed schema as text, and each
field is converted to its type on its own, so a bad field nulls only itself.
A record is rejected as ``empty``, ``not_object`` or ``missing_key``; every
other record becomes exactly one reading. Records are identified by
``(kafka_partition, kafka_offset)``; copies landed twice count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from plantmetrics.schemas import (
    RAW_JSON_SCHEMA,
    READING_COLUMNS,
    READING_FIELDS,
    RECORD_KEY,
)

# White space removed around a field's text before conversion.
_SPACE = " \t\n\r\f\u000b"

# ISO-8601 date-time: date, 'T' or space, hh:mm[:ss[.fraction]], optional Z or +hh, +hhmm or +hh:mm offset.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# Integer text with an optional decimal fraction, which is truncated.
_INT_TEXT = r"^([+-]?\d+)(\.\d*)?$"
# Decimal or exponent notation for doubles.
_DOUBLE_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A number outside of quotes that ends a value, with all that stands before it since the last one.
_BARE_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])')

# A number that the JSON parser would write in another way, from its exponent or its point on: with an exponent,
# many digits or a last 0 after the point.
_REWRITTEN = (r"(?<=[0-9])[eE][+-]?+[0-9]"
              r"|\.(?:000[0-9]*+|[0-9]{15,}+|[0-9]++(?<=[0-9]0)|(?<=[0-9]{8}\.)[0-9]++)\s*+[,}\]]")
# A text without such a number. Only points and the letter e are looked at closely, which is faster than a search.
_KEPT = r"\A[^.eE]*+(?:(?!" + _REWRITTEN + r")[.eE][^.eE]*+)*+\z"

_TRUE_WORDS = ["t", "true", "y", "yes", "1"]
_FALSE_WORDS = ["f", "false", "n", "no", "0"]

REJECT_EMPTY = "empty"
REJECT_NOT_OBJECT = "not_object"
REJECT_MISSING_KEY = "missing_key"


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_SPACE))


def to_timestamp_text(c: Column) -> Column:
    """ISO-8601 text to a timestamp; an offset is honoured, none means UTC (session zone)."""
    t = _trimmed(c)
    return F.when(t.rlike(_ISO_TS), t.try_cast("timestamp"))


def to_int_text(c: Column) -> Column:
    """Integer text, fraction truncated; exponents, other text and values beyond 32 bits give NULL.

    Plain integers take the direct cast; only text that fails it is matched
    against the pattern with a fraction.
    """
    t = _trimmed(c)
    return F.coalesce(t.try_cast("int"), F.regexp_extract(t, _INT_TEXT, 1).try_cast("int"))


def to_double_text(c: Column) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(_DOUBLE_TEXT), t.try_cast("double"))


def to_boolean_text(c: Column) -> Column:
    t = F.lower(_trimmed(c))
    return F.when(t.isin(*_TRUE_WORDS), F.lit(True)).when(t.isin(*_FALSE_WORDS), F.lit(False))


_CONVERTERS = {
    "timestamp": to_timestamp_text,
    "int": to_int_text,
    "double": to_double_text,
    "boolean": to_boolean_text,
    "string": lambda c: c,
}


def decode_payload(raw: DataFrame) -> DataFrame:
    """Adds ``text``, the record value decoded as UTF-8 (NULL when the value is NULL)."""
    return raw.withColumn("text", F.col("value").cast("string"))


def with_object(texts: DataFrame) -> DataFrame:
    """Adds ``_object``, the fields of a ``text`` that is exactly one JSON object, as written; NULL for any other text.

    The text is read as the only element of a list, beside a second, empty list. Text that
    follows the object breaks the format, ends the outer object early, or adds an element or a list;
    so one parse tells both the fields and that there is nothing else. The second list is
    named by the text's hash, a name that the text itself can't hold.

    The parser would rewrite bare numbers (``1e3`` as ``1000.0``, ``2.10`` as ``2.1``). Where
    that matters, which is in few messages, numbers are quoted first.
    """
    end = F.xxhash64("text").cast("string")
    as_written = F.when(F.col("text").rlike(_KEPT), F.col("text")).otherwise(F.regexp_replace("text", _BARE_NUMBER, '$1"$2"'))
    wrapped = F.concat(F.lit('{"message":['), as_written, F.lit('],"'), end, F.lit('":[]}'))
    lists = F.from_json(wrapped, T.MapType(T.StringType(), T.ArrayType(RAW_JSON_SCHEMA)),
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Kept short, as the JVM doesn't compile the code of the whole parse once it exceeds 8000 bytes.
    alone = ((F.map_keys("_lists") == F.array(F.lit("message"), end))
             & (F.transform(F.map_values("_lists"), lambda found: F.size(found)) == F.array(F.lit(1), F.lit(0))))
    # The parse is a column of its own, which keeps Spark from repeating it for each use.
    return (texts.withColumn("_lists", lists)
            .withColumn("_object", F.when(alone, F.get(F.col("_lists")["message"], F.lit(0)))).drop("_lists"))


def parse_records(raw: DataFrame) -> DataFrame:
    """All landed columns plus ``text``, ``reason`` (NULL when accepted) and the 29 typed fields.

    Records are not yet de-duplicated by their key.
    """
    text = F.col("text")
    empty = text.isNull() | text.rlike(r"^\s*$")
    with_json = with_object(decode_payload(raw))
    typed = [_CONVERTERS[kind](F.col(f"_object.{name}")).alias(name) for name, kind in READING_FIELDS]
    staged = with_json.select(*raw.columns, "text", F.col("_object").isNotNull().alias("_is_object"), empty.alias("_empty"), *typed)
    reason = (F.when(F.col("_empty"), F.lit(REJECT_EMPTY))
              .when(~F.col("_is_object"), F.lit(REJECT_NOT_OBJECT))
              .when(F.col("machine_id").isNull() | F.col("timestamp").isNull(), F.lit(REJECT_MISSING_KEY)))
    return staged.withColumn("reason", reason).drop("_is_object", "_empty")


def distinct_records(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed records reduced to ``columns`` (plus ``reason``), one per record key.

    De-duplicating before filtering on ``reason`` also keeps the filter above the
    parse: a filter pushed below the projection would repeat ``from_json`` for
    every column it reads.
    """
    wanted = list(dict.fromkeys([*RECORD_KEY, *columns, "reason"]))
    return parse_records(raw).select(*wanted).dropDuplicates(RECORD_KEY)


def clean_readings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings, one per distinct accepted record.

    ``keep`` lists extra landed columns (``kafka_ts``, ``value``, ...) to carry along.
    """
    extra = list(keep or [])
    records = distinct_records(raw, [*READING_COLUMNS, *extra])
    return records.where(F.col("reason").isNull()).select(*RECORD_KEY, *READING_COLUMNS, *extra)


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Every distinct record the cleaning step drops, with the reason and the decoded text."""
    records = distinct_records(raw, ["kafka_ts", "mqtt_topic", "text"])
    return records.where(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "kafka_ts", "mqtt_topic", "reason", F.col("text").alias("raw_text"))


def ingest_audit(raw: DataFrame) -> DataFrame:
    """One row: received, accepted and rejected records, success rate, latest event and arrival."""
    from plantmetrics.functions import round_half_away

    records = distinct_records(raw, ["kafka_ts", "timestamp"])
    accepted = F.col("reason").isNull()
    agg = records.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(accepted).alias("accepted"),
        F.max(F.when(accepted, F.col("timestamp"))).alias("latest_event"),
        F.max("kafka_ts").alias("latest_arrival"),
    )
    rate = F.when(F.col("received") > 0,
                  round_half_away(F.col("accepted").cast("double") / F.col("received") * 100.0, 2)) \
        .otherwise(F.lit(0.0))
    return agg.select(
        F.col("received").cast("bigint"),
        F.col("accepted").cast("bigint"),
        (F.col("received") - F.col("accepted")).cast("bigint").alias("rejected"),
        rate.alias("success_rate"),
        "latest_event",
        "latest_arrival",
    )


def topic_matches(topic: Column, pattern: str) -> Column:
    """MQTT filter match: ``+`` is exactly one level (any text without '/'), ``#`` the rest.

    Levels are compared case-sensitively and without trimming; NULL never matches.
    """
    levels = pattern.split("/")
    parts = F.split(topic, "/", -1)
    if "#" in levels:
        cut = levels.index("#")
        cond = F.size(parts) >= F.lit(cut)
        fixed = levels[:cut]
    else:
        cond = F.size(parts) == F.lit(len(levels))
        fixed = levels
    for i, level in enumerate(fixed):
        if level != "+":
            cond = cond & (F.element_at(parts, i + 1) == F.lit(level))
    return topic.isNotNull() & F.coalesce(cond, F.lit(False))


def route_topics(raw: DataFrame, pattern: str = "factory/machines/+/telemetry") -> DataFrame:
    """Landed records whose source topic matches the telemetry filter; payload unchanged."""
    return (raw.where(topic_matches(F.col("mqtt_topic"), pattern))
            .select(*RECORD_KEY, "kafka_ts", "mqtt_topic", "value")
            .dropDuplicates(RECORD_KEY))


def enrich_envelope(raw: DataFrame, bridge_id: str = "mqtt-kafka-bridge-01") -> DataFrame:
    """Each JSON-object message with ``mqtt_topic``, ``bridge_timestamp`` and ``bridge_id`` set.

    The object is parsed into a map of variants, so every other field keeps its
    JSON type and value; the three envelope fields replace same-named ones.
    """
    envelope_names = ["mqtt_topic", "bridge_timestamp", "bridge_id"]
    records = distinct_records(raw, ["kafka_ts", "mqtt_topic", "text"]).where(
        F.col("reason").isNull() | (F.col("reason") == REJECT_MISSING_KEY))
    body = F.from_json(F.col("text"), "map<string,variant>")
    kept = F.map_filter(body, lambda k, v: ~k.isin(*envelope_names))
    stamp = F.date_format(F.col("kafka_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    envelope = F.to_json(
        F.struct(F.col("mqtt_topic"), stamp.alias("bridge_timestamp"), F.lit(bridge_id).alias("bridge_id")),
        {"ignoreNullFields": "false"},
    )
    added = F.from_json(envelope, "map<string,variant>")
    # A nested object that repeats a key has no variant; such a message is extended as text.
    opened = F.regexp_replace("text", r"\s*\}\s*$", "")
    comma = F.when(opened.rlike(r"^\s*\{$"), F.lit("")).otherwise(F.lit(","))
    extended = F.concat(opened, comma, F.substring(envelope, 2, F.length(envelope)))
    message = F.coalesce(F.to_json(F.map_concat(kept, added)), extended)
    return records.select(*RECORD_KEY, message.alias("message"))


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """Typed readings, one of each set of byte-identical messages.

    The kept copy is the earliest arrival, then the smallest partition and offset.
    Messages are compared by their SHA-256 digest, so that no payload is shuffled.
    """
    digested = clean_readings(raw.withColumn("digest", F.sha2("value", 256)), ["kafka_ts", "digest"])
    first = Window.partitionBy("digest").orderBy("kafka_ts", *RECORD_KEY)
    ranked = digested.withColumn("_copy", F.row_number().over(first))
    return ranked.where(F.col("_copy") == 1).select(*RECORD_KEY, *READING_COLUMNS)


def late_readings(readings: DataFrame, delay_seconds: int = 120, bucket_seconds: int = 3600) -> DataFrame:
    """Readings that arrive behind the event-time watermark of everything that arrived before them.

    The watermark of a reading is the greatest event time among all readings
    strictly earlier in arrival order (kafka_ts, partition, offset), minus the
    delay. It is a global running maximum, computed as a scan over buckets in arrival
    order, so no task holds more than one bucket.
    """
    from plantmetrics.operators.scan import exclusive_running_max

    with_w = exclusive_running_max(
        readings, value="timestamp", order=["kafka_ts", *RECORD_KEY], time_col="kafka_ts",
        bucket_seconds=bucket_seconds, out="_w",
    )
    watermark = F.col("_w") - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = with_w.withColumn("watermark", watermark).where(
        F.col("watermark").isNotNull() & (F.col("timestamp") < F.col("watermark")))
    lateness = (F.unix_micros("watermark") - F.unix_micros("timestamp")).cast("double") / 1e6
    return late.select(*RECORD_KEY, "machine_id", "timestamp", "kafka_ts", "watermark",
                       lateness.alias("lateness_sec"))
