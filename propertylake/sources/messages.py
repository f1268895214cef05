"""The sale topic: decoding JSON messages into records and encoding records as messages.

A message value is UTF-8 JSON holding one sale object or an array of them.
Decoding is a projection plus an explode, so the same functions serve a
batch read of the topic and a streaming one. A message is exactly one of:
decoded into one or more records, an empty array (no records, not an
error), or rejected. Rejected messages keep their original bytes so a
consumer never stops on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propertylake.functions.values import parse_integer
from propertylake.schema import EXTERNAL_NAMES, EXTERNAL_SCHEMA, RAW_COLUMNS

RECORDS_SCHEMA = T.ArrayType(EXTERNAL_SCHEMA)
# A JSON number as the value of a known field. A quote before a colon always ends a key.
_FIELDS = "|".join(rf"\Q{name}\E" for name in EXTERNAL_NAMES.values())
NUMBER_FIELD = rf'((?<!\\)"(?:{_FIELDS})"\s*:\s*)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])'

# A number that parsing could print anew: one with decimals or an exponent.
DECIMAL_NUMBER = r":\s*-?[0-9]+[.eE]"


def message_text(value: Column) -> Column:
    """The message bytes read as UTF-8 text (not validated)."""
    return value.cast("string")


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with no more text after it.

    In an array of its own it is the only element, and before another element
    it is the first of two. Text that closes the array itself can't be both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def decoded_records(value: Column) -> Column:
    """The message's sale objects as an array of structs, or NULL when undecodable.

    NULL for a NULL value, bytes that are not UTF-8 or text that is not a JSON
    object or array of objects; an array element that is not an object comes
    back as a NULL element. A lone object gives a one-element array.
    """
    # Parsing would print decimals anew (2.5E7 for 25000000.0), so numbers are read as text.
    text = message_text(value)
    quoted = F.when(text.rlike(DECIMAL_NUMBER), F.regexp_replace(text, NUMBER_FIELD, '$1"$2"')).otherwise(text)
    return parsed_objects(text, quoted, RECORDS_SCHEMA)


def parsed_objects(text: Column, source: Column, schema: T.ArrayType | str) -> Column:
    """``source`` parsed as an array of objects with the fields of ``schema``; NULL if ``text`` is not one JSON value."""
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    return F.when(F.is_valid_utf8(text) & is_one_value(text), F.from_json(source, schema, options))


def parsed_records(value: Column) -> Column:
    """Like :func:`decoded_records` but with one field only, for counting and checking records."""
    text = message_text(value)
    return parsed_objects(text, text, "array<struct<price: string>>")


def is_undecodable(value: Column) -> Column:
    """Whether a message is rejected, found without reading its fields."""
    return is_rejected(parsed_records(value))


def is_rejected(records: Column) -> Column:
    """True when the decoded array is NULL or holds a NULL (non-object) element."""
    return F.coalesce(F.exists(records, lambda r: r.isNull()), F.lit(True))


def parse_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, value and ``records``, each value parsed once."""
    return messages.select("partition", "offset", "value", decoded_records(F.col("value")).alias("records"))


def explode_records(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per sale record of parsed messages, after their columns ``keep``; rejected messages give none."""
    records = F.col("records")
    decoded = parsed.select(
        *keep, F.posexplode(F.when(~is_rejected(records), records)).alias("element", "record")
    )
    return decoded.select(
        *keep,
        F.col("element").cast("int").alias("element"),
        *[F.col("record").getField(EXTERNAL_NAMES[name]).alias(name) for name in RAW_COLUMNS],
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per sale record: partition, offset, element and the sixteen fields.

    Keys match the external names exactly; unknown keys are ignored, a
    missing key or JSON null gives NULL and a JSON number keeps its text.
    ``element`` is the 0-based array position (0 for a bare object). Each
    value is parsed once; a rejected message explodes to no rows.
    """
    return explode_records(parse_messages(messages).drop("value"))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with their original bytes.

    A NULL value, bytes that are not UTF-8 JSON, JSON that is neither an
    object nor an array, or an array holding anything but objects.
    """
    return messages.where(is_undecodable(F.col("value"))).select("partition", "offset", "value")


def rejection_reason(value: Column) -> Column:
    """Why a rejected message could not be decoded (NULL for a decodable one).

    One of ``null value``, ``not UTF-8``, ``not JSON``, ``not an object or
    array`` and ``non-object array element``.
    """
    text = message_text(value)
    parsed = F.try_parse_json(text)
    kind = F.schema_of_variant(parsed)
    return (
        F.when(~is_undecodable(value), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(text), F.lit("not UTF-8"))
        .when(parsed.isNull() | ~is_one_value(text), F.lit("not JSON"))
        .when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), F.lit("not an object or array"))
        .otherwise(F.lit("non-object array element"))
    )


def rejected_message_reasons(messages: DataFrame) -> DataFrame:
    """Rejected messages counted per reason, for watching feed health."""
    return (
        messages.select(rejection_reason(F.col("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def encode_messages(raw: DataFrame) -> DataFrame:
    """Keyless messages, each a one-element JSON array of the record's external fields.

    price is a JSON integer when its text is a whole number and null
    otherwise; the other fields are their text. NULL fields are left out.
    """
    fields = []
    for name in RAW_COLUMNS:
        value = parse_integer(F.col(name)) if name == "price" else F.col(name)
        fields.append(value.alias(EXTERNAL_NAMES[name]))
    return raw.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.array(F.struct(*fields))).cast("binary").alias("value"),
    )


def preview_messages(messages: DataFrame) -> DataFrame:
    """partition, offset and the value as text, nothing parsed or dropped.

    A value that is not valid UTF-8 shows as NULL text.
    """
    return messages.select("partition", "offset", F.try_validate_utf8(message_text(F.col("value"))).alias("text"))


def publish_messages(messages: DataFrame, format: str = "kafka", path: str | None = None, **options) -> None:
    """Publish key/value messages with a batch writer.

    ``format="kafka"`` needs the Kafka connector and ``kafka.bootstrap.servers``
    and ``topic`` options. ``format="text"`` writes the values, one per line,
    to ``path`` for offline use.
    """
    if format == "text":
        messages.select(message_text(F.col("value")).alias("value")).write.mode(
            options.pop("mode", "errorifexists")
        ).text(path)
        return
    messages.write.format(format).options(**options).save()


def read_messages(spark, format: str = "kafka", path: str | None = None, schema: T.StructType | None = None, **options) -> DataFrame:
    """Subscribe to the sale topic as a stream.

    With Kafka, pass ``kafka.bootstrap.servers`` and ``subscribe``; the start
    position defaults to the latest offset. A file format (``parquet``,
    ``json``) replays a stored copy of the topic from ``path`` with ``schema``.
    """
    reader = spark.readStream.format(format)
    if format == "kafka":
        options.setdefault("startingOffsets", "latest")
    if schema is not None:
        reader = reader.schema(schema)
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()
