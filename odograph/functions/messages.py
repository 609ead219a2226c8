"""Trip messages: JSON objects with the keys ``schemas.MESSAGE_KEYS``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions.clock import format_time, from_epoch_millis
from odograph.functions.logic import any_of, evaluate_once
from odograph.functions.points import format_point, lon_lat
from odograph.functions.validation import validate_fields
from odograph.schemas import MESSAGE_KEYS, SAVED_RECORD

# Errors in the message structure, as opposed to an unparseable point or timestamp.
SCHEMA_ERRORS = ("bad_json", "missing_key", "bad_region", "bad_datasource")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse the fields in ``fields_ddl``. Null unless ``text`` is exactly one strict JSON object.

    ``from_json`` stops after the first value and ignores trailing content, so the text is wrapped
    in an array with a sentinel that must be parsed as the second element. The parser also recovers
    from some syntax errors, which can only be detected through the corrupt-record column.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    schema = f"items array<struct<{fields_ddl}, _seal: variant>>, corrupt string"

    def unwrap_if_valid(parsed: Column) -> Column:
        parsed_sentinel = F.get(parsed["items"], 1)["_seal"].try_cast("bigint")
        return F.when(
            parsed["corrupt"].isNull() & (parsed_sentinel == sentinel),
            F.get(parsed["items"], 0),
        )

    return evaluate_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def json_string(variant: Column) -> Column:
    """Extract a JSON string from a variant. Return null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def judge_message(body: Column) -> Column:
    """Parse and validate a message body. See ``functions.validation`` for the result struct."""

    def validate_record(message: Column) -> Column:
        format_errors = {
            "bad_json": message.isNull(),
            "missing_key": any_of(message[key].isNull() for key in MESSAGE_KEYS),
        }

        def has_value(key: str) -> Column:
            return ~F.is_variant_null(message[key])

        raw_fields = F.struct(
            *(json_string(message[key]).alias(key) for key in MESSAGE_KEYS)
        )
        return evaluate_once(
            raw_fields, lambda raw: validate_fields(raw, has_value, format_errors)
        )

    # Parse as variants to distinguish missing keys, JSON nulls and numbers from strings.
    fields_ddl = ", ".join(f"{key}: variant" for key in MESSAGE_KEYS)
    return evaluate_once(parse_json_object(body, fields_ddl), validate_record)


def parse_saved_records(file_text: Column) -> Column:
    """The ``message_id`` and ``body`` of each record of a saved envelope, ``{"Records": [...]}``.

    Null if the file is anything else. A body that is absent or not a JSON string is null.
    """

    def to_record(raw_record: Column) -> Column:
        body = json_string(raw_record["body"])
        return F.struct(raw_record["messageId"].alias("message_id"), body.alias("body"))

    records_variant = parse_json_object(file_text, "Records: variant")["Records"]
    # Variants reject duplicate keys at any depth. Fall back to parsing only the required fields,
    # one record at a time.
    json_records = parse_json_object(file_text, "Records: array<string>")["Records"]
    fallback_records = F.transform(
        json_records, lambda text: F.from_json(text, SAVED_RECORD)
    )
    records = F.coalesce(
        records_variant.try_cast(f"array<{SAVED_RECORD}>"), fallback_records
    )
    return F.transform(records, to_record)


def encode_message() -> Column:
    """Serialize a flat trip as a JSON message body."""
    values = (
        F.col("region"),
        format_point(*lon_lat("origin")),
        format_point(*lon_lat("destination")),
        format_time(F.col("datetime")),
        F.col("datasource"),
    )
    message = F.struct(*(value.alias(key) for value, key in zip(values, MESSAGE_KEYS)))
    return F.to_json(message, {"ignoreNullFields": "false"})


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse a queue attribute of 1 to ``max_digits`` digits. Return null for other input."""
    return F.regexp_extract(text, rf"\A\d{{1,{max_digits}}}\z", 0).try_cast("bigint")


def sent_time(sent_timestamp: Column) -> Column:
    """Parse a message's send time from epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return from_epoch_millis(parse_unsigned_int(sent_timestamp, max_digits=13))
