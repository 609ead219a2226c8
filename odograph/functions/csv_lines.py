"""Parsing of trip CSV lines: the five message fields, with RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions.logic import evaluate_once
from odograph.functions.validation import validate_fields
from odograph.schemas import MESSAGE_KEYS

HEADER = ",".join(MESSAGE_KEYS)

_LINE_SCHEMA = ", ".join(
    f"{name} string" for name in ("lead", *MESSAGE_KEYS, "malformed")
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(MESSAGE_KEYS))}\z"


def is_empty_or_header(line: Column) -> Column:
    """Check whether a line is empty or a header, regardless of its position in the file."""
    return line.isin("", HEADER)


def judge_line(line: Column) -> Column:
    """Parse and validate a CSV line. See ``functions.validation`` for the result struct."""

    def validate_record(fields: Column) -> Column:
        format_errors = {
            "bad_fields": fields.isNull() | fields["malformed"].isNotNull()
        }
        return validate_fields(
            fields, lambda name: fields[name].isNotNull(), format_errors
        )

    # Null out malformed lines first: the parser fails the job on a line with thousands of fields.
    # It also strips a leading byte order mark, so prepend an empty field to preserve it.
    safe_line = F.when(line.rlike(_LINE_PATTERN), F.concat(F.lit(","), line))
    return evaluate_once(
        F.from_csv(safe_line, _LINE_SCHEMA, _CSV_OPTIONS), validate_record
    )
