"""Parse CSV text in string columns, and convert between typed values and CSV fields.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting. These
expressions support strict validation of many files with different headers. All patterns use
possessive quantifiers, so they never backtrack and run in linear time on input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
# Lenient field pattern for tokenizing: an unclosed quote consumes the rest of the input.
_ANY_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# Strict RFC 4180 field pattern: either fully quoted or containing no quotes.
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|[^,"]*+)'

_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_HEX_BYTES_PATTERN = r"\A\\x(?:\p{XDigit}{2})*+\z"


def split_records(csv_text: Column) -> Column:
    """Split file contents into records, header first. Empty lines and blank files yield no records."""
    record_pattern = (
        rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+)"
    )
    content = F.when(csv_text.rlike(r"\A\s*+\z"), F.lit("")).otherwise(csv_text)
    return F.regexp_extract_all(content, F.lit(record_pattern), 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_ANY_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any malformed text after the closing quote."""
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*+)'
    quoted_text, trailing_text = (
        F.regexp_extract(field, pattern, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def is_well_formed(record: Column) -> Column:
    """Check whether a record's quotes are balanced and enclose entire fields."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
    )


def is_number(field: Column) -> Column:
    """Check whether a field is a decimal number of any magnitude."""
    return field.rlike(_NUMBER_PATTERN)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid for that type.

    ``12.0`` parses as the integer 12, because exporters write integer columns with nulls that way.
    """
    if isinstance(data_type, StringType):
        return F.nullif(field, F.lit(""))
    if isinstance(data_type, BinaryType):
        return F.when(
            field.rlike(_HEX_BYTES_PATTERN), F.unhex(F.substr(field, F.lit(3)))
        )
    type_name = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        integer_part = F.substring_index(field, ".", 1)
        return F.when(field.rlike(_INTEGER_PATTERN), integer_part.try_cast(type_name))
    if isinstance(data_type, DecimalType):
        return F.when(is_number(field), field.try_cast(type_name))
    if isinstance(data_type, DateType):
        return F.when(field.rlike(_ISO_DATE_PATTERN), field.try_cast(type_name))
    return F.when(field != "", field.try_cast(type_name))


def serialize_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value to text that round-trips losslessly through ``parse_field``."""
    if isinstance(data_type, BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(value)))
    if isinstance(data_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(value)
    return value.cast("string")
