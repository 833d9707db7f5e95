"""Strictly typed accessors for JSON stored as ``variant``.

Spark's built-in casts are lenient: they coerce "17" to a number and 17 to a string. These accessors
return null for the wrong JSON type, so that a mistyped field is not treated as valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_add,
    dayofyear,
    explode,
    format_string,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    weekofyear,
    when,
    xxhash64,
)

# ISO-8601 timestamps with an explicit UTC offset: the common format, which Spark casts directly,
# and the other calendar date formats, such as basic format, omitted seconds or a decimal comma.
_COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?=\d{8}T\d{4}(?!:)|\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d))"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_WEEK_OR_ORDINAL_DATE_PATTERN = r"\A(\d{4})(-?)(?:W(\d\d)\2([1-7])|(\d{3}))(?=T)"

# A variant stores numbers with an exponent or 38 digits as doubles, which can lose precision.
_LOSSY_NUMBER_PATTERN = r"[0-9][eE][-+]?[0-9]|[0-9.]{38}"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless the entire text is one valid JSON value.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, the text is
    parsed as the first element of an array, followed by its own hash as a sentinel. The result
    passes through a generator so that downstream filters do not each parse the text again.
    """
    sentinel = xxhash64(text)
    pair = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_fully_parsed = try_variant_get("_pair", "$[1]", "long") == sentinel
    value = when(is_fully_parsed, try_variant_get("_pair", "$[0]", "variant"))
    return (
        df.withColumn("_pair", pair)
        .withColumn(output_col, explode(array(value)))
        .drop("_pair")
    )


def may_lose_precision(text: Column) -> Column:
    """Check whether JSON text may contain a number that loses precision when parsed."""
    return text.rlike(_LOSSY_NUMBER_PATTERN)


def parse_json_verbatim(text: Column, marker: Column) -> Column:
    """Parse valid JSON into a variant, preserving each number's original text as a string.

    These strings are prefixed with ``marker``, an integer absent from the text, such as its hash.
    """
    replacement = format_string('$1"%d#$2"', marker)
    return try_parse_json(regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement))


def to_json_verbatim(value: Column, marker: Column) -> Column:
    """Serialise part of a ``parse_json_verbatim`` result, restoring the original number text."""
    marker_pattern = format_string('"%d#([^"]*)"', marker)
    return regexp_replace(to_json(value), marker_pattern, lit("$1"))


def get_field(value: Column | str, name: str) -> Column:
    """Return a field of a JSON object, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def _cast_if_type(value: Column, variant_type: str) -> Column:
    return when(schema_of_variant(value) == variant_type, value.try_cast(variant_type))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_type(value, "BOOLEAN")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of field names to variants."""
    return value.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(type_name == "void", "null")
        .when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(type_name.isNotNull(), "number")
    )


def normalise_iso_date(text: Column) -> Column:
    """Convert the week date or ordinal date in an ISO-8601 timestamp, if any, to a calendar date."""
    year, week, weekday, ordinal = (
        regexp_extract(text, _WEEK_OR_ORDINAL_DATE_PATTERN, group).try_cast("int")
        for group in (1, 3, 4, 5)
    )
    jan_4 = make_date(year, lit(1), lit(4))
    week_date_offset = 7 * (week - 1) + weekday - 1 - F.weekday(jan_4)
    calendar_date = date_add(jan_4, coalesce(ordinal - 4, week_date_offset))
    is_valid = (dayofyear(calendar_date) == ordinal) | (
        weekofyear(calendar_date) == week
    )
    date_str = when(is_valid, calendar_date.cast("string"))
    separator = regexp_extract(text, _WEEK_OR_ORDINAL_DATE_PATTERN, 2)
    normalised = regexp_replace(
        text, lit(_WEEK_OR_ORDINAL_DATE_PATTERN), replace(date_str, lit("-"), separator)
    )
    return when(text.rlike(_WEEK_OR_ORDINAL_DATE_PATTERN), normalised).otherwise(text)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 calendar timestamp with Z or an offset. Returns null for other text."""
    extended = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    with_seconds = replace(extended, lit(":."), lit(":00."))
    normalised = when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds
    )
    return normalised.try_cast("timestamp")
