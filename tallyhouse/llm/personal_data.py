"""PII formats for pseudonymisation, with rules to detect, validate and rewrite each one.

A valid value is encoded as a list of symbols, each less than its radix. Any other such list can be
written back in the value's original layout to produce another valid value.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tallyhouse.llm.columns import let


@dataclass(frozen=True)
class PiiFormat:
    """Detection and rewrite rules for one type of PII.

    ``symbols``, ``radices`` and ``write`` are only applied to values that pass validation.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds to prevent matches inside a longer word or a dotted or hyphenated number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_numbers(value: Column, pattern: str = "[0-9]+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def interleave(segments: Column, replacements: Column) -> Column:
    """Rebuild a string by alternating its unmatched segments with the match replacements."""
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(split(value, "[0-9]"), split(digits, ""))


def _digit_format(
    name: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    private: Callable[[Column], Column],
    rebuild_digits: Callable[[Column, Column], Column],
) -> PiiFormat:
    """Build a numeric format that pseudonymises the digits selected by ``private``.

    ``rebuild_digits`` adds the remaining digits, such as a preserved prefix or check digits.
    """
    return PiiFormat(
        name,
        _with_boundaries(pattern),
        is_valid,
        lambda value: _extract_numbers(private(value), "[0-9]"),
        lambda value: array_repeat(lit(10), length(private(value))),
        lambda value, symbols: let(
            array_join(symbols.cast("array<string>"), ""),
            lambda new_digits: _replace_digits(
                value, rebuild_digits(value, new_digits)
            ),
        ),
    )


def _luhn_remainder(digits: Column) -> Column:
    weighted = transform(
        reverse(_extract_numbers(digits, "[0-9]")),
        lambda digit, i: when((i % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(
            digit
        ),
    )
    return aggregate(weighted, lit(0), lambda acc, digit: acc + digit) % 10


def _add_card_check_digit(value: Column, private: Column) -> Column:
    payload = concat(substring(value, 1, 1), private)
    check_digit = (10 - _luhn_remainder(concat(payload, lit("0")))) % 10
    return concat(payload, check_digit.cast("string"))


# The first digit (the major industry identifier) is preserved.
CARD = _digit_format(
    "card",
    "[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
    lambda value: _luhn_remainder(value) == 0,
    lambda value: regexp_extract(_extract_digits(value), "^.(.*).$", 1),
    _add_card_check_digit,
)


def _iban_remainder(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _add_iban_check_digits(value: Column, private: Column) -> Column:
    provisional_iban = _replace_digits(value, concat(lit("00"), private))
    return concat(
        format_string("%02d", 98 - _iban_remainder(provisional_iban)), private
    )


IBAN = _digit_format(
    "iban",
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{0,3}[0-9])",
    lambda value: (_iban_remainder(value) == 1) & (length(_extract_digits(value)) >= 8),
    lambda value: substr(_extract_digits(value), lit(3)),
    _add_iban_check_digits,
)


def _country_code(value: Column) -> Column:
    """Extract a one-digit calling code, or the first two digits of a longer one."""
    return regexp_extract(regexp_replace(value, "[^+0-9]", ""), r"^\+([17]|..)", 1)


PHONE = _digit_format(
    "phone",
    r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:[ .-]?[0-9]){7,14}",
    lambda value: length(_extract_digits(value)).between(8, 15),
    lambda value: substr(_extract_digits(value), length(_country_code(value)) + 1),
    lambda value, private: concat(_country_code(value), private),
)

# SSNs with area number 666 or an all-zero part are never issued.
SOCIAL_SECURITY = PiiFormat(
    "ssn",
    _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    lambda value: transform(
        _extract_numbers(value),
        lambda part, i: part - 1 - ((i == 0) & (part > 666)).cast("int"),
    ),
    lambda value: lit([898, 99, 9999]),
    lambda value, symbols: format_string(
        "%03d-%02d-%04d",
        symbols[0] + 1 + (symbols[0] >= 665).cast("int"),
        symbols[1] + 1,
        symbols[2] + 1,
    ),
)

IP_ADDRESS = PiiFormat(
    "ip_address",
    _with_boundaries(r"(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}"),
    lambda value: array_max(_extract_numbers(value)) <= 255,
    _extract_numbers,
    lambda value: lit([256] * 4),
    lambda value, symbols: array_join(symbols.cast("array<string>"), "."),
)

# The years 1900 to 2099 contain exactly 17 * 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
_YEAR = "(?:19|20)[0-9]{2}"


def _date_format(pattern: str, date_format: str) -> PiiFormat:
    def to_day_offset(value: Column) -> Column:
        return datediff(try_to_date(value, date_format), lit(_FIRST_DAY))

    radix = _DAY_RADICES[1]
    return PiiFormat(
        "date",
        _with_boundaries(pattern),
        lambda value: to_day_offset(value).isNotNull(),
        lambda value: let(
            to_day_offset(value), lambda n: array((n / radix).cast("int"), n % radix)
        ),
        lambda value: lit(_DAY_RADICES),
        lambda _, symbols: F.date_format(
            date_add(lit(_FIRST_DAY), symbols[0] * radix + symbols[1]), date_format
        ),
    )


# Slash-separated dates are parsed month-first, falling back to day-first if that is invalid.
DATES = (
    _date_format(_YEAR + "-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\." + _YEAR, "dd.MM.yyyy"),
    _date_format("[0-9]{2}/[0-9]{2}/" + _YEAR, "MM/dd/yyyy"),
    _date_format("[0-9]{2}/[0-9]{2}/" + _YEAR, "dd/MM/yyyy"),
)

_LOCAL_PART_CHAR = "[0-9A-Za-z](?=[^@]*@)"


def _local_part_chars(value: Column) -> Column:
    return regexp_extract_all(value, lit(_LOCAL_PART_CHAR), 0)


def _alphabet(char: Column) -> Column:
    letters = when(char <= "Z", string.ascii_uppercase).otherwise(
        string.ascii_lowercase
    )
    return when(char <= "9", string.digits).otherwise(letters)


def _replace_local_part(value: Column, symbols: Column) -> Column:
    new_chars = zip_with(
        _local_part_chars(value),
        symbols,
        lambda char, n: substr(_alphabet(char), n + 1, lit(1)),
    )
    return interleave(split(value, _LOCAL_PART_CHAR), new_chars)


# Only ASCII letters and digits in the local part are replaced. Case, other characters and the
# domain are preserved.
EMAIL = PiiFormat(
    "email",
    r"(?<![\p{IsLatin}0-9])[\p{IsLatin}0-9][\p{IsLatin}0-9._%+-]{0,63}+"
    r"@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    lambda value: size(_local_part_chars(value)) > 0,
    lambda value: transform(
        _local_part_chars(value), lambda char: position(char, _alphabet(char)) - 1
    ),
    lambda value: transform(
        _local_part_chars(value), lambda char: length(_alphabet(char))
    ),
    _replace_local_part,
)

FORMATS = (EMAIL, IBAN, CARD, PHONE, SOCIAL_SECURITY, IP_ADDRESS, *DATES)
