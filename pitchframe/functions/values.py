"""Parsers that convert JSON values to typed columns and distinguish missing values from malformed ones.

Numbers and booleans may be quoted, so their parsers take a string. Text, ids, dates and times must be JSON
strings, so their parsers take a variant. In both cases an absent path or a JSON null is treated as missing.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    forall,
    get,
    is_variant_null,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rpad,
    schema_of_variant,
    size,
    substring,
    transform,
    when,
)

from pitchframe.functions.json_text import NUMBER_MARKER
from pitchframe.schema import COORDINATE_TYPE

_NUMBER = rf"^(?:{NUMBER_MARKER})?+(-?\d+(\.\d+)?([eE][+-]?\d{{1,3}})?)\z"
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_CLOCK = r"^\d\d:[0-5]\d:[0-5]\d(\.\d{1,3})?\z"
_UUID_DECORATION = r"^urn:uuid:|[{}-]"
_UUID_DIGITS = (
    r"^(\p{XDigit}{8})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{12})\z"
)
_CANONICAL_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


class Reading(NamedTuple):
    """A parsed value and whether it was present in the source. It is malformed if `given` is true and `value` is null."""

    value: Column
    given: Column

    def or_default(self, default: Column) -> "Reading":
        """Replace missing values with `default`. Malformed values stay null."""
        return Reading(when(self.given, self.value).otherwise(default), lit(True))


def _is_present(variant: Column) -> Column:
    return variant.isNotNull() & ~is_variant_null(variant)


def parse_decimal(token: Column, sql_type: str) -> Reading:
    """Parse a numeric literal, rounding half away from zero to fit `sql_type`."""
    return Reading(
        regexp_extract(token, _NUMBER, 1).try_cast(sql_type), token.isNotNull()
    )


def integer(token: Column, sql_type: str = "bigint") -> Reading:
    """Parse an integer within the range of `sql_type`. Accepts 3.0 and 3e0, but not 3.5."""
    direct_cast = token.try_cast(sql_type)
    number = parse_decimal(token, "decimal(38,19)").value
    value = when(direct_cast.cast("string") == token, direct_cast).when(
        number % 1 == 0, number.try_cast(sql_type)
    )
    return Reading(value, token.isNotNull())


def boolean(token: Column) -> Reading:
    """Parse the literals true and false. Numbers and other strings are malformed."""
    return Reading(
        when(token.isin("true", "false"), token == "true"), token.isNotNull()
    )


def text(variant: Column) -> Reading:
    """Read a JSON string unchanged. Any other type is malformed."""
    token = variant.cast("string")
    is_string = (schema_of_variant(variant) == "STRING") & ~token.startswith(
        NUMBER_MARKER
    )
    return Reading(when(is_string, token), token.isNotNull())


def parse_date(variant: Column) -> Reading:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    token = variant.cast("string")
    return Reading(when(token.rlike(_DATE), token.try_cast("date")), token.isNotNull())


def parse_time_ms(variant: Column) -> Reading:
    """Parse an HH:MM:SS time with up to three fractional digits into milliseconds."""
    token = variant.cast("string")
    hours, minutes, seconds = (
        substring(token, start, 2).try_cast("bigint") for start in (1, 4, 7)
    )
    milliseconds = rpad(substring(token, 10, 3), 3, "0").try_cast("bigint")
    value = ((hours * 60 + minutes) * 60 + seconds) * 1000 + milliseconds
    return Reading(when(token.rlike(_CLOCK), value), token.isNotNull())


def uuid(variant: Column) -> Reading:
    """Parse a UUID in any common format and normalise it to lower-case 8-4-4-4-12."""
    raw_text = text(variant)
    digits = regexp_replace(raw_text.value, _UUID_DECORATION, "")
    normalised = lower(regexp_replace(digits, _UUID_DIGITS, "$1-$2-$3-$4-$5"))
    token = variant.cast("string")
    value = when(token.rlike(rf"^{_CANONICAL_UUID}\z"), token).when(
        digits.rlike(_UUID_DIGITS), normalised
    )
    return Reading(value, raw_text.given)


def parse_uuid_list(variant: Column) -> Reading:
    """Parse an array of UUIDs, preserving order and duplicates. Any invalid element makes the array malformed."""
    ids = transform(
        variant.try_cast("array<variant>"), lambda element: uuid(element).value
    )
    # Filtering a one-element array validates and returns the ids while evaluating them only once.
    validated = F.filter(
        array(ids),
        lambda candidate: forall(candidate, lambda element: element.isNotNull()),
    )
    return Reading(get(validated, 0), _is_present(variant))


def parse_location(variant: Column) -> tuple[Reading, Reading]:
    """Parse the x and y coordinates from a location array.

    `[]` is treated as missing and a third element is ignored. For a single-element array, y is malformed.
    For a non-array value, both coordinates are malformed.
    """
    elements = variant.try_cast("array<string>")
    is_non_array = elements.isNull() & _is_present(variant)
    x, y = (
        parse_decimal(get(elements, position), COORDINATE_TYPE) for position in (0, 1)
    )
    has_one_element = size(elements).eqNullSafe(1)
    return Reading(x.value, x.given | is_non_array), Reading(
        y.value, y.given | is_non_array | has_one_element
    )
