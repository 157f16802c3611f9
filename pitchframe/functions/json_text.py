"""Strict JSON parsing that preserves numeric precision.

For duplicate keys in an object, the last value is used, provided `session.configure_session` has been applied.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    to_json,
    when,
)

# The marker is random so that input data cannot spoof it. It never appears in the output.
NUMBER_MARKER = secrets.token_hex(8)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL = r"-?[0-9.]{1,38}+(?![0-9.eE])"
_ANY_NUMBER = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+(?:[,\]}]|\z))"
)
_UP_TO_INEXACT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_DECIMAL})*+)({_ANY_NUMBER})'
# Prefilter that matches part of every inexact number. Much faster than scanning through each JSON string.
_INEXACT_NUMBER_HINT = r"[0-9](?:[eE][+-]?+[0-9]++\s*+(?:[,\]}]|\z)|[0-9.]{38})"


def with_parsed_json(
    df: DataFrame, name: str, text: Column, sql_type: str
) -> DataFrame:
    """Parse `text` as `sql_type` into column `name`. Null unless the text is exactly one valid JSON value of that type.

    Spark ignores content after the first value and returns partial results for malformed JSON. To detect this, the
    text is wrapped in an envelope between two marker keys. The parsed envelope has exactly those two keys only if
    the value has no trailing content.
    """
    envelope = concat(
        lit(f'{{"envelope":{{"{NUMBER_MARKER}":['),
        text,
        lit(f'],"{NUMBER_MARKER}.":[]}}}}'),
    )
    parsed = from_json(
        envelope,
        f"envelope map<string, array<{sql_type}>>, error string",
        _STRICT_JSON_OPTIONS,
    )
    values_sql = f"{name}.envelope['{NUMBER_MARKER}']"
    is_valid = f"{name}.error IS NULL AND map_keys({name}.envelope) = array('{NUMBER_MARKER}', '{NUMBER_MARKER}.') AND size({values_sql}) = 1"
    return df.withColumn(name, parsed).withColumn(
        name, expr(f"IF({is_valid}, {values_sql}[0], NULL)")
    )


def guard_numbers(text: Column) -> Column:
    """Replace JSON numbers that Spark would round to doubles with marker-prefixed strings.

    This applies to numbers with an exponent or more than 38 digits. The parsers in `values` read them as numbers,
    and `to_json_text` restores the original literals.
    """
    guarded = regexp_replace(text, _UP_TO_INEXACT_NUMBER, f'$1"{NUMBER_MARKER}$2"')
    return when(text.rlike(_INEXACT_NUMBER_HINT), guarded).otherwise(text)


def to_json_text(variant: Column) -> Column:
    """Serialise a variant parsed from `guard_numbers` output back to JSON without losing numeric precision."""
    return regexp_replace(to_json(variant), f'"{NUMBER_MARKER}([^"]*)"', "$1")
