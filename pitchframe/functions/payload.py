"""Extract typed columns for fields that exist only in an event's raw JSON payload."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    octet_length,
    substring_index,
    try_variant_get,
    when,
)

from pitchframe.functions import values
from pitchframe.functions.json_text import guard_numbers, with_parsed_json

# Column name -> (top-level payload key, JSON path under that key, parser input type, parser).
_PROMOTED_FIELDS = {
    "replacement_id": ("substitution", "$.replacement.id", "string", values.integer),
    "pass_type": ("pass", "$.type.name", "variant", values.text),
    "duel_type": ("duel", "$.type.name", "variant", values.text),
    "shot_first_time": ("shot", "$.first_time", "string", values.boolean),
}


def with_payload(
    events: DataFrame, *keys: str, only: Column | None = None
) -> DataFrame:
    """Add `payload`, a struct of the given top-level keys of raw_json as variants. All other keys are ignored.

    The struct is null where raw_json is not a valid JSON object or the optional `only` condition is not met.
    """
    text = col("raw_json") if only is None else when(only, col("raw_json"))
    if "substitution" in keys:
        # The substitute's id is the only payload field that needs more precision than a double provides.
        text = when(
            col("raw_json").contains("replacement"), guard_numbers(text)
        ).otherwise(text)
    return with_parsed_json(
        events,
        "payload",
        text,
        f"struct<{', '.join(f'{key}: variant' for key in keys)}>",
    )


def _may_contain_fields(field_names: list[str]) -> Column:
    """Build a prefilter that is false where raw_json has neither the fields' keys nor any Unicode-escaped letters."""
    text = col("raw_json")

    def has_keys(name: str) -> Column:
        key, path, *_ = _PROMOTED_FIELDS[name]
        outer_key = f'"{key}"'
        inner_key = f'"{path.split(".")[1]}"'
        prefix = substring_index(text, outer_key, 1)
        suffix = substring_index(text, inner_key, -1)
        return text.contains(outer_key) & (
            octet_length(prefix) + octet_length(suffix) < octet_length(text)
        )

    return reduce(
        or_, map(has_keys, field_names), text.contains("\\") & text.rlike(r"\\u00[5-7]")
    )


def with_payload_fields(
    events: DataFrame, *field_names: str, only: Column | None = None
) -> DataFrame:
    """Add the named promoted columns (all four by default) to `events` if they are missing.

    Existing columns are not recomputed. The rest are extracted from raw_json in a single parse, on rows that
    satisfy `only` and contain their keys. Absent, null or malformed values yield null.
    """
    missing = {
        name: _PROMOTED_FIELDS[name]
        for name in field_names or _PROMOTED_FIELDS
        if name not in events.columns
    }
    if not missing:
        return events
    columns = {
        name: parser(try_variant_get(f"payload.{key}", path, input_type)).value
        for name, (key, path, input_type, parser) in missing.items()
    }
    keys = [key for key, *_ in missing.values()]
    only = (
        _may_contain_fields(list(missing))
        if only is None
        else only & _may_contain_fields(list(missing))
    )
    return with_payload(events, *keys, only=only).withColumns(columns).drop("payload")
