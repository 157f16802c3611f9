"""The layout of the raw feed: `matches/<competition>/<season>.json`, `lineups/<match>.json`, `events/<match>.json`."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, regexp_extract

FILE_KINDS = ("matches", "lineups", "events")

_PATH_ID_COUNTS = {"matches": 2, "lineups": 1, "events": 1}


def extract_path_ids(kind: str) -> list[Column]:
    """Extract the ids from `file_path`. An id is null unless the path matches the `kind` layout and it fits a bigint."""
    n_ids = _PATH_ID_COUNTS[kind]
    pattern = "^" + kind + "/(0|[1-9][0-9]*)" * n_ids + r"\.json\z"
    return [
        regexp_extract("file_path", pattern, group).try_cast("bigint")
        for group in range(1, n_ids + 1)
    ]


def is_invalid_path(kind: str) -> Column:
    """Return whether `file_path` is invalid for `kind`, such as a backup copy or a path with a zero-padded id."""
    return reduce(
        lambda a, b: a | b, [path_id.isNull() for path_id in extract_path_ids(kind)]
    )


def file_path(kind: Column, *id_columns: str) -> Column:
    """Build the file path for `kind` from the given id columns."""
    return concat(concat_ws("/", kind, *id_columns), lit(".json"))
