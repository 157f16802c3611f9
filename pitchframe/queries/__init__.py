"""Expose every job as a function of (spark, data_dir), where data_dir is a `DataFolder` of input tables.

Jobs write their output to a new folder under `spark.checkpoint.dir` and never modify their inputs. To choose the
location, call the job in `plans` or `streaming`, or use the command line.

The `sql` folder reimplements many queries in DuckDB SQL to verify their results independently.
"""

import inspect
from collections.abc import Callable

from pitchframe.queries import (
    expected_goals,
    landed_files,
    loading,
    quality,
    streams,
    team_play,
)


def get_query_registry() -> dict[str, Callable]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            landed_files,
            loading,
            quality,
            team_play,
            expected_goals,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
