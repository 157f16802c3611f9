"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

Each `.sql` file is named after its query and favours the literal definition over performance. An
`-- include <name>` line expands to the statement in `<name>.sql`; files in `shared` are only used as includes.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = (files(__name__) / f"{name}.sql").read_text().rstrip()
    return re.sub(
        r"^ *-- include ([\w/]+)$",
        lambda match: statement(match[1]),
        sql,
        flags=re.MULTILINE,
    )


def get_statements() -> dict[str, str]:
    """Return all SQL statements, keyed by query name."""
    names = sorted(
        resource.name.removesuffix(".sql")
        for resource in files(__name__).iterdir()
        if ".sql" in resource.name
    )
    return {name: statement(name) for name in names}
