"""Declared schemas, required columns and keys of the tables that the library reads and writes."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A table definition: column names and SQL types, non-nullable columns, and unique keys."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


COORDINATE_TYPE = "decimal(5,2)"
XG_TYPE = "decimal(6,5)"

MATCHES = TableSpec(
    "matches",
    {
        "match_id": "bigint",
        "competition_id": "bigint",
        "season_id": "bigint",
        "match_date": "date",
        "stage": "string",
        "home_team_id": "bigint",
        "home_team": "string",
        "away_team_id": "bigint",
        "away_team": "string",
        "home_score": "smallint",
        "away_score": "smallint",
    },
    required=(
        "match_id",
        "competition_id",
        "season_id",
        "match_date",
        "home_team_id",
        "home_team",
        "away_team_id",
        "away_team",
        "home_score",
        "away_score",
    ),
    keys=(("match_id",),),
)

LINEUPS = TableSpec(
    "lineups",
    {
        "match_id": "bigint",
        "team_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "jersey": "smallint",
    },
    required=("match_id", "team_id", "player_id", "player_name"),
    keys=(("match_id", "player_id"),),
)

EVENTS = TableSpec(
    "events",
    {
        "event_id": "string",
        "match_id": "bigint",
        "idx": "int",
        "period_no": "smallint",
        "ts_ms": "bigint",
        "clock_minute": "smallint",
        "clock_second": "smallint",
        "event_type": "string",
        "possession": "int",
        "possession_team_id": "bigint",
        "play_pattern": "string",
        "team_id": "bigint",
        "player_id": "bigint",
        "player_position": "string",
        "x": COORDINATE_TYPE,
        "y": COORDINATE_TYPE,
        "end_x": COORDINATE_TYPE,
        "end_y": COORDINATE_TYPE,
        "under_pressure": "boolean",
        "related_events": "array<string>",
        "pass_recipient_id": "bigint",
        "pass_outcome": "string",
        "shot_outcome": "string",
        "shot_xg": XG_TYPE,
        "shot_body_part": "string",
        "shot_type": "string",
        "card": "string",
        "raw_json": "string",
    },
    required=(
        "event_id",
        "match_id",
        "idx",
        "period_no",
        "ts_ms",
        "clock_minute",
        "clock_second",
        "event_type",
        "under_pressure",
        "raw_json",
    ),
    keys=(("event_id",), ("match_id", "idx")),
)

# Payload fields used by checks and analyses. They are stored as columns so that jobs don't have to scan raw_json.
PROMOTED_COLUMNS = {
    "replacement_id": "bigint",
    "pass_type": "string",
    "duel_type": "string",
    "shot_first_time": "boolean",
}
PROMOTED_EVENTS = TableSpec(
    "events", EVENTS.columns | PROMOTED_COLUMNS, EVENTS.required, EVENTS.keys
)
TYPED_EVENT_COLUMNS = tuple(
    name for name in PROMOTED_EVENTS.columns if name != "raw_json"
)

DELIVERIES = TableSpec(
    "deliveries",
    {
        "delivery_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
)

COMPETITIONS = TableSpec(
    "competitions",
    {
        "entry_no": "bigint",
        "competition_id": "bigint",
        "season_id": "bigint",
        "competition_name": "string",
        "season_name": "string",
    },
)

WITHDRAWALS = TableSpec(
    "withdrawals",
    {"match_id": "bigint", "withdrawn_at": "timestamp_ntz", "reason": "string"},
)

SEASON = ("competition_id", "season_id")


class Tables(NamedTuple):
    """The three typed tables, with one row per match, per player in a match lineup, and per event, respectively."""

    matches: DataFrame
    lineups: DataFrame
    events: DataFrame


class Landing(NamedTuple):
    """Raw match, lineup and event JSON files, with one row per file delivery."""

    matches: DataFrame
    lineups: DataFrame
    events: DataFrame
