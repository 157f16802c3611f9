"""Parse nested JSON documents into typed match listing, player and event records.

Each record type has a declared document schema and one `Reading` per column. Parsing returns the typed values
along with the names of `missing` (required only) and `malformed` columns, so a single pass supports both
loading and auditing. Files with no records produce one placeholder row with `is_record` set to false.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    parse_json,
    posexplode_outer,
    size,
    try_variant_get,
    when,
)

from pitchframe.functions import values
from pitchframe.functions.json_text import guard_numbers, to_json_text
from pitchframe.functions.paths import extract_path_ids
from pitchframe.functions.values import Reading
from pitchframe.operators.documents import (
    get_latest_files,
    read_documents,
    read_documents_rebalanced,
)
from pitchframe.schema import (
    EVENTS,
    LINEUPS,
    MATCHES,
    PROMOTED_EVENTS,
    XG_TYPE,
    TableSpec,
)

LISTING_SCHEMA = """struct<
    match_id: string,
    match_date: variant,
    competition: struct<competition_id: string>,
    season: struct<season_id: string>,
    competition_stage: struct<name: variant>,
    home_team: struct<home_team_id: string, home_team_name: variant>,
    away_team: struct<away_team_id: string, away_team_name: variant>,
    home_score: string,
    away_score: string>"""

TEAM_SHEET_SCHEMA = """struct<
    team_id: string,
    lineup: array<struct<player_id: string, player_name: variant, jersey_number: string>>>"""

# The JSON key for xG varies by provider. It is read from this session config unless a load overrides it.
XG_KEY_SETTING = "spark.pitchframe.xgKey"
DEFAULT_XG_KEY = "provider_xg"

EVENT_SCHEMA = """struct<
    id: variant,
    index: string,
    period: string,
    timestamp: variant,
    minute: string,
    second: string,
    type: struct<name: variant>,
    possession: string,
    possession_team: struct<id: string>,
    play_pattern: struct<name: variant>,
    team: struct<id: string>,
    player: struct<id: string>,
    position: struct<name: variant>,
    location: variant,
    under_pressure: string,
    related_events: variant,
    pass: struct<
        recipient: struct<id: string>,
        outcome: struct<name: variant>,
        type: struct<name: variant>,
        end_location: variant>,
    carry: struct<end_location: variant>,
    shot: struct<
        outcome: struct<name: variant>,
        body_part: struct<name: variant>,
        type: struct<name: variant>,
        first_time: string,
        end_location: variant>,
    duel: struct<type: struct<name: variant>>,
    substitution: struct<replacement: struct<id: string>>,
    foul_committed: struct<card: map<string, variant>>,
    bad_behaviour: struct<card: struct<name: variant>>>"""


def _source_field(path: str) -> Column:
    return col(f"source.{path}")


@cache
def _parse_listing_fields() -> dict[str, Reading]:
    return {
        "match_id": values.integer(_source_field("match_id")),
        "competition_id": values.integer(_source_field("competition.competition_id")),
        "season_id": values.integer(_source_field("season.season_id")),
        "match_date": values.parse_date(_source_field("match_date")),
        "stage": values.text(_source_field("competition_stage.name")),
        "home_team_id": values.integer(_source_field("home_team.home_team_id")),
        "home_team": values.text(_source_field("home_team.home_team_name")),
        "away_team_id": values.integer(_source_field("away_team.away_team_id")),
        "away_team": values.text(_source_field("away_team.away_team_name")),
        "home_score": values.integer(_source_field("home_score"), "smallint"),
        "away_score": values.integer(_source_field("away_score"), "smallint"),
    }


@cache
def _parse_player_fields() -> dict[str, Reading]:
    return {
        "team_id": values.integer(col("sheet_team_id")),
        "player_id": values.integer(_source_field("player_id")),
        "player_name": values.text(_source_field("player_name")),
        "jersey": values.integer(_source_field("jersey_number"), "smallint"),
    }


@cache
def _parse_event_fields(xg_key: str) -> dict[str, Reading]:
    x, y = values.parse_location(_source_field("location"))
    # A variant JSON null is not a SQL NULL, so coalesce picks the first action with the key, even if its value is null.
    end_x, end_y = values.parse_location(
        coalesce(
            *(
                _source_field(f"{action}.end_location")
                for action in ("pass", "carry", "shot")
            )
        )
    )
    xg = try_variant_get(
        "doc", "$.shot", f"struct<`{xg_key.replace('`', '``')}`: string>"
    )[xg_key]
    foul_card = _source_field("foul_committed.card")
    card = when(size(foul_card) > 0, foul_card["name"]).otherwise(
        _source_field("bad_behaviour.card.name")
    )
    return {
        "event_id": values.uuid(_source_field("id")),
        "idx": values.integer(_source_field("index"), "int"),
        "period_no": values.integer(_source_field("period"), "smallint"),
        "ts_ms": values.parse_time_ms(_source_field("timestamp")),
        "clock_minute": values.integer(_source_field("minute"), "smallint"),
        "clock_second": values.integer(_source_field("second"), "smallint"),
        "event_type": values.text(_source_field("type.name")),
        "possession": values.integer(_source_field("possession"), "int"),
        "possession_team_id": values.integer(_source_field("possession_team.id")),
        "play_pattern": values.text(_source_field("play_pattern.name")),
        "team_id": values.integer(_source_field("team.id")),
        "player_id": values.integer(_source_field("player.id")),
        "player_position": values.text(_source_field("position.name")),
        "x": x,
        "y": y,
        "end_x": end_x,
        "end_y": end_y,
        "under_pressure": values.boolean(_source_field("under_pressure")).or_default(
            lit(False)
        ),
        "related_events": values.parse_uuid_list(
            _source_field("related_events")
        ).or_default(array()),
        "pass_recipient_id": values.integer(_source_field("pass.recipient.id")),
        "pass_outcome": values.text(_source_field("pass.outcome.name")),
        "shot_outcome": values.text(_source_field("shot.outcome.name")),
        "shot_xg": values.parse_decimal(xg, XG_TYPE),
        "shot_body_part": values.text(_source_field("shot.body_part.name")),
        "shot_type": values.text(_source_field("shot.type.name")),
        "card": values.text(card),
        "replacement_id": values.integer(_source_field("substitution.replacement.id")),
        "pass_type": values.text(_source_field("pass.type.name")),
        "duel_type": values.text(_source_field("duel.type.name")),
        "shot_first_time": values.boolean(_source_field("shot.first_time")),
    }


def _with_source(documents: DataFrame, schema: str) -> DataFrame:
    """Add a `source` column with `doc` cast to `schema`. Fields that do not match the schema become null.

    The single-element explode stops Catalyst from duplicating the cast in every pushed-down filter.
    """
    return documents.withColumn(
        "source", explode_outer(array(col("doc").try_cast(schema)))
    )


def _matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return an array column with the names of the SQL conditions that each record satisfies."""
    name_exprs = ", ".join(
        f"IF(is_record AND {condition}, '{name}', NULL)"
        for name, condition in conditions.items()
    )
    return expr(f"array_except(array({name_exprs}), array(NULL))")


def _build_typed_records(
    sources: DataFrame,
    parsed_fields: dict[str, Reading],
    table: TableSpec,
    position_col: str = "pos",
) -> DataFrame:
    presence_flags = {
        f"_given_{name}": field.given for name, field in parsed_fields.items()
    }
    typed = sources.withColumns(
        {"is_record": col(position_col).isNotNull()}
        | {name: field.value for name, field in parsed_fields.items()}
        | presence_flags
    )
    validated_cols = [name for name in parsed_fields if name in table.columns]
    error_cols = {
        "missing": _matching_condition_names(
            {
                name: f"NOT _given_{name}"
                for name in validated_cols
                if name in table.required
            }
        ),
        "malformed": _matching_condition_names(
            {name: f"_given_{name} AND {name} IS NULL" for name in validated_cols}
        ),
    }
    return typed.withColumns(error_cols).drop("doc", "source", *presence_flags)


def listing_records(files: DataFrame) -> DataFrame:
    """Parse match listings from season files. Competition and season IDs come from the listing, not the file path."""
    return _build_typed_records(
        _with_source(read_documents(files), LISTING_SCHEMA),
        _parse_listing_fields(),
        MATCHES,
    )


def player_records(files: DataFrame) -> DataFrame:
    """Parse players from lineup files. `pos` indexes the team sheet and `player_pos` the player within it."""
    team_sheets = _with_source(
        read_documents(files.withColumn("match_id", *extract_path_ids("lineups"))),
        TEAM_SHEET_SCHEMA,
    )
    players = team_sheets.select(
        *(name for name in team_sheets.columns if name not in ("doc", "source")),
        _source_field("team_id").alias("sheet_team_id"),
        posexplode_outer("source.lineup").alias("player_pos", "source"),
    )
    return _build_typed_records(
        players, _parse_player_fields(), LINEUPS, "player_pos"
    ).drop("sheet_team_id")


def get_session_xg_key(spark: SparkSession) -> str:
    return spark.conf.get(XG_KEY_SETTING, DEFAULT_XG_KEY)


def parse_events(documents: DataFrame, xg_key: str | None = None) -> DataFrame:
    """Replace the `doc` column with typed event columns, including the promoted columns."""
    xg_key = get_session_xg_key(documents.sparkSession) if xg_key is None else xg_key
    sources = _with_source(documents, EVENT_SCHEMA).withColumn(
        "raw_json", to_json_text(col("doc"))
    )
    return _build_typed_records(sources, _parse_event_fields(xg_key), EVENTS)


def event_records(files: DataFrame, xg_key: str | None = None) -> DataFrame:
    """Parse events from event files, taking match_id from the file name."""
    return parse_events(
        read_documents_rebalanced(
            files.withColumn("match_id", *extract_path_ids("events"))
        ),
        xg_key,
    )


def with_xg_key(events: DataFrame, xg_key: str) -> DataFrame:
    """Re-extract and revalidate shot_xg using `xg_key`. Only payloads containing "shot" are parsed."""
    payload = col("raw_json")
    xg = _parse_event_fields(xg_key)["shot_xg"]
    documents = events.withColumn(
        "doc", when(payload.contains('"shot"'), parse_json(guard_numbers(payload)))
    )
    other_malformed = array_remove("malformed", "shot_xg")
    malformed = when(
        xg.given & xg.value.isNull(), array_append(other_malformed, "shot_xg")
    ).otherwise(other_malformed)
    return documents.withColumns({"shot_xg": xg.value, "malformed": malformed}).drop(
        "doc"
    )


def flatten_matches(deliveries: DataFrame) -> DataFrame:
    """Return one typed row per listing in the latest season files. Invalid values become null; rows are kept."""
    records = listing_records(get_latest_files(deliveries, "matches"))
    return records.where("is_record").select("file_path", "pos", *MATCHES.columns)


def flatten_lineups(deliveries: DataFrame) -> DataFrame:
    """Return one typed row per player in the latest lineup files. Invalid values become null; rows are kept."""
    records = player_records(get_latest_files(deliveries, "lineups")).where("is_record")
    return records.select(
        "match_id", "pos", "player_pos", "team_id", "player_id", "player_name", "jersey"
    )


def flatten_events(deliveries: DataFrame) -> DataFrame:
    """Return one typed row per event in the latest event files. Invalid values become null; rows are kept."""
    records = event_records(get_latest_files(deliveries, "events")).where("is_record")
    return records.select(
        "match_id",
        "pos",
        *(name for name in PROMOTED_EVENTS.columns if name != "match_id"),
    )
