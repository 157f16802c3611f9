"""Row-by-row Python reference implementation of the rules for parsing and loading landed files."""

import datetime
import json
import re
import uuid
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

from pitchframe.schema import EVENTS, LINEUPS, MATCHES

INVALID = object()

FILE_TABLES = {
    "matches": "match_files",
    "lineups": "lineup_files",
    "events": "event_files",
}


def group_rows(rows, *key_columns: str) -> dict:
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(row[name] for name in key_columns)
                if len(key_columns) > 1
                else row[key_columns[0]]
            )
        ].append(row)
    return groups


def parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def get_nested_value(document, path: str):
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    return document


def _parse_number(value):
    if isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        return Decimal(value)
    return (
        Decimal(value)
        if isinstance(value, int | Decimal) and not isinstance(value, bool)
        else None
    )


def _make_integer_parser(bits: int):
    def parse(value):
        number = _parse_number(value)
        is_representable = (
            number is not None
            and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
            and number == int(number)
        )
        return int(number) if is_representable else INVALID

    return parse


def _make_decimal_parser(precision: int, scale: int):
    def parse(value):
        number = _parse_number(value)
        limit = 10 ** (precision - scale)
        if number is None or abs(number) > limit:
            return INVALID
        rounded = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return rounded if abs(rounded) < limit else INVALID

    return parse


def _parse_text(value):
    return value if isinstance(value, str) else INVALID


def _parse_boolean(value):
    return (
        value
        if isinstance(value, bool)
        else {"true": True, "false": False}.get(str(value), INVALID)
    )


def _parse_date(value):
    try:
        return (
            datetime.date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", str(value))
            else INVALID
        )
    except ValueError:
        return INVALID


def _parse_time_ms(value):
    time_match = re.fullmatch(
        r"([0-9]{2}):([0-5][0-9]):([0-5][0-9](?:\.[0-9]{1,3})?)", str(value)
    )
    return (
        int(
            (
                int(time_match[1]) * 3600
                + int(time_match[2]) * 60
                + Decimal(time_match[3])
            )
            * 1000
        )
        if time_match
        else INVALID
    )


def _parse_uuid(value):
    hex_digits = (
        re.sub("[{}-]", "", value.removeprefix("urn:uuid:"))
        if isinstance(value, str)
        else ""
    )
    return (
        str(uuid.UUID(hex_digits))
        if re.fullmatch("[0-9a-fA-F]{32}", hex_digits)
        else INVALID
    )


def _parse_uuids(value):
    ids = (
        [_parse_uuid(element) for element in value]
        if isinstance(value, list)
        else [INVALID]
    )
    return INVALID if INVALID in ids else ids


def _extract_coordinates(value) -> list:
    if value is None or value == []:
        return [None, None]
    return (
        [*value, "no second coordinate"][:2]
        if isinstance(value, list)
        else ["no array"] * 2
    )


_BIG = _make_integer_parser(64)
_INT = _make_integer_parser(32)
_SMALL = _make_integer_parser(16)
_PLACE = _make_decimal_parser(5, 2)

_LISTING_FIELDS = {
    "match_id": ("match_id", _BIG),
    "competition_id": ("competition.competition_id", _BIG),
    "season_id": ("season.season_id", _BIG),
    "match_date": ("match_date", _parse_date),
    "stage": ("competition_stage.name", _parse_text),
    **{
        f"{side}_team_id": (f"{side}_team.{side}_team_id", _BIG)
        for side in ("home", "away")
    },
    **{
        f"{side}_team": (f"{side}_team.{side}_team_name", _parse_text)
        for side in ("home", "away")
    },
    **{f"{side}_score": (f"{side}_score", _SMALL) for side in ("home", "away")},
}
_PLAYER_FIELDS = {
    "player_id": ("player_id", _BIG),
    "player_name": ("player_name", _parse_text),
    "jersey": ("jersey_number", _SMALL),
}
_EVENT_FIELDS = {
    "event_id": ("id", _parse_uuid),
    "idx": ("index", _INT),
    "period_no": ("period", _SMALL),
    "ts_ms": ("timestamp", _parse_time_ms),
    "clock_minute": ("minute", _SMALL),
    "clock_second": ("second", _SMALL),
    "event_type": ("type.name", _parse_text),
    "possession": ("possession", _INT),
    "possession_team_id": ("possession_team.id", _BIG),
    "play_pattern": ("play_pattern.name", _parse_text),
    "team_id": ("team.id", _BIG),
    "player_id": ("player.id", _BIG),
    "player_position": ("position.name", _parse_text),
    "under_pressure": ("under_pressure", _parse_boolean),
    "related_events": ("related_events", _parse_uuids),
    "pass_recipient_id": ("pass.recipient.id", _BIG),
    "pass_outcome": ("pass.outcome.name", _parse_text),
    "shot_outcome": ("shot.outcome.name", _parse_text),
    "shot_body_part": ("shot.body_part.name", _parse_text),
    "shot_type": ("shot.type.name", _parse_text),
}
_DEFAULTS = {"under_pressure": False, "related_events": []}


def _parse_record(document, field_mappings: dict, spec, **extra_fields) -> dict:
    raw_fields = {
        name: (get_nested_value(document, path), parser)
        for name, (path, parser) in field_mappings.items()
    } | extra_fields
    values = {
        name: _DEFAULTS.get(name) if raw is None else parser(raw)
        for name, (raw, parser) in raw_fields.items()
    }
    return {
        name: None if value is INVALID else value for name, value in values.items()
    } | {
        "missing": [
            name
            for name, value in values.items()
            if value is None and name in spec.required
        ],
        "malformed": [name for name, value in values.items() if value is INVALID],
    }


def read_event(document, xg_key: str = "provider_xg") -> dict:
    document = None if document is INVALID else document
    actions = (get_nested_value(document, name) for name in ("pass", "carry", "shot"))
    end_locations = [
        action["end_location"]
        for action in actions
        if isinstance(action, dict) and "end_location" in action
    ]
    coordinates = _extract_coordinates(
        get_nested_value(document, "location")
    ) + _extract_coordinates(end_locations[0] if end_locations else None)
    extra_fields = {
        name: (coordinate, _PLACE)
        for name, coordinate in zip(("x", "y", "end_x", "end_y"), coordinates)
    }
    extra_fields["shot_xg"] = (
        get_nested_value(document, f"shot.{xg_key}"),
        _make_decimal_parser(6, 5),
    )
    foul_card = get_nested_value(document, "foul_committed.card")
    card_parent_key = (
        "foul_committed"
        if isinstance(foul_card, dict) and foul_card
        else "bad_behaviour"
    )
    record = _parse_record(
        document,
        _EVENT_FIELDS,
        EVENTS,
        card=(get_nested_value(document, f"{card_parent_key}.card.name"), _parse_text),
        **extra_fields,
    )
    return record | {
        "document": document,
        "raw_json": json.dumps(document, default=float),
    }


def parse_path_ids(file_type: str, path: str) -> list[int] | None:
    ids = [int(digits) for digits in re.findall("[0-9]+", path)]
    is_canonical = path == "/".join([file_type, *map(str, ids)]) + ".json" and len(
        ids
    ) == (2 if file_type == "matches" else 1)
    return ids if is_canonical and max(ids) < 2**63 else None


def read_delivery(file_type: str, delivery: dict, xg_key: str = "provider_xg") -> dict:
    """Parse a delivery, adding `match_id`, `stray` (invalid path), `elements` (None if unreadable) and `records`."""
    path_ids = parse_path_ids(file_type, delivery["file_path"])
    elements = parse_json(delivery["file_text"])
    elements = elements if isinstance(elements, list) else None
    delivery_fields = delivery | {"match_id": path_ids and path_ids[0]}
    records = []
    for pos, element in enumerate(elements or []):
        if file_type == "lineups":
            lineup = get_nested_value(element, "lineup")
            team_id_field = (get_nested_value(element, "team_id"), _BIG)
            element_records = [
                _parse_record(player, _PLAYER_FIELDS, LINEUPS, team_id=team_id_field)
                | {"player_pos": player_pos}
                for player_pos, player in enumerate(
                    lineup if isinstance(lineup, list) else []
                )
            ]
        else:
            element_records = [
                (
                    read_event(element, xg_key)
                    if file_type == "events"
                    else _parse_record(element, _LISTING_FIELDS, MATCHES)
                )
            ]
        records += [
            delivery_fields | {"pos": pos} | record for record in element_records
        ]
    return delivery_fields | {
        "stray": path_ids is None,
        "elements": elements,
        "records": records,
    }


def count_duplicates(records: list[dict], column: str) -> dict:
    counts = Counter(record[column] for record in records if record[column] is not None)
    return {value: n for value, n in counts.items() if n > 1}


def is_valid(record: dict) -> bool:
    return not record["missing"] and not record["malformed"]


def merge_match_versions(versions: list[dict]) -> dict:
    return versions[0] | {
        name: versions[-1][name] for name in ("home_score", "away_score", "stage")
    }


class ReferenceLoader:
    def __init__(self, tables: dict[str, list[dict]], xg_key: str = "provider_xg"):
        self.before = tables
        self.deliveries = {}
        for file_type, table_name in FILE_TABLES.items():
            unique_deliveries = {
                row["delivery_id"]: row for row in tables[table_name]
            }.values()
            sorted_deliveries = sorted(
                unique_deliveries,
                key=lambda row: (row["landed_at"], row["delivery_id"]),
            )
            self.deliveries[file_type] = [
                read_delivery(file_type, row, xg_key) for row in sorted_deliveries
            ]
        self.current = {
            file_type: dict(
                sorted(
                    {
                        file["file_path"]: file for file in files if not file["stray"]
                    }.items()
                )
            )
            for file_type, files in self.deliveries.items()
        }

    def records(self, file_type: str) -> list[dict]:
        return [
            record
            for file in self.current[file_type].values()
            for record in file["records"]
        ]

    def file(self, file_type: str, match_id: int) -> dict | None:
        return self.current[file_type].get(f"{file_type}/{match_id}.json")

    @cached_property
    def listings(self) -> dict[int, list[dict]]:
        """Listings grouped by match_id, with matches in order of first appearance."""
        return dict(
            group_rows(
                (row for row in self.records("matches") if row["match_id"] is not None),
                "match_id",
            )
        )

    @cached_property
    def statuses(self) -> dict[int, str]:
        listed_match_events = [
            row for row in self.records("events") if row["match_id"] in self.listings
        ]
        events_by_id = group_rows(
            listed_match_events + self.before["stored_events"], "event_id"
        )
        return {
            match_id: self._status(match_id, events_by_id) for match_id in self.listings
        }

    def _status(self, match_id: int, events_by_id: dict) -> str:
        event_file = self.file("events", match_id)
        lineup_file = self.file("lineups", match_id)
        if not event_file or not lineup_file:
            return "no_lineups" if event_file else "skipped"
        if event_file["elements"] is None or lineup_file["elements"] is None:
            return "unreadable"
        events = event_file["records"]
        players = lineup_file["records"]
        for error_type in ("missing", "malformed"):
            if any(
                record[error_type]
                for record in self.listings[match_id] + events + players
            ):
                return f"{error_type}_value"
        has_cross_match_duplicate = any(
            other["match_id"] != match_id
            for event in events
            for other in events_by_id[event["event_id"]]
        )
        if (
            has_cross_match_duplicate
            or count_duplicates(events, "idx")
            or count_duplicates(events, "event_id")
            or count_duplicates(players, "player_id")
        ):
            return "repeated_key"
        return "loaded"

    @cached_property
    def loaded(self) -> set[int]:
        return {
            match_id for match_id, status in self.statuses.items() if status == "loaded"
        }

    def store_with(self, match_ids: set[int]) -> dict[str, list[dict]]:
        """Return the stored tables after upserting the given matches and replacing their lineups and events."""
        versions = group_rows(self.before["stored_matches"], "match_id")
        for match_id in match_ids:
            versions[match_id] += self.listings[match_id]
        tables = {
            "stored_matches": [merge_match_versions(rows) for rows in versions.values()]
        }
        for file_type in ("lineups", "events"):
            stored_rows = self.before[f"stored_{file_type}"]
            retained_rows = [
                row | {"origin": "stored"}
                for row in stored_rows
                if row["match_id"] not in match_ids
            ]
            landed_rows = [
                row | {"origin": "landed"}
                for row in self.records(file_type)
                if row["match_id"] in match_ids
            ]
            tables[f"stored_{file_type}"] = retained_rows + landed_rows
        return tables

    @cached_property
    def after(self) -> dict[str, list[dict]]:
        return self.store_with(self.loaded)
