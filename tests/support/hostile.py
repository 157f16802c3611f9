"""Seeded generator for adversarial test tables. All names, ids and corrupted text are synthetic."""

import datetime
import json
import random
import uuid
from decimal import Decimal

from tests.support.plain_loader import parse_json, read_delivery, read_event

TEAMS = {
    1: "Ash",
    2: "Birch",
    3: "Cedar",
    4: "Ash",
    5: "\U0001d508lm",
    6: "Ｅlm",
    2**40: "Fir",
    -7: "Gum ",
}
EVENT_TYPES = (
    ["Pass"] * 6
    + ["Shot"] * 5
    + [
        "Carry",
        "Carry",
        "Duel",
        "Duel",
        "Interception",
        "Foul Committed",
        "Dribbled Past",
        "Substitution",
    ]
    + ["Bad Behaviour", "Player Off", "Own Goal For", "Half End", "pass", "Pass "]
)
SKEWED_MATCH_ID = 3

# (key, value) pairs that are unusual but valid.
ACCEPTED_FIELD_VALUES = [
    ("period", "2"),
    ("period", 2.0),
    ("minute", "1e1"),
    ("timestamp", "00:10:05"),
    ("timestamp", "99:59:59.5"),
    ("player", None),
    ("player", 17),
    ("location", []),
    ("location", [120.005, "-0.005", "ignored"]),
    ("location", [None, 999.994]),
    ("under_pressure", "true"),
    ("under_pressure", None),
    ("related_events", None),
    ("pass", {"end_location": None, "type": {"name": 4}}),
    ("carry", {"end_location": [1e-07, 3]}),
    ("foul_committed", {"card": {}}),
    ("foul_committed", {"card": {"id": 5}}),
    ("foul_committed", {"card": "Red Card"}),
    ("shot", {"provider_xg": 4.9e-06, "first_time": "sometimes"}),
    ("a.b", {"": None, "nested": {"deep": 1}}),
    ("type.name", 'a "quoted" \\ \n é \U0001f600'),
    ("Type", {"name": "Other"}),
]

# (key, value) pairs that cause the whole match to be rejected.
REJECTED_FIELD_VALUES = [
    ("id", None),
    ("id", "not-an-id"),
    ("id", 12345678901234567890123456789012),
    ("index", 1.5),
    ("index", 2**31),
    ("period", True),
    ("minute", ""),
    ("second", " 5"),
    ("timestamp", "00:60:00"),
    ("timestamp", "00:00:01.0001"),
    ("timestamp", "00:00:01\n"),
    ("type", "Pass"),
    ("type", {"name": 7}),
    ("team", {"id": 2**63}),
    ("location", [999.995, 1]),
    ("location", [55]),
    ("location", "[1, 2]"),
    ("under_pressure", 1),
    ("related_events", [None]),
    ("related_events", "none"),
    ("pass", {"end_location": {"x": 1}}),
    ("shot", {"provider_xg": 10}),
    ("bad_behaviour", {"card": {"name": ["Red Card"]}}),
]

UNREADABLE_FILE_TEXTS = [
    "",
    "{}",
    "null",
    "[] []",
    "[]]",
    "[],[]",
    "[NaN]",
    "['a']",
    '[{"id": 1},',
    "<html>",
]


class _DatasetBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.files = {"matches": [], "lineups": [], "events": []}

    def pick(self, *options):
        return self.random.choice(options)

    def often(self, value, *edge_cases):
        return (
            value
            if self.random.random() < 0.9
            else self.random.choice(edge_cases or [None])
        )

    def new_id(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def listing(self, match_id: int) -> dict:
        home, away = (2, 2) if match_id == 5 else self.random.sample(sorted(TEAMS), 2)
        return {
            "match_id": match_id,
            "match_date": f"2024-03-{self.random.randint(1, 6):02d}",
            "competition": {"competition_id": self.pick(1, 1, 2, -3)},
            "season": {"season_id": self.pick(10, 10, 11)},
            "competition_stage": {
                "name": self.often(self.pick("Regular Season", "Final"))
            },
            "home_team": {
                "home_team_id": home,
                "home_team_name": self.often(TEAMS[home], TEAMS[home].upper()),
            },
            "away_team": {"away_team_id": away, "away_team_name": TEAMS[away]},
            "home_score": self.pick(0, 1, 2, 3),
            "away_score": self.pick(0, 1, 2),
        }

    def sheets(self, listing: dict) -> list[dict]:
        def make_player(team_id: int, jersey_number: int) -> dict:
            name = f"{TEAMS[team_id]} {jersey_number}"
            return {
                "player_id": team_id * 100 + jersey_number,
                "player_name": self.often(name, name + " "),
                "jersey_number": jersey_number,
            }

        return [
            {
                "team_id": team_id,
                "lineup": [
                    make_player(team_id, jersey_number) for jersey_number in range(4)
                ],
            }
            for team_id in set(_get_team_ids(listing))
        ]

    def place(self, near_goal: bool = False) -> list | None:
        typical_x = self.random.randint(8500 if near_goal else 0, 12000) / 100
        x = self.often(typical_x, 48, 72, 120, 120.01, 123, -0.01, None)
        return self.often(
            [x, self.often(self.random.randint(0, 800) / 10, 36, 40, 80, 80.01, None)]
        )

    def details(self, event_type: str, team_ids: tuple) -> dict:
        def make_name_struct(*names):
            return {"name": self.pick(*names)}

        player_ref = {
            "id": self.often(self.pick(*team_ids) * 100 + self.random.randint(0, 4))
        }
        card = self.often(
            {},
            {"card": make_name_struct("Red Card", "Second Yellow")},
            {"card": make_name_struct("Yellow Card", "red card")},
        )
        freeze_frame = [
            {
                "location": self.often(
                    [self.pick(110, 114.5, 120, 121), self.pick(36, 38.25, 40, 44, 50)],
                    [3],
                    None,
                ),
                "position": make_name_struct("Goalkeeper", "Back", "Back", None),
                "teammate": self.pick(False, False, True, None),
            }
            for _ in range(self.random.randint(0, 5))
        ]
        shot_details = {
            "provider_xg": self.often(
                self.pick(0.05, 0.05, self.random.random() / 2), 0, 1, 1.25, -0.1, None
            ),
            "outcome": self.often(
                make_name_struct("Goal", "Saved", "Saved", "Off T"),
                None,
                make_name_struct(""),
            ),
            "body_part": self.often(
                make_name_struct("Head", "Left Foot", "Right Foot")
            ),
            "type": self.often(
                make_name_struct("Open Play", "Open Play", "Free Kick"),
                None,
                make_name_struct("Penalty"),
            ),
            "first_time": self.pick(True, False, None, "true", 1),
            "freeze_frame": self.often(freeze_frame, None, "none"),
        }
        pass_details = {
            "recipient": player_ref,
            "end_location": self.place(),
            "outcome": self.often(None, make_name_struct("Incomplete")),
            "type": self.pick(
                None,
                None,
                make_name_struct(
                    "Corner", "Throw-in", "Kick Off", "Recovery", "corner", 3
                ),
            ),
        }
        return {
            "Pass": {"pass": pass_details},
            "Shot": {"shot": shot_details},
            "Carry": {"carry": {"end_location": self.place()}},
            "Duel": {
                "duel": {
                    "type": make_name_struct("Tackle", "Tackle", "Aerial Lost", None)
                }
            },
            "Substitution": {"substitution": {"replacement": player_ref}},
            "Foul Committed": {"foul_committed": card},
            "Bad Behaviour": {
                "bad_behaviour": {"card": make_name_struct("Red Card", "Yellow Card")}
            },
        }.get(event_type, {})

    def events(self, listing: dict, num_events: int, spacing: int = 2) -> list[dict]:
        team_ids = _get_team_ids(listing)
        event_ids = [self.new_id() for _ in range(num_events)]
        documents = []
        index = -2 * spacing
        ms = 0
        team_id = team_ids[0]
        for position, event_id in enumerate(event_ids):
            index += self.random.randint(1, spacing)
            ms = max(
                0,
                ms
                + self.often(self.random.randint(0, 4000), -100, -1000, -1001, -70000),
            )
            period = self.often(1 + 2 * position // num_events, 3, 4, 5, 6, 0)
            event_type = self.pick(*EVENT_TYPES)
            team_id = self.often(team_id, *team_ids)
            previous_id = event_ids[max(0, position - 1)]
            related_ids = self.often(
                [previous_id],
                [],
                [self.pick(*event_ids), previous_id, previous_id],
                [event_id],
                [self.new_id()] * 2,
            )
            common_fields = {
                "id": event_id,
                "index": index,
                "period": period,
                "timestamp": f"{ms // 3600000:02d}:{ms // 60000 % 60:02d}:{ms // 1000 % 60:02d}.{ms % 1000:03d}",
                "minute": 45 * (period == 2) + ms // 60000,
                "second": ms // 1000 % 60,
                "type": {"name": event_type},
                "possession": self.often(position // 5),
                "play_pattern": self.often(
                    {"name": self.pick("Regular Play", "Regular Play", "From Counter")}
                ),
                "team": self.often({"id": team_id}, None, {"id": 99}),
                "player": self.often({"id": team_id * 100 + self.random.randint(0, 4)}),
                "location": self.place(near_goal=event_type == "Shot"),
                "under_pressure": self.pick(True, False, None),
                "related_events": related_ids,
            }
            documents.append(common_fields | self.details(event_type, team_ids))
        return documents

    def deliver(self, file_type: str, path: str, content, day: int = 10) -> None:
        time_of_day = datetime.timedelta(
            microseconds=self.pick(0, 999_999, 86_399_500_000)
        )
        delivery = {
            "delivery_id": self.random.getrandbits(62),
            "file_path": path,
            "landed_at": datetime.datetime(2025, 6, day) + time_of_day,
            "file_text": (
                content
                if isinstance(content, str)
                else json.dumps(content, indent=1, ensure_ascii=False)
            ),
        }
        self.files[file_type] += [delivery] * self.often(1, 2, 3)

    def deliver_match(
        self, listing: dict, events=None, sheets=None, day: int = 10
    ) -> dict:
        match_id = listing["match_id"]
        self.deliver(
            "events",
            f"events/{match_id}.json",
            self.events(listing, 4) if events is None else events,
            day,
        )
        self.deliver(
            "lineups",
            f"lineups/{match_id}.json",
            self.sheets(listing) if sheets is None else sheets,
            day + 1,
        )
        return listing


def _get_team_ids(listing: dict) -> tuple:
    return listing["home_team"]["home_team_id"], listing["away_team"]["away_team_id"]


def _parse_records(file_type: str, path: str, documents: list) -> list[dict]:
    return read_delivery(
        file_type, {"file_path": path, "file_text": json.dumps(documents)}
    )["records"]


def _build_stored_tables(
    builder: _DatasetBuilder, listings: dict[int, dict], documents: dict[int, list]
) -> dict[str, list[dict]]:
    """Build the stored tables with deliberate inconsistencies.

    Match 14 has orphaned rows with no match row, and some events' typed columns disagree with their raw JSON.
    """
    events = [
        read_event(parse_json(json.dumps(document))) | {"match_id": match_id}
        for match_id, match_documents in documents.items()
        for document in match_documents
    ]
    for event in builder.random.sample(events, 60):
        raw_json = event["raw_json"]
        event |= builder.pick(
            {
                "raw_json": builder.pick(
                    raw_json[:-9],
                    raw_json + "}",
                    f"[{raw_json}]",
                    f"{raw_json},{raw_json}",
                    "7",
                    "",
                )
            },
            {
                "related_events": builder.pick(
                    None,
                    [None],
                    [events[0]["event_id"]],
                    [events[9]["event_id"].upper()],
                )
            },
            {"ts_ms": builder.pick(-1, -60001, 275)},
            {"x": Decimal("71.99"), "event_type": "Pass"},
        )
    return {
        "stored_matches": _parse_records(
            "matches", "matches/1/1.json", [listings[m] for m in listings if m != 14]
        ),
        "stored_lineups": [
            row
            for m in listings
            if m != 6
            for row in _parse_records(
                "lineups", f"lineups/{m}.json", builder.sheets(listings[m])
            )
        ],
        "stored_events": events,
    }


def _land_files(
    builder: _DatasetBuilder,
    stored_listings: dict[int, dict],
    documents: dict[int, list],
) -> None:
    new_match_ids = iter(range(7_000_000_000, 7_000_001_000))

    def add_match(
        transform=lambda events: events, num_events: int = 4, **file_overrides
    ) -> dict:
        listing = builder.listing(next(new_match_ids))
        return builder.deliver_match(
            listing,
            **{"events": transform(builder.events(listing, num_events))}
            | file_overrides,
        )

    def override_fields(*overrides):
        return lambda events: [
            event | dict(overrides[n : n + 1]) for n, event in enumerate(events)
        ]

    def vary_uuid_formats(events):
        formatters = (
            str.upper,
            "urn:uuid:{}".format,
            "{{{}}}".format,
            lambda text: text.replace("-", ""),
        )
        return [
            event
            | {
                "id": format_uuid(event["id"]),
                "related_events": [format_uuid(events[0]["id"])],
            }
            for event, format_uuid in zip(events, formatters)
        ]

    valid_matches = [add_match(num_events=60) for _ in range(3)]
    valid_matches += [
        add_match(override_fields(*ACCEPTED_FIELD_VALUES), len(ACCEPTED_FIELD_VALUES)),
        add_match(vary_uuid_formats),
        add_match(events=[], sheets=[]),
    ]
    valid_matches.append(
        add_match(
            lambda events: json.dumps(events).replace(
                '"period"', '"period": "early", "period"'
            )
        )
    )
    valid_matches.append(
        add_match(sheets=[{"lineup": []}, {"team_id": "none"}, {"lineup": 5}, None])
    )
    # Corrections: a shorter file, an empty one, a rejected one, and a valid one that a late, stale file must not overwrite.
    valid_matches.append(
        builder.deliver_match(
            builder.listing(1), [documents[1][2] | {"index": 900}, *documents[1][5:]]
        )
    )
    valid_matches.append(
        builder.deliver_match(builder.listing(2) | {"competition_stage": None}, [], [])
    )
    valid_matches.append(
        builder.deliver_match(
            stored_listings[7],
            documents[7] + builder.events(stored_listings[7], 1, 500),
            day=20,
        )
    )
    builder.deliver_match(stored_listings[7], "[", day=2)

    shared_id = builder.new_id()
    player = {"player_id": 1, "player_name": "One"}
    invalid_matches = [
        add_match(override_fields(override)) for override in REJECTED_FIELD_VALUES
    ] + [add_match(events=text) for text in UNREADABLE_FILE_TEXTS]
    invalid_matches += [
        add_match(lambda events: events + [invalid_event])
        for invalid_event in (None, 5, "text", [])
    ]
    invalid_matches += [
        add_match(lambda events: events + events[:1]),
        add_match(override_fields(("index", 800), ("index", "800"))),
    ]
    invalid_matches += [
        add_match(override_fields(("id", id_variant)))
        for id_variant in (shared_id, shared_id.upper())
    ]
    # The correction to match 1 removes this id, but it is still in the store when the batch is validated.
    invalid_matches += [
        add_match(override_fields(("id", documents[match_id][0]["id"])))
        for match_id in (1, 9)
    ]
    invalid_matches += [
        add_match(sheets=lineups)
        for lineups in (
            "[{",
            [{"lineup": [player, player | {"player_id": 2}]}],
            [{"team_id": 1.5, "lineup": [player | {"jersey_number": 40000}, 3]}],
            [{"team_id": team_id, "lineup": [player]} for team_id in (1, 2)],
        )
    ]
    overrides = (
        {"match_date": "2023-02-29"},
        {"match_date": "0000-01-01"},
        {"home_score": None},
        {"match_id": "x"},
    )
    invalid_matches += [add_match() | override for override in overrides]
    builder.deliver_match(stored_listings[4], documents[4][:3], day=3)
    invalid_matches.append(
        builder.deliver_match(
            stored_listings[4], documents[4] + documents[4][:1] + [{}]
        )
    )
    invalid_matches += [builder.listing(match_id) for match_id in (8, 50, 51, -52)]
    builder.deliver("events", "events/50.json", [])
    builder.deliver("lineups", "lineups/51.json", [])

    # Unlisted matches: one corrects a stored match, and one duplicates the events of a listed match, which still loads.
    builder.deliver_match(stored_listings[10], documents[10][1:], "cut")
    builder.deliver("events", "events/60.json", builder.files["events"][0]["file_text"])

    builder.random.shuffle(invalid_matches)
    extra_listings = [builder.listing(valid_matches[0]["match_id"]), 5]
    builder.deliver(
        "matches",
        "matches/1/10.json",
        [
            builder.listing(53),
            *valid_matches[:2],
            *valid_matches[8:],
            *invalid_matches[:20],
            *valid_matches[2:5],
        ],
    )
    builder.deliver(
        "matches",
        "matches/1/9.json",
        valid_matches[5:8] + invalid_matches[20:] + extra_listings,
    )
    builder.deliver(
        "matches",
        "matches/1/9.json",
        [stored_listings[10], builder.listing(valid_matches[1]["match_id"])],
        day=1,
    )
    builder.deliver("matches", "matches/2/10.json", [stored_listings[11]], day=1)
    builder.deliver("matches", "matches/2/10.json", '[{"match_id": 11}')
    builder.deliver("matches", "matches/2/11.json", [])
    for path in ("matches/1/010.json", "matches/1.json", "events/12.json"):
        builder.deliver("matches", path, [stored_listings[12]])
    for path in (
        "events/08.json",
        "events/-52.json",
        "events/8.json\n",
        f"events/{2**63}.json",
        "lineups/8.json",
    ):
        builder.deliver("events", path, builder.pick([], "cut"), day=25)


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. One skewed match has over a third of the events, with idx values spanning many blocks."""
    builder = _DatasetBuilder(seed)
    listings = {match_id: builder.listing(match_id) for match_id in range(1, 17)}
    listings[15] |= {"home_score": 0, "away_score": 0}
    documents = {
        match_id: builder.events(listings[match_id], 70) for match_id in range(1, 15)
    }
    documents[SKEWED_MATCH_ID] = builder.events(
        listings[SKEWED_MATCH_ID], 500, spacing=400
    )
    _land_files(builder, listings, documents)

    entries = [
        (1, 10, "League", "24"),
        (2, 10, "League", "24"),
        (1, 9, "league", "24"),
        (1, 9, "League ", "24"),
    ]
    entries += [
        (None, 3, "Cup", "24"),
        (2, 11, "Cup", "24"),
        (2, 10, "A | B", "C"),
        (2, 11, "A", "B | C"),
    ]
    entries += [
        (5, 5, None, "24"),
        (-3, 10, "\U0001d508", "24"),
        (6, 6, "Ｅ", "24"),
        entries[0],
    ]
    columns = (
        "entry_no",
        "competition_id",
        "season_id",
        "competition_name",
        "season_name",
    )
    tables = _build_stored_tables(builder, listings, documents) | {
        "match_files": builder.files["matches"],
        "lineup_files": builder.files["lineups"],
        "event_files": builder.files["events"],
        "competitions": [
            dict(zip(columns, (entry_no, *entry)))
            for entry_no, entry in enumerate(entries)
        ],
        "withdrawn_matches": [
            {"match_id": match_id, "withdrawn_at": datetime.datetime(2025, 7, 1)}
            for match_id in (2, 2, 14, 15, 404)
        ],
    }
    return {
        name: builder.random.sample(rows, len(rows)) for name, rows in tables.items()
    }
