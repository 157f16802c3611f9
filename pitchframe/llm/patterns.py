"""Regex-based detection of personally identifiable information (PII)."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    return bool(match[1]) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


# Maps each kind to (prefilter characters, regex, validator). A valid match contains at least one prefilter character.
# The first two regexes also consume incomplete matches, as retrying from each character would take quadratic time.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip_address),
    "card": (
        "0123456789",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Matches that fail validation are not rescanned."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
