"""Synthetic training examples for the entity tagger, used when no labelled data is available. All values are fake."""

import random
import re
import string

from pitchframe.llm.entity_tagger import CUES
from pitchframe.llm.patterns import Span, passes_luhn

# Placeholders: 9 = digit, X = uppercase letter, * = alphanumeric, % = hex digit, N = capitalised word, L = card number.
_ENTITY_TEMPLATES = {
    "name": ("N", "N N", "N N", "N X. N", "N N N"),
    "secret": ("*****9", "***9******", "%" * 31 + "9", "*" * 39 + "9"),
    "tel": (
        "999-9999",
        "9999999999",
        "999 999 9999",
        "9999 999999",
        "99 99 99 99 99",
        "(999) 999 9999",
    ),
    "account": ("99999999", "9999-999999", "X99999999", "9999 9999 9999"),
}
_UNAMBIGUOUS_TEMPLATES = {
    "secret": ("AKIA" + "X" * 16, "ghp_9" + "*" * 35),
    "tel": ("(999) 999-9999", "999-999-9999"),
    "account": ("999-99-9999", "XX99" + "9" * 18, "L"),
}
_NON_ENTITY_TEMPLATES = (
    "N",
    "N N",
    "N N N",
    "XXXX",
    "X",
    "9",
    "9999",
    "99 99 99",
    "999 9999",
    "(9999)",
    "9999-99-99",
    "9.9",
)
_NON_ENTITY_CODE_TEMPLATES = (
    "9999999",
    "9" * 12,
    "999-9999",
    "X9",
    "***9******",
    "%" * 39 + "9",
)
_NON_ENTITY_NUMBER_TEMPLATES = (
    *_ENTITY_TEMPLATES["tel"],
    *_ENTITY_TEMPLATES["account"],
)
_CUE_CONNECTORS = (" ", " ", ": ", " is ", " = ", "=", " number ", " me at ")
_SEPARATORS = (" ", " ", " ", " ", ", ", ". ", " | ")
_FILLERS = (
    " and ",
    " and ",
    " is so ",
    ", and ",
    " | ",
    ". ",
    ". N and ",
    ". On and ",
    ". On. ",
    ". A and ",
)


def generate_synthetic_examples(
    count: int = 800, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate labelled texts that mix entities with non-entity tokens of the same shapes.

    An entity appears once after a cue word and may recur without one.
    """
    rng = random.Random(seed)
    return [
        _generate_example(rng) if i % 8 else (_generate_headlines(rng), [])
        for i in range(count)
    ]


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=6))


def _value(rng: random.Random, template: str) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "N":
            return _generate_word(rng).capitalize()
        if match[0] == "L":
            prefix = _value(rng, "9" * 15)
            return next(
                prefix + digit for digit in string.digits if passes_luhn(prefix + digit)
            )
        charsets = {
            "9": string.digits,
            "X": string.ascii_uppercase,
            "%": string.hexdigits[:16],
        }
        return rng.choice(charsets.get(match[0], string.ascii_letters + string.digits))

    return re.sub("[9X*%NL]", replace_placeholder, template)


def _generate_headlines(rng: random.Random) -> str:
    """Generate title-case or uppercase text that contains no entities."""
    apply_case = rng.choice([str.upper, str.capitalize])
    vocabulary = [_generate_word(rng) for _ in range(rng.choice([3, 10, 40]))] + [
        "a",
        "is",
    ]
    return "".join(
        apply_case(word) + rng.choice(_SEPARATORS)
        for word in rng.choices(vocabulary, k=40)
    )


def _generate_mentions(rng: random.Random) -> list[tuple[str, str, str | None]]:
    """Generate the (prefix, value, label) mentions for one text. The label is None for non-entities."""
    mentions = []
    for label in rng.choices([*_ENTITY_TEMPLATES, "name"], k=rng.randrange(4)):
        value = _value(rng, rng.choice(_ENTITY_TEMPLATES[label]))
        cue = rng.choice(CUES[label].split())
        connector = rng.choice(
            (" ", ". ", ": ", " is ") if label == "name" else _CUE_CONNECTORS
        )
        mentions.append((rng.choice([cue, cue.capitalize()]) + connector, value, label))
        parts = value.split()
        variants = (
            [value, parts[0], parts[-1], parts[-1].upper()]
            if label == "name"
            else [value]
        )
        mentions += [("", variant, label) for variant in variants if rng.random() < 0.4]
    for label, templates in _UNAMBIGUOUS_TEMPLATES.items():
        mentions += [
            ("", _value(rng, template), label)
            for template in templates
            if rng.random() < 0.06
        ]
    for templates in (
        _NON_ENTITY_TEMPLATES,
        _NON_ENTITY_TEMPLATES,
        _NON_ENTITY_TEMPLATES[:4],
        _NON_ENTITY_CODE_TEMPLATES,
        _NON_ENTITY_NUMBER_TEMPLATES,
    ):
        mentions += [("", _value(rng, rng.choice(templates)), None)] * rng.choice(
            [1, 1, 1, 1, 2, 2, 3, 8]
        )
    distractor_cue = rng.choice(" ".join(CUES.values()).split())
    return [
        *mentions,
        (
            "",
            f"{rng.choice([distractor_cue, distractor_cue.capitalize()])} {_generate_word(rng)}",
            None,
        ),
    ]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text = ""
    spans = []
    mentions = _generate_mentions(rng)
    for prefix, value, label in rng.sample(mentions, len(mentions)):
        text += prefix
        if label:
            spans.append(Span(label, len(text), len(text) + len(value)))
        text += value + _value(rng, rng.choice(_FILLERS))
    return text, spans
