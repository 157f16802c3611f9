"""Parse licence expressions such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)` and resolve their terms."""

import re
import sys
from collections import Counter
from typing import NamedTuple

# Categories of licence terms, from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "reserved",
)

# Licence identifier prefixes for each category. The longest matching prefix takes precedence.
FAMILIES = {
    "public-domain": ("0bsd", "cc0", "public-domain", "unlicense", "wtfpl"),
    "permissive": (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "python",
        "x11",
        "zlib",
    ),
    "weak-copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    "restricted": ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    "reserved": ("reserved",),
}

_TERMS_BY_FAMILY = {
    family: terms for terms, families in FAMILIES.items() for family in families
}
_FAMILY = re.compile(
    f"({'|'.join(sorted(_TERMS_BY_FAMILY, key=len, reverse=True))})(?:$|[-+]|v?[0-9])"
)
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}


class Expression(NamedTuple):
    """A parsed expression: its lowercase, fully parenthesised text, its terms and the licences it references."""

    text: str
    terms: str
    licenses: tuple[str, ...]


class _Operand(NamedTuple):
    """A subexpression, stored as first and last token indices to avoid copying its text at every operator."""

    first: int
    last: int
    terms: str


def get_license_terms(identifier: str) -> str:
    match = _FAMILY.match(identifier)
    return _TERMS_BY_FAMILY[match[1]] if match else "unknown"


def get_strictest_terms(*terms: str) -> str:
    return max(terms, key=TERMS.index)


def evaluate(text: str, start: int = 0, end: int = sys.maxsize) -> Expression | None:
    """Parse the expression at the beginning of text[start:end] using the shunting-yard algorithm.

    The text must be lowercase. Returns None if the expression is malformed. Parsing stops at the end of the line or at
    the first token outside the grammar, so comment markers or prose may follow. Precedence is WITH, then AND, then OR.
    AND takes the stricter terms, OR takes the more permissive, and a WITH exception reduces copyleft to weak copyleft.
    """
    operands: list[_Operand] = []
    operators: list[str] = []
    tokens = []
    licenses = []
    open_parens = Counter()
    close_parens = Counter()

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE[operators[-1]] >= min_precedence:
            left, right = operands[-2:]
            open_parens[left.first] += 1
            close_parens[right.last] += 1
            operands[-2:] = [
                _Operand(
                    left.first,
                    right.last,
                    _combine_terms(operators.pop(), left.terms, right.terms),
                )
            ]

    previous_token, depth = "(", 0
    while match := _TOKEN.match(text, start, end):
        token, start = match[1], match.end()
        if previous_token in _PRECEDENCE:
            if token == "(" and previous_token != "with":
                operators.append(token)
                depth += 1
            elif token in _PRECEDENCE or token == ")":
                return None
            else:
                operands.append(
                    _Operand(len(tokens), len(tokens), get_license_terms(token))
                )
                tokens.append(token)
                if previous_token != "with":
                    licenses.append(token)
        elif token in ("or", "and", "with"):
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            tokens.append(token)
        elif token == ")" and depth:
            apply_operators(1)
            operators.pop()
            depth -= 1
        else:
            break
        previous_token = token
    if previous_token in _PRECEDENCE or depth:
        return None
    apply_operators(1)
    parenthesised = " ".join(
        "(" * open_parens[i] + word + ")" * close_parens[i]
        for i, word in enumerate(tokens)
    )
    return Expression(parenthesised, operands[0].terms, tuple(licenses))


def _combine_terms(operator: str, left: str, right: str) -> str:
    if operator == "with":
        return "weak-copyleft" if left == "copyleft" else left
    return (max if operator == "and" else min)(left, right, key=TERMS.index)
