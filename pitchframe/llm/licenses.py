"""Detect licence notices and SPDX tags in a single Aho-Corasick pass over each text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase matches wherever its
words appear consecutively, so line breaks and comment markers inside a notice do not prevent a match.
"""

from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from pitchframe.llm.license_expressions import (
    Expression,
    evaluate,
    get_strictest_terms,
    get_license_terms,
)
from pitchframe.llm.texts import LETTER_OR_DIGIT, Texts

# Maps licence names and distinctive notice phrases to licence labels.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "apache license": "apache",
    "attribution noderivatives": "cc-by-nd",
    "attribution noncommercial": "cc-by-nc",
    "attribution sharealike": "cc-by-sa",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "free and unencumbered software": "unlicense",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
}

SPDX_TAG = "SPDX-License-Identifier"

_NORMALISATION_TABLE = bytes(
    byte if is_word_byte else 32 for byte, is_word_byte in enumerate(LETTER_OR_DIGIT)
).lower()
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(text: Column | str, notices: Mapping[str, str] = NOTICES) -> Column:
    """Scan a text column for licence information and return the findings as a struct.

    - `n_words`: the word count.
    - `notices`: all phrase matches, including overlapping ones, ordered by zero-based starting word index.
    - `expressions`: the expressions of the well-formed SPDX tags.
    - `labels`: the distinct, sorted licence labels from notices and tags.
    - `terms`: the strictest terms among the tags, treating a malformed tag as `unknown`. If there are no tags, the
      strictest among the notices, ignoring phrases nested in longer ones, and ignoring rights-reserved notices when a
      licence is also granted.
    - `score`: confidence that the text declares a licence. It is 1 if there is a well-formed tag. Otherwise each
      distinct phrase reduces the remaining uncertainty by 75%.

    Text with no findings, including null or empty text, yields empty lists, null terms and score 0. Rows are processed
    independently in time linear in their length, so duplicate rows get identical results and other columns are ignored.
    """
    phrases = tuple(notices.items())

    def scan(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton(phrases)
        return pa.array(
            [
                _scan_text(text.as_py() or b"", automaton)
                for text in texts.cast(pa.binary())
            ],
            _FINDINGS_TYPE,
        )

    return arrow_udf(scan, from_arrow_type(_FINDINGS_TYPE))(text)


def _normalise_text(data: bytes) -> str:
    """Return the lowercased words, separated and surrounded by single spaces, decoded as one character per byte."""
    return b" ".join([b"", *data.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


@lru_cache(maxsize=4)
def _build_automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (*phrases, (SPDX_TAG, None)):
        normalised = _normalise_text(phrase.encode())
        automaton.add_word(normalised, (normalised.count(" ") - 1, phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_text(data: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalised = _normalise_text(data)
    notices = []
    tag_spans = []
    offset = 0
    words_read = 0
    for match_end, (n_words, phrase, label) in automaton.iter(normalised):
        offset, words_read = match_end, words_read + normalised.count(
            " ", offset, match_end
        )
        if label is None:
            tag_spans.append((words_read - n_words, words_read - 1))
        else:
            notices.append((words_read - n_words, words_read, phrase, label))
    notices.sort(key=lambda notice: (notice[0], -notice[1]))

    tags = _parse_spdx_tags(data, tag_spans) if tag_spans else []
    expressions = [tag for tag in tags if tag]
    terms = [tag.terms if tag else "unknown" for tag in tags] or _get_notice_terms(
        notices
    )
    return (
        normalised.count(" ") - 1,
        [(start_word, phrase, label) for start_word, _, phrase, label in notices],
        [expression.text for expression in expressions],
        sorted(
            {label for *_, label in notices}.union(
                *(expression.licenses for expression in expressions)
            )
        ),
        get_strictest_terms(*terms) if terms else None,
        (
            1.0
            if expressions
            else 1 - 0.25 ** (len({phrase for _, _, phrase, _ in notices}) + bool(tags))
        ),
    )


def _parse_spdx_tags(
    data: bytes, tag_spans: list[tuple[int, int]]
) -> list[Expression | None]:
    """Parse the expression after each tag span (first word, last word) from the raw text, up to the next tag."""
    starts, ends = Texts(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    ).word_spans(LETTER_OR_DIGIT)
    text = data.lower().decode("latin-1")
    first_words, last_words = np.transpose(tag_spans)
    expression_spans = zip(
        ends[last_words].tolist(), [*starts[first_words[1:]].tolist(), len(text)]
    )
    return [
        evaluate(text, start + text.startswith(":", start), end)
        for start, end in expression_spans
    ]


def _get_notice_terms(notices: list[tuple]) -> list[str]:
    terms, max_end = [], 0
    for _, end, _, label in notices:
        if end > max_end:
            terms.append(get_license_terms(label))
            max_end = end
    return [category for category in terms if category != "reserved"] or terms
