"""Column functions for detecting and redacting personally identifiable information (PII).

Pattern matching detects emails, IP addresses, card numbers and international phone numbers. A skip-chain conditional
random field (CRF) adds names, secrets, local phone numbers and account numbers, and labels repeated mentions
consistently within a document.

Each text is processed independently and in full, in linear time and without a shuffle. Duplicate rows produce
identical results, and other columns are ignored.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, length, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from pitchframe.llm.entity_examples import generate_synthetic_examples
from pitchframe.llm.entity_tagger import LABELS, fit_tagger, predict_spans
from pitchframe.llm.patterns import PATTERN_KINDS, Span, find_pattern_spans
from pitchframe.llm.skip_chain import Weights
from pitchframe.llm.texts import Texts, iter_chunks, well_formed

KINDS = (*PATTERN_KINDS, *LABELS[1:])

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@cache
def default_tagger() -> Weights:
    """Train and cache a tagger on synthetic examples.

    Training takes a second or two. Labelled data from the real corpus will give a more accurate model.
    """
    return fit_tagger(generate_synthetic_examples())


def train_tagger(
    labelled_df: DataFrame, max_documents: int = 2000, max_chars: int = 5000
) -> Weights:
    """Train a tagger on (text, spans) rows, with spans in the format returned by `find_personal_data`.

    Uses a hash-based sample of up to `max_documents` rows, excluding texts longer than `max_chars`.
    """
    valid_df = (
        labelled_df.select("text", "spans").where(length("text") <= max_chars).dropna()
    )
    sample = valid_df.orderBy(xxhash64("text", "spans")).limit(max_documents).collect()
    return fit_tagger(
        [
            (text, [Span(*span) for span in spans if span and None not in span])
            for text, spans in sample
        ]
    )


def find_personal_data(text: Column | str, tagger: Weights | None = None) -> Column:
    """Return PII spans (kind, start, end) with code point offsets, sorted by start and then by `KINDS` order.

    All pattern matches are kept, even where different kinds overlap. Tagger spans are added unless pattern matches
    fully cover them. Null text yields an empty array.
    """
    weights = tagger or default_tagger()

    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _iter_text_spans(texts, weights)], _SPANS_TYPE
        )

    return arrow_udf(find, from_arrow_type(_SPANS_TYPE))(well_formed(text))


def redact_personal_data(text: Column | str, tagger: Weights | None = None) -> Column:
    """Replace each PII span with a placeholder such as `<email>`, merging overlapping spans and preserving nulls."""
    weights = tagger or default_tagger()

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_redact_spans(*result) for result in _iter_text_spans(texts, weights)),
            pa.string(),
            size=len(texts),
        )

    return when(isnotnull(text), arrow_udf(redact, "string")(well_formed(text)))


def _iter_text_spans(
    texts: pa.Array, weights: Weights
) -> Iterator[tuple[str, list[Span]]]:
    for chunk in iter_chunks(texts):
        for text, tagger_spans in zip(
            chunk.to_pylist(), predict_spans(Texts.of(chunk), weights)
        ):
            pattern_spans = find_pattern_spans(text)
            if pattern_spans and tagger_spans:
                covered = bytearray(len(text))
                for _, start, end in pattern_spans:
                    covered[start:end] = b"\1" * (end - start)
                tagger_spans = [
                    span
                    for span in tagger_spans
                    if not all(covered[span.start : span.end])
                ]
            yield text, sorted(
                pattern_spans + tagger_spans,
                key=lambda span: (span.start, KINDS.index(span.kind)),
            )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
