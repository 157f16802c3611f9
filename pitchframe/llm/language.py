"""Language identification by cross-parsing, following Ziv and Merhav (1993).

A text is parsed into the longest phrases found in a sample of each language. Cross entropy is estimated as phrases per
byte times the bits needed to encode a phrase of that sample, and the language with the lowest estimate is selected.
Comparing bits rather than phrase counts avoids penalising a language just for having a small sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from pitchframe.llm.suffix_automaton import PADDING, CrossParser
from pitchframe.llm.texts import Texts, iter_chunks, lengths_to_offsets, well_formed

UNDETERMINED = "und"

# Training sample limits. An automaton uses about 250 bytes per sample byte in every Python worker.
BYTES_PER_LANGUAGE = 1 << 16
MAX_TOTAL_BYTES = 1 << 20
EXCERPT_CHARS = 512
MAX_LANGUAGES = 1000

# Bits per byte for text in an unseen language. Text in a trained language needs about half as many.
FOREIGN_BITS_THRESHOLD = 6.0

# Texts are split into segments of this size and parsed in lockstep, so very long texts cost no more per byte.
SEGMENT_BYTES = 256

# A margin of this many bits doubles a language's odds. Phrases are not independent, so one bit would be overconfident.
_BITS_PER_DOUBLING = 8

# Language-neutral tokens (addresses, keys, numbers): runs of visible ASCII with a digit, an at sign or a URL scheme.
_CODE = r"[!-~]*(?:[0-9@]|://)[!-~]*"

_LETTERS = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageSamples:
    """The trained languages in sorted order, with a normalised text sample for each."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]

    @cached_property
    def parsers(self) -> list[CrossParser]:
        return [CrossParser(sample) for sample in self.samples]


def learn_languages(
    labelled_df: DataFrame,
    bytes_per_language: int = BYTES_PER_LANGUAGE,
    max_total_bytes: int = MAX_TOTAL_BYTES,
) -> LanguageSamples:
    """Sample training text for each language from (doc_id, text, lang) rows, within both byte limits.

    A sample consists of distinct excerpts from the middle of documents selected by hash, so it does not depend on row
    order. Rows with a null or undetermined `lang`, or with no letters in the text, are ignored.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2.0**53
    training_df = labelled_df.select(
        col("lang").cast("string"),
        well_formed("text").alias("text"),
        sample_key.alias("chance"),
    )
    training_df = training_df.where(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    counts = dict(
        training_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not counts:
        return LanguageSamples((), ())

    byte_budget = min(bytes_per_language, max_total_bytes // len(counts))
    max_excerpts = 4 * byte_budget // EXCERPT_CHARS + 8
    sample_rates = create_map(
        *(
            lit(part)
            for lang, count in counts.items()
            for part in (lang, 2 * max_excerpts / count)
        )
    )
    excerpt_expr = f"substring(text, int(greatest(length(text) - {EXCERPT_CHARS}, 0) / 2) + 1, {EXCERPT_CHARS}) AS excerpt"
    sampled_df = training_df.where(
        col("chance") < sample_rates[col("lang")]
    ).selectExpr("lang", "chance", excerpt_expr)
    distinct_df = sampled_df.groupBy("lang", "excerpt").agg(
        F.min("chance").alias("chance")
    )
    ranked_df = distinct_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy("chance", "excerpt")),
    )

    excerpts = {lang: [] for lang in counts}
    for row in sorted(
        ranked_df.where(col("rank") <= max_excerpts).collect(),
        key=lambda row: row["rank"],
    ):
        excerpts[row["lang"]].append(row["excerpt"])
    samples = (
        normalised(pa.array([" ".join(parts)])).data[:byte_budget].tobytes()
        for parts in excerpts.values()
    )
    return LanguageSamples(tuple(excerpts), tuple(samples))


def identify_language(text: Column | str, model: LanguageSamples) -> Column:
    """Return a struct of `lang`, `score`, `bits_per_byte` and `foreign`, computed from the full text alone.

    `score` is the probability of the predicted language versus the other trained languages and an unseen one, so it is
    low for very short texts and gibberish. `foreign` is the probability that the text is in none of the trained
    languages. Email addresses, URLs and keys are ignored. Ties are broken by language order. If the text is null or has
    no letters, or the model is empty, the result is `und` with score 0 and `foreign` 1. Duplicate rows get identical
    results.
    """
    # Broadcast only the size-limited samples. Each worker builds the automata once and frees them with the broadcast.
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _identify_chunk(chunk, broadcast_model.value)
                for chunk in iter_chunks(texts, 1 << 20)
            ]
        )

    return arrow_udf(
        identify, "lang string, score double, bits_per_byte double, foreign double"
    )(well_formed(text))


def normalised(texts: pa.Array) -> Texts:
    """Lowercase and space-pad each text, collapsing runs of `_CODE` tokens and ASCII non-letters to a single space."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts).cast(pa.string()), _CODE, " "
    )
    padded = Texts.of(pc.binary_join_element_wise("", cleaned, "", " "))
    data = _LETTERS.take(padded.data)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == 32) & (data[:-1] == 32)
    is_extra_space[padded.offsets] = False
    return Texts(
        data[~is_extra_space[:-1]],
        padded.offsets
        - np.searchsorted(np.flatnonzero(is_extra_space), padded.offsets),
    )


def count_phrases(texts: Texts, parsers: Sequence[CrossParser]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per parser and one column per text."""
    lengths = np.diff(texts.offsets)
    n_segments = -(-lengths // SEGMENT_BYTES)
    run_lengths = np.column_stack(
        [lengths, n_segments * SEGMENT_BYTES - lengths]
    ).ravel()
    padded = np.full(run_lengths.sum(), PADDING, np.uint8)
    padded[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)] = texts.data
    segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)
    segment_offsets = lengths_to_offsets(n_segments)
    return np.array(
        [
            np.diff(lengths_to_offsets(parser.count_phrases(segments))[segment_offsets])
            for parser in parsers
        ]
    )


def _identify_chunk(chunk: pa.Array, model: LanguageSamples) -> pa.StructArray:
    best_index, (score, entropy, foreign) = np.zeros(len(chunk), np.int64), np.zeros(
        (3, len(chunk))
    )
    is_scorable = np.asarray(pc.match_substring_regex(chunk, r"\p{L}")) & bool(
        model.samples
    )
    if is_scorable.any():
        texts = normalised(chunk)
        lengths = np.diff(texts.offsets)
        phrase_bits = np.log2([[len(sample) + 256] for sample in model.samples])
        bits = count_phrases(texts, model.parsers) * phrase_bits
        best_index = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        log_odds = (
            min_bits - np.vstack([bits, FOREIGN_BITS_THRESHOLD * lengths])
        ) / _BITS_PER_DOUBLING
        odds = np.exp2(np.minimum(log_odds, 1000))
        score = is_scorable / odds.sum(axis=0)
        entropy = min_bits / lengths
        foreign = odds[-1] / odds.sum(axis=0)
    lang = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(is_scorable, best_index, len(model.languages))
    )
    fields = [
        lang,
        score,
        pa.array(entropy, mask=~is_scorable),
        np.where(is_scorable, foreign, 1.0),
    ]
    return pa.StructArray.from_arrays(
        fields, ["lang", "score", "bits_per_byte", "foreign"]
    )
