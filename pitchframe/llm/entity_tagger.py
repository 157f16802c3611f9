"""Tag context-dependent PII: names, secrets, local phone numbers and account numbers.

The features are token shapes and preceding cue words. The model memorizes no vocabulary, so the weights contain
no PII. Skip edges propagate the label of a name introduced as "Dr. Vale" to every other mention of "Vale".
Repeated mentions of a multi-token number are linked by their concatenated digits.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchframe.llm import skip_chain
from pitchframe.llm.patterns import Span, passes_luhn
from pitchframe.llm.texts import Texts, run_offsets

LABELS = ("none", "name", "secret", "tel", "account")

# Cue words that precede each entity type. `link` lists connectors allowed between a cue and its entity.
CUES = {
    "name": "author dear dr frau herr madame miss mme monsieur mr mrs ms name patient prof regards señor señora "
    "signed sincerely sr sra",
    "secret": "apikey bearer contraseña key passphrase passwd password passwort pwd secret token",
    "tel": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "account": "account card iban konto passport ssn",
    "link": "# - : := = => at es est is ist me no number on us was",
}

# Token shape patterns, applied after stripping surrounding punctuation. The first match takes precedence.
SHAPES = {
    "vendor_key": r"AKIA[A-Z0-9]{16}|(?:gh[pousr]_|xox[abp]-|sk-|sk_live_)(?=.*\d)[\w-]{20,}",
    "iban": r"[A-Z]{2}\d\d[A-Z]{0,4}\d{10,26}",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "ten_digit_phone": r"(?:\(\d{3}\)|\d{3}[-.])\d{3}[-.]\d{4}",
    "seven_digit_phone": r"\d{3}-\d{4}",
    "area_code": r"\(\d{2,4}\)",
    "few_digits": r"\d{1,2}",
    "some_digits": r"\d{3,5}",
    "many_digits": r"\d{6,}",
    "other_number": r"\d[\d.,:/-]*",
    "short_code": r"(?=.*\d).{2,5}",
    "code": r"(?=.*\d).{6,19}",
    "long_code": r"(?=.*\d).{20,}",
}

_SHAPE_NAMES = ("edge", "mark", "lower", "initial", "capital", "upper", "luhn", *SHAPES)
_UNLINKED_SHAPES = (
    "mark",
    "lower",
    "initial",
    "area_code",
    "few_digits",
    "some_digits",
)
_NUMBER_PARTS = (
    "area_code",
    "few_digits",
    "some_digits",
    "many_digits",
    "seven_digit_phone",
    "other_number",
)
_IS_NUMBER_PART = np.isin(_SHAPE_NAMES, _NUMBER_PARTS)
_SHAPE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in SHAPES.items()), re.ASCII
)
_CUE_ID_BY_WORD = {
    word: cue_id
    for cue_id, words in enumerate(CUES.values(), start=1)
    for word in words.split()
}
_CONNECTOR_CUE_ID = len(CUES)
_ASSIGNMENT = re.compile(r"""\W*+([\w.-]++)["']?[=:](?=.*\w)""")
_CORE = re.compile(r"\(\d{2,4}\)(?:.*[^\W_])?|[^\W_](?:.*[^\W_])?")

_N_VALUES, _N_TEMPLATES = len(_SHAPE_NAMES), 5
N_FEATURES = _N_TEMPLATES * _N_VALUES**2


class _Token(NamedTuple):
    """Features of a whitespace-delimited token. The entity, if any, occupies its byte range [start, end)."""

    shape: int
    cue: int
    assigned_to: int
    closes: int
    start: int
    end: int
    likeness: int


def _hash_mention(mention: str) -> int:
    """Return a non-zero hash of the mention, ignoring case, whitespace and punctuation."""
    return crc32(re.sub(r"\W", "", mention.casefold()).encode()) | 1


def _encode_token(piece: bytes) -> bytes:
    """Compute the `_Token` fields for one token and pack them as 32-bit integers."""
    text = piece.decode()
    assignment = _ASSIGNMENT.match(text)
    key_cue_id = _get_cue_id(assignment[1]) % _CONNECTOR_CUE_ID if assignment else 0
    core_match = _CORE.search(text, assignment.end() if key_cue_id else 0)
    start, end = core_match.span() if core_match else (0, len(text))
    core = text[start:end].removesuffix("'s").removesuffix("’s")
    shape = _classify_shape(core) if core_match else "mark"
    ends_chain = start + len(core) < len(text) and not (
        shape == "initial" and text[end:] == "."
    )
    cue_id = _get_cue_id(core)
    mention_hash = 0 if shape in _UNLINKED_SHAPES else _hash_mention(core)
    start = len(text[:start].encode())
    token = _Token(
        _SHAPE_NAMES.index(shape),
        cue_id,
        key_cue_id,
        ends_chain,
        start,
        start + len(core.encode()),
        mention_hash,
    )
    return np.array(token, np.uint32).tobytes()


_encode_token_cached = lru_cache(maxsize=1 << 15)(_encode_token)


def _encode_tokens(raw_tokens: pa.Array) -> np.ndarray:
    """Return one `_encode_token` row per token. Most are plain lowercase words, which take a vectorized fast path."""
    core = pc.ascii_rtrim(raw_tokens.cast(pa.string()), ".,")
    is_word = pc.and_(pc.utf8_is_alpha(core), pc.utf8_is_lower(core))
    fallback_idx = np.flatnonzero(
        pc.or_(pc.invert(is_word), pc.is_in(core, pa.array(list(_CUE_ID_BY_WORD))))
    )
    end = np.asarray(pc.binary_length(core))
    length = np.asarray(pc.binary_length(raw_tokens))
    defaults = _Token(
        _SHAPE_NAMES.index("lower"),
        cue=0,
        assigned_to=0,
        closes=end < length,
        start=0,
        end=end,
        likeness=0,
    )
    table = np.stack(np.broadcast_arrays(*defaults), axis=1, dtype=np.int32)
    fallback_tokens = raw_tokens.take(fallback_idx).to_numpy(zero_copy_only=False)
    encoded = b"".join(
        [
            (_encode_token_cached if len(token) < 64 else _encode_token)(token)
            for token in fallback_tokens
        ]
    )
    table[fallback_idx] = np.frombuffer(encoded, np.int32).reshape(-1, len(defaults))
    return table


def _get_cue_id(word: str) -> int:
    """Return the cue ID of a word, or of the last part of an identifier such as `db_password`. Non-cues map to 0."""
    return _CUE_ID_BY_WORD.get(word.lower().rpartition("_")[2], 0)


def _classify_shape(core: str) -> str:
    if (
        core.isascii()
        and core.isdigit()
        and 13 <= len(core) <= 19
        and passes_luhn(core)
    ):
        return "luhn"
    if match := _SHAPE.fullmatch(core):
        return match.lastgroup
    if not core[0].isupper():
        return "lower"
    return "initial" if len(core) == 1 else "upper" if core.isupper() else "capital"


class _TokenGraph:
    """Skip-chain graph over all tokens in a batch of texts, with each token's text index and byte range."""

    def __init__(self, texts: Texts):
        raw_tokens, start = texts.split()
        tokens = _Token(
            *_encode_tokens(raw_tokens.dictionary).T.take(
                np.asarray(raw_tokens.indices), axis=1
            )
        )
        self.text = np.searchsorted(texts.offsets, start, "right") - 1
        self.start = start + tokens.start
        self.end = start + tokens.end

        has_previous = np.diff(self.text, prepend=-1) == 0

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * has_previous

        preceding_cue = lag(tokens.cue)
        for _ in range(2):
            preceding_cue = np.where(
                preceding_cue == _CONNECTOR_CUE_ID, lag(preceding_cue), preceding_cue
            )
        preceding_cue = np.where(
            tokens.assigned_to > 0,
            tokens.assigned_to,
            preceding_cue % _CONNECTOR_CUE_ID,
        )
        is_chained = lag(tokens.closes == 0)
        next_shape = np.roll(tokens.shape * is_chained, -1)
        propagated_cue = (
            lag(preceding_cue * (tokens.shape != _SHAPE_NAMES.index("lower")))
            * is_chained
        )
        contexts = np.array(
            [
                tokens.cue,
                preceding_cue,
                propagated_cue,
                lag(tokens.shape) * is_chained,
                next_shape,
            ]
        )
        template_ids = np.arange(_N_TEMPLATES)[:, None]

        mention_hashes = np.where(
            tokens.likeness,
            tokens.likeness.view(np.uint32),
            self._whole_numbers(texts, tokens, is_chained),
        )
        mentions = np.flatnonzero(mention_hashes)
        entity_keys = self.text[mentions] << 32 | mention_hashes[mentions]
        order = np.argsort(entity_keys, kind="stable")
        features = (template_ids * _N_VALUES + tokens.shape) * _N_VALUES + contexts
        self.graph = skip_chain.Graph(
            features, is_chained, mentions[order], run_offsets(entity_keys[order])
        )

    def _whole_numbers(
        self, texts: Texts, tokens: _Token, is_chained: np.ndarray
    ) -> np.ndarray:
        """Return the full number's mention hash for each token of a multi-token number, and 0 for other tokens."""
        is_number_part = _IS_NUMBER_PART.take(tokens.shape)
        is_continuation = (
            is_number_part
            & np.roll(is_number_part, 1)
            & is_chained
            & (tokens.assigned_to == 0)
        )
        hashes = np.zeros(len(is_continuation), np.uint32)
        for first, last in (
            np.flatnonzero(np.diff(is_continuation, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            hashes[first : last + 1] = _hash_mention(
                texts.data[self.start[first] : self.end[last]].tobytes().decode()
            )
        return hashes


def _to_code_point_offsets(
    texts: Texts, text_idx: np.ndarray, *offsets: np.ndarray
) -> list[list[int]]:
    """Convert byte offsets into `texts` to code point offsets relative to the start of each text."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    text_start, *offsets = (
        offset - np.searchsorted(continuations, offset)
        for offset in (texts.offsets[text_idx], *offsets)
    )
    return [(offset - text_start).tolist() for offset in offsets]


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> skip_chain.Weights:
    """Train the tagger on (text, spans) examples. Spans whose kind is not in `LABELS` are treated as plain text."""
    texts = Texts.of(pa.array([text for text, _ in examples], pa.string()))
    tokens = _TokenGraph(texts)

    def get_label_id(text_idx: int, token_start: int, token_end: int) -> int:
        kinds = (
            kind
            for kind, start, end in examples[text_idx][1]
            if kind in LABELS and start < token_end and token_start < end
        )
        return LABELS.index(next(kinds, "none"))

    labels = list(
        map(
            get_label_id,
            tokens.text,
            *_to_code_point_offsets(texts, tokens.text, tokens.start, tokens.end),
        )
    )
    return skip_chain.fit(
        tokens.graph, np.array(labels, np.int64), len(LABELS), N_FEATURES
    )


def predict_spans(texts: Texts, weights: skip_chain.Weights) -> list[list[Span]]:
    """Predict entity spans for each text by merging chained tokens that share the same most likely label."""
    tokens = _TokenGraph(texts)
    labels = skip_chain.Beliefs(tokens.graph, weights).marginals().argmax(axis=0)
    runs = run_offsets(np.cumsum(~tokens.graph.joined) * len(LABELS) + labels)
    is_entity = labels[runs[:-1]] > 0
    first = runs[:-1][is_entity]
    last = runs[1:][is_entity] - 1
    offsets = _to_code_point_offsets(
        texts, tokens.text[first], tokens.start[first], tokens.end[last]
    )
    spans = [[] for _ in texts.offsets[1:]]
    for text_idx, label, start, end in zip(tokens.text[first], labels[first], *offsets):
        spans[text_idx].append(Span(LABELS[label], start, end))
    return spans
