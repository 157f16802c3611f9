"""Token counting, cached by text digest to avoid re-encoding a text within or across runs."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, sha2, trim, unhex

from pitchframe import filesystem
from pitchframe.llm.texts import Texts, iter_chunks, lengths_to_offsets, well_formed
from pitchframe.workspace import stage

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_WORD_CACHE_SIZE = 1 << 19
_PROBE_TEXT = " It's  two\twords,\n\n12 3 and ünï 漢字 . "


@dataclass(frozen=True)
class Tokenizer:
    """An in-memory vocabulary file. `version` is a digest of everything besides the text that affects a token count."""

    version: str
    library: str
    drops_white_space: bool
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def from_file(cls, path: str, drops_white_space: bool = False) -> "Tokenizer":
        """Load a `.json` (tokenizers) or `.model` (sentencepiece) file. Executors do not need access to the path.

        Set `drops_white_space` if the tokenizer uses whitespace only as a word delimiter. Texts that differ only in
        whitespace then share a cache entry, and each task caches per-word counts, which is many times faster.
        """
        if Path(path).suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file must end in one of {sorted(_LIBRARY_BY_EXTENSION)}: {path}"
            )
        library = _LIBRARY_BY_EXTENSION[Path(path).suffix]
        content = Path(path).read_bytes()
        settings = f"{library} {metadata.version(library)} {drops_white_space} "
        tokenizer = cls(
            hashlib.sha256(settings.encode() + content).hexdigest(),
            library,
            drops_white_space,
            content,
        )
        encode = _load_encoder(tokenizer)
        if drops_white_space and encode(_PROBE_TEXT) != [
            token for word in _PROBE_TEXT.split() for token in encode(word)
        ]:
            raise ValueError(f"The tokenizer at {path} does not drop white space.")
        return tokenizer

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if it cannot affect the token count."""
        if not self.drops_white_space:
            return text
        return trim(
            regexp_replace(
                text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
            )
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, without BOS/EOS tokens, truncation or padding."""
        if not self.drops_white_space:
            return np.array(
                [len(_load_encoder(self)(text.as_py())) for text in texts], np.int64
            )
        counts = []
        count_word = _make_word_token_counter(self)
        for chunk in map(Texts.of, iter_chunks(texts, 1 << 21)):
            words, word_starts = chunk.split()
            tokens_per_word = np.fromiter(
                map(count_word, words.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            token_offsets = lengths_to_offsets(
                tokens_per_word[np.asarray(words.indices)]
            )
            counts.append(
                np.diff(token_offsets[np.searchsorted(word_starts, chunk.offsets)])
            )
        return np.concatenate(counts)


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_dir: str
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row of `documents`.

    The digest of each normalised text is looked up in the Parquet table at `cache_dir`, which can be shared across
    tokenizers. On a cache miss, one text per digest is encoded and its count appended. The cache is append-only and
    entries are deduplicated on read, so a failed run is safe to retry.

    Null text is treated as empty. Every input row produces a result, including duplicates and rows with a null
    doc_id. Other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    keyed_docs = documents.selectExpr(
        "doc_id", "xxhash64(doc_id, text) AS row_key", "coalesce(text, '') AS text"
    )
    digest = unhex(sha2(tokenizer.normalised(well_formed("text")), 256)).alias("digest")
    n_bytes = expr("bigint(octet_length(text)) AS n_bytes")
    digests = stage(keyed_docs.select("doc_id", "row_key", n_bytes, digest), "digests")

    distinct_digests = digests.groupBy("digest").agg(F.min("row_key").alias("row_key"))
    uncached_digests = distinct_digests.join(
        _read_cache(spark, tokenizer, cache_dir), "digest", "left_anti"
    )
    cache_misses = stage(uncached_digests.select("row_key"), "misses")
    if not cache_misses.isEmpty():
        # Recompute the digest from the text being encoded so that a row_key collision cannot cache the wrong count.
        texts = keyed_docs.join(cache_misses, "row_key", "left_semi").dropDuplicates(
            ["row_key", "text"]
        )
        _tokenize_texts(
            texts.select(digest, well_formed("text").alias("text")), tokenizer
        ).write.parquet(cache_dir, "append")

    cache_entries = _read_cache(spark, tokenizer, cache_dir).join(
        distinct_digests, "digest", "left_semi"
    )
    counts = stage(
        cache_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")),
        "token-counts",
    )
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _read_cache(spark: SparkSession, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Read a snapshot of the tokenizer's current cache entries."""
    paths = [cache_dir] if filesystem.exists(spark, cache_dir) else []
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(*paths)
        .where(col("tokenizer") == tokenizer.version)
    )


def _tokenize_texts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(batches):
        for batch in batches:
            version = pa.repeat(tokenizer.version, len(batch))
            counts = tokenizer.count(batch["text"])
            yield pa.record_batch(
                {"tokenizer": version, "digest": batch["digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(count_batch_tokens, CACHE_SCHEMA)


@lru_cache(maxsize=4)
def _load_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    if tokenizer.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.content
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _make_word_token_counter(tokenizer: Tokenizer) -> Callable[[bytes], int]:
    """Return a function that counts a word's tokens, memoising short words in a bounded cache."""
    encode = _load_encoder(tokenizer)

    class TokenCountCache(dict):
        def __missing__(self, word: bytes) -> int:
            count = len(encode(word.decode()))
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            if len(word) <= 64:
                self[word] = count
            return count

    return TokenCountCache().__getitem__
