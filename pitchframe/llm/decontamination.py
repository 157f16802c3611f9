"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

1. Use every word n-gram of the benchmark as a seed, regardless of how many items or documents contain it.
2. Join the distinct passages around seed hits to the items that contain those seeds.
3. Prune a candidate pair only if the upper bound on its alignment score is below the threshold.
4. Run Smith-Waterman alignment on the remaining pairs to separate real copies from coincidental overlap.

Document text is never shuffled. A size-capped Bloom filter prefilters n-grams during the scan, and the downstream
joins are exact, so a very large benchmark increases runtime but does not affect correctness.

Words are lowercased runs of letters and digits. A null or wordless text matches nothing, and an item shorter than a
seed matches only a document consisting of that item. Documents with a null doc_id are dropped, rows sharing a doc_id
are evaluated together, and duplicate items are reported once. Other columns are ignored. With an empty benchmark every
document is clean, and an empty corpus gives an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_xor, col, expr, shiftrightunsigned

from pitchframe.llm.texts import (
    LETTER_OR_DIGIT,
    Hashes,
    Texts,
    iter_chunks,
    merge_spans,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    well_formed,
    hash_words,
)
from pitchframe.workspace import stage

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1


@dataclass(frozen=True)
class SeedConfig:
    """Seeding settings: `words` is the n-gram size, and a passage extends `context` words beyond its seeds."""

    words: int = 4
    context: int = 64


@dataclass(frozen=True)
class AlignmentThreshold:
    """Minimum alignment score for a match, defined as the score of an exact copy of `share` of the item's words.

    That word count is at least `min_words` (or the full length of a shorter item) and at most `enough_words`.
    """

    share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def points_needed(self, item_length: int) -> float:
        return MATCH * min(
            item_length,
            self.enough_words,
            max(self.min_words, self.share * item_length),
        )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    threshold: AlignmentThreshold = AlignmentThreshold(),
) -> DataFrame:
    """Find the best match for each benchmark item (item_id, text) in each document (doc_id, text).

    Returns doc_id, item_id, `score` (1 for an exact full copy) and the document's word range [first_word, end_word).
    Ties are broken by earliest position.
    """
    valid_docs = documents.where("doc_id IS NOT NULL")
    texts = valid_docs.select(
        col("doc_id").cast("bigint"), well_formed("text").alias("text")
    )
    items = stage(_hash_benchmark_items(benchmark, seeding.words), "benchmark-items")
    seeds = stage(
        items.selectExpr("explode(ngrams) AS ngram", "item").distinct(), "seeds"
    )
    occurrences = stage(_extract_passages(texts, seeds, seeding), "places")
    passages = stage(
        occurrences.select("passage", "words", "ngrams").distinct(), "passages"
    )

    item_words = stage(
        items.selectExpr("item", "words AS item_words").distinct(), "item-words"
    )
    pairs = (
        _find_candidate_pairs(passages, seeds)
        .join(passages.drop("ngrams"), "passage")
        .join(item_words, "item")
    )
    # Materialize here: chaining two Python operators in one task would need two workers and their memory.
    filtered_pairs = stage(_filter_by_score_bound(pairs, threshold), "promising-pairs")
    alignments = stage(_aligned(filtered_pairs, threshold), "alignments")
    matches = occurrences.join(alignments, "passage").selectExpr(
        "doc_id",
        "item",
        "score",
        "first_word + start AS first_word",
        "first_word + end AS end_word",
    )
    best_matches = matches.groupBy("doc_id", "item").agg(
        expr(
            "min_by(struct(score, first_word, end_word), struct(-score, first_word, end_word)) AS best"
        )
    )
    return best_matches.join(items.select("item", "item_id").distinct(), "item").select(
        "doc_id", "item_id", "best.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return the rows of `documents` that have a doc_id and match no benchmark item, preserving all columns."""
    contaminated_ids = stage(
        find_benchmark_matches(documents, benchmark, **kwargs)
        .select("doc_id")
        .distinct(),
        "leaks",
    )
    return (
        documents.where("doc_id IS NOT NULL")
        .join(contaminated_ids, "doc_id", "left_anti")
        .to(documents.schema)
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment of two word sequences, and its start and end in the passage."""
    score, item_end, end = _find_max_score_cell(item, passage)
    _, _, length = _find_max_score_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the first maximum in the alignment matrix.

    Only one row is kept in memory, and gaps within it are scored with a running maximum.
    """
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[end := row.argmax()] > best[0]:
            best = (int(row[end]), row_idx, int(end))
    return best


class _NgramBloomFilter:
    """Broadcast Bloom filter over the `ngram` column, capped at 16 MB. All bits of a key share one 64-bit block."""

    _MAX_CELL_BITS = 21
    _BIT_FIELDS = range(0, 36, 6)

    def __init__(self, ngrams: DataFrame):
        self._shift = 64 - min(ngrams.count().bit_length() + 1, self._MAX_CELL_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(ngram, {field}) & 63))"
            for field in self._BIT_FIELDS
        )
        cell = shiftrightunsigned("ngram", self._shift).alias("cell")
        cell_masks = (
            ngrams.groupBy(cell).agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        )
        cells = np.zeros(1 << 64 - self._shift, np.int64)
        cells[np.asarray(cell_masks["cell"])] = cell_masks["bits"]
        self._cells = ngrams.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        cells = self._cells.value[(hashes >> self._shift).view(np.int64)]
        for field in self._BIT_FIELDS:
            is_set = (cells >> (hashes >> field & 63) & 1).astype(bool)
            indices = indices[is_set]
            cells = cells[is_set]
            hashes = hashes[is_set]
        return indices


def _hash_words(texts: pa.Array) -> Hashes:
    return hash_words(Texts.of(pc.utf8_lower(texts)), LETTER_OR_DIGIT)


def _hash_benchmark_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Hash each item's words and n-grams. Items with identical words get the same `item` key."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        columns = (
            [words.to_arrow(), hash_ngrams(words, n).to_arrow()]
            for words in map(_hash_words, iter_chunks(texts))
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(pair, ["words", "ngrams"]) for pair in columns]
        )

    hashes = arrow_udf(hash_texts, "words array<bigint>, ngrams array<bigint>")(
        well_formed("text")
    )
    items = benchmark.select("item_id", hashes.alias("hashes"))
    return items.selectExpr("item_id", "xxhash64(hashes.words) AS item", "hashes.*")


def _extract_passages(
    texts: DataFrame, seeds: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Extract the words around probable seed hits, merging overlapping passages.

    The `ngrams` column holds the hits, and `passage` is a hash of the words.
    """
    bloom_filter = _NgramBloomFilter(seeds)

    def extract_from_chunk(doc_ids: pa.Array, chunk: pa.Array) -> pa.RecordBatch:
        words = _hash_words(chunk)
        ngrams = hash_ngrams(words, seeding.words)
        hits = bloom_filter.passing(ngrams.values)
        text_idx = np.searchsorted(ngrams.offsets, hits, "right") - 1
        word_idx = words.offsets[text_idx] + hits - ngrams.offsets[text_idx]
        start, end = merge_spans(
            np.maximum(word_idx - seeding.context, words.offsets[text_idx]),
            np.minimum(
                word_idx + seeding.words + seeding.context, words.offsets[text_idx + 1]
            ),
        )
        first_hit = np.searchsorted(word_idx, start)
        offsets = lengths_to_offsets(end - start)
        passage_word_idx = np.arange(offsets[-1]) + np.repeat(
            start - offsets[:-1], end - start
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(text_idx[first_hit]),
                "first_word": start - words.offsets[text_idx[first_hit]],
                "words": Hashes(words.values[passage_word_idx], offsets).to_arrow(),
                "ngrams": Hashes(
                    ngrams.values[hits], np.append(first_hit, len(hits))
                ).to_arrow(),
            }
        )

    def extract_from_batches(batches):
        for batch in batches:
            doc_ids = batch["doc_id"]
            for chunk in iter_chunks(batch["text"]):
                yield extract_from_chunk(doc_ids, chunk)
                doc_ids = doc_ids[len(chunk) :]

    passages = texts.mapInArrow(
        extract_from_batches,
        "doc_id bigint, first_word bigint, words array<bigint>, ngrams array<bigint>",
    )
    return passages.withColumn(
        "passage", expr("struct(xxhash64(words) AS high, hash(words) AS low)")
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every (passage, item) pair that shares a seed.

    Seeds that occur in the same set of items collapse to one `holders` join key. This limits join fan-out: a long
    sequence shared by many items joins to each of them only once.
    """
    seed_groups = stage(
        seeds.groupBy("ngram").agg(bit_xor("item").alias("holders")), "seed-holders"
    )
    group_items = seeds.join(seed_groups, "ngram").select("holders", "item").distinct()
    passage_ngrams = passages.selectExpr(
        "passage", "explode(array_distinct(ngrams)) AS ngram"
    )
    passage_groups = (
        passage_ngrams.join(seed_groups, "ngram")
        .select("passage", "holders")
        .distinct()
    )
    return (
        passage_groups.join(group_items, "holders").select("passage", "item").distinct()
    )


def _score_upper_bound(words: pa.ListArray, other_words: pa.ListArray) -> np.ndarray:
    """Compute a per-row upper bound on the alignment score of two columns of non-empty word lists.

    The bound is the maximum subarray score of `words`, counting any word found in `other_words` as a match.
    """

    def salt_by_row(lists: pa.ListArray) -> Hashes:
        offsets = lengths_to_offsets(np.asarray(lists.value_lengths()))
        return Hashes(
            np.asarray(lists.flatten()).view(np.uint64)
            + splitmix64(offsets_to_segment_ids(offsets)),
            offsets,
        )

    keys, offsets = salt_by_row(words)
    scores = np.where(
        pc.is_in(keys, pa.array(salt_by_row(other_words).values)),
        MATCH,
        -min(MISMATCH, GAP),
    )
    # Offset each row to start below all earlier rows, so a single running minimum works across the batch.
    prefix_sums = np.cumsum(scores) - offsets_to_segment_ids(offsets) * np.int64(
        MATCH * len(scores)
    )
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - scores), offsets[:-1]
    ).clip(0)


def _filter_by_score_bound(
    pairs: DataFrame, threshold: AlignmentThreshold
) -> DataFrame:
    """Keep the (passage, item) pairs whose alignment score upper bound meets the threshold."""

    def filter_batches(batches):
        for batch in batches:
            item_words = batch["item_words"]
            words = batch["words"]
            min_scores = list(
                map(threshold.points_needed, item_words.value_lengths().to_pylist())
            )
            yield batch.filter(
                np.minimum(
                    _score_upper_bound(item_words, words),
                    _score_upper_bound(words, item_words),
                )
                >= min_scores
            )

    return pairs.mapInArrow(filter_batches, pairs.schema)


def _aligned(pairs: DataFrame, threshold: AlignmentThreshold) -> DataFrame:
    """Align (passage, item) pairs and return those meeting the threshold, with the passage word range [start, end)."""

    def align_batches(batches):
        for batch in batches:
            matches = []
            for row_idx, (item_words, words) in enumerate(
                zip(batch["item_words"], batch["words"])
            ):
                raw_score, start, end = smith_waterman(
                    item_words.values.to_numpy(), words.values.to_numpy()
                )
                if raw_score >= threshold.points_needed(len(item_words)):
                    matches.append(
                        (row_idx, raw_score / (MATCH * len(item_words)), start, end)
                    )
            if matches:
                row_indices, *match_columns = map(pa.array, zip(*matches))
                keys = batch.select(["passage", "item"]).take(row_indices)
                yield pa.record_batch(
                    [*keys.columns, *match_columns],
                    [*keys.column_names, "score", "start", "end"],
                )

    schema = "passage struct<high: bigint, low: int>, item bigint, score double, start bigint, end bigint"
    return pairs.mapInArrow(align_batches, schema)
