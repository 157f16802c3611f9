"""Small test corpora. All words and texts are synthetic."""

import contextlib
import io
import os
import random

import pyarrow.parquet as pq

from pitchframe.functions.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï çödé 😀 漢字 İ",
    "a\x00b\x0bc\xa0d e f",
    "a" * 3000,
    "ab " * 2000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "block",
    "digest",
    "score",
    "shard",
    "position",
    "weight",
    "host",
    "target",
    "component_id",
    "n",
)


def sample_dir() -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


def sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir()}/{table}.parquet").to_pylist()


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with `num_edits` random edits, each deleting a word or replacing it with one or two words."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = words(
            rng, rng.choice([0, 1, 1, 2]) if len(edited) > 1 else 1
        )
    return edited


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts or (id, text) pairs, with `CONFLICTING_COLUMNS` added."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
