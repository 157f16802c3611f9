"""URL allowlists and blocklists, applied with native Spark expressions and without joining or shuffling the pages."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    transform,
    translate,
)

from pitchframe.llm.bloom_cascade import BloomCascade
from pitchframe.workspace import checkpoint

# Each cascade is embedded in the query plan. This many rules take at most about 4 MB, even for 10^15 keys.
RULES_PER_CASCADE = 500_000


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for `apply_url_rules` from a small list of (verdict, host, path) tuples."""
    rows = array(
        *(struct(*(lit(value).cast("string") for value in rule)) for rule in rules)
    )
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each row of `pages` (page_id, url).

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path continues to `?`
    or `#`. A rule (verdict, host, path) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest match takes precedence, with ties going to `block` over `allow`. If no rule matches, `rule` is null
    and the verdict is `default`.

    Each URL is expanded into a few candidate rule keys. A Bloom filter cascade built over all candidate keys of
    `pages` gives an exact membership test, so `pages` must be deterministic across reads. A rule list too large for
    one cascade is split into batches that are applied sequentially.

    A URL that is null or lacks `://` has an empty host and path. Duplicate rows get the same verdict, other columns
    are ignored, and empty input returns an empty result. A null rule path is treated as empty. Rules are ignored if
    they have no host, a non-empty path that does not start with `/`, or a verdict other than allow or block.
    """
    valid_rules = rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    valid_rules = checkpoint(
        valid_rules.where(
            "verdict IN ('allow', 'block') AND host RLIKE '^[^/]+$' AND path RLIKE '^(/|$)'"
        )
    )
    rule_keys = valid_rules.select(
        _build_rule_key(col("verdict"), concat("host", "path")).alias("key")
    )
    url_keys = _build_candidate_keys(valid_rules)

    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    null_key = lit(None).cast(rule_keys.schema["key"].dataType)
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        null_key.alias("best"),
    )
    n_batches = math.ceil(valid_rules.count() / rules_per_cascade)
    for batch_id in range(n_batches):
        urls = _with_best_rule(
            checkpoint(urls) if batch_id else urls,
            url_keys,
            rule_keys,
            batch_id,
            n_batches,
        )
    verdict = coalesce("best.verdict", lit(default))
    return urls.select("page_id", "host", "path", "best.rule", verdict.alias("verdict"))


def _with_best_rule(
    urls: DataFrame,
    url_keys: Column,
    rule_keys: DataFrame,
    batch_id: int,
    n_batches: int,
) -> DataFrame:
    """Update `best` for each URL that matches a higher-precedence rule in the given batch."""

    def is_in_batch(key: Column) -> Column:
        return pmod(F.hash(key), lit(n_batches)) == batch_id

    url_keys = F.filter(url_keys, is_in_batch)
    cascade = BloomCascade.of(
        rule_keys.where(is_in_batch(col("key"))),
        urls.select(explode(url_keys).alias("key")),
    )
    return urls.withColumn(
        "best",
        greatest("best", array_max(F.filter(url_keys, lambda key: cascade.holds(key)))),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_rule_key(verdict: Column, rule: Column) -> Column:
    """Build a struct key that sorts by rule precedence."""
    return struct(
        length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
    )


def _build_candidate_keys(rules: DataFrame) -> Column:
    """Truncate a URL's host and path to each rule shape. The key count is bounded by rule length, not rule count."""
    shapes = rules.selectExpr(
        "struct(verdict, size(split(host, '[.]')) AS labels, length(path) AS length) AS shape"
    )
    shapes_json = shapes.selectExpr("to_json(array_sort(collect_set(shape)))").first()[
        0
    ]

    def build_key(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return _build_rule_key(
            shape["verdict"], concat(domain, left("path", shape["length"]))
        )

    return transform(
        from_json(
            lit(shapes_json), "array<struct<verdict: string, labels: int, length: int>>"
        ),
        build_key,
    )
