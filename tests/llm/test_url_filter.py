"""Check that the Bloom cascade is exact and URL verdicts match brute-force rule evaluation. All URLs are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.llm import queries
from pitchframe.llm.bloom_cascade import BloomCascade
from pitchframe.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpora import physical_plan, sample_dir, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "HTTP://WWW.Example.ORG/es/X?a=://b#c",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "http://İ.É.org/\n/",
    "x://.com/de/",
    "http://" + "a." * 20_000 + "com/fr/" + "b" * 100_000,
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string")
    )


def reference_filter_result(url: str | None, rules: list) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_bloom_cascade_is_exact_within_universe(spark):
    universe_df = spark.range(200_000).selectExpr("nullif(id % 150000, 1) AS key")
    cascade = BloomCascade.of(
        spark.range(-7000, 140_000, 7).selectExpr("nullif(id, -7) AS key"), universe_df
    )
    assert len(cascade.levels) > 3
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 21_000
    is_member = expr("(key % 7 = 0 AND key < 140000) IS TRUE")
    assert universe_df.where(cascade.holds(col("key")) != is_member).count() == 0


@pytest.mark.parametrize("rules_per_cascade", [1000, 40])
def test_verdicts_match_reference(spark, rules_per_cascade):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randrange(1, 5)))
        return host, ("/" + "".join(rng.choices("ab/", k=4)))[: rng.randrange(6)]

    rules = [
        *queries.URL_RULES,
        *(
            (rng.choice(["allow", "block"]), *generate_host_and_path())
            for _ in range(70)
        ),
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_URLS,
                *("http://" + "".join(generate_host_and_path()) for _ in range(1500)),
            ]
        )
    )
    rows += [rows[5], (None, "http://a.org/")]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows),
        create_rule_table(spark, rules),
        rules_per_cascade=rules_per_cascade,
    )
    expected = Counter(
        (page_id, *reference_filter_result(url, rules)) for page_id, url in rows
    )
    assert Counter(map(tuple, verdicts_df.collect())) == expected


def test_report_matches_sql_without_joins_shuffles_or_python_udfs(spark):
    report_df = queries.url_verdicts(spark, sample_dir())
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir()}/pages.parquet").create_view("pages")
    assert sorted(report_df.collect()) == sorted(
        connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    )
    assert not re.search("Join|Exchange|Python|Arrow", physical_plan(report_df))


def test_handles_invalid_rules_and_empty_inputs(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.org/x"), (2, None)])
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/"),
        ("block", "a.or", "g/x"),
    ]
    rules = [*invalid_rules, ("allow", "ORG", None)]
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), default="block"
    )
    assert sorted(verdicts_df.collect()) == [
        (1, "a.org", "/x", "org", "allow"),
        (2, "", "", None, "block"),
    ]
    assert {
        row[3:]
        for row in apply_url_rules(pages_df, create_rule_table(spark, [])).collect()
    } == {(None, "allow")}
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, rules)
        ).collect()
        == []
    )
