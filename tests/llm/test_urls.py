import random
import re

import pytest

from doorpulse.cluster import store
from doorpulse.llm import queries, queries_sql
from doorpulse.llm.bloom import BlockedBloomFilter
from doorpulse.llm.urls import apply_url_rules
from tests.comparing import assert_same_rows, index_by_key, collect_rows
from tests.llm import made_up
from tests.made_up import table


def make_rules_df(spark, rules):
    rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    return table(spark, rows, "verdict string, host string, path string")


def make_pages_df(spark, urls):
    return made_up.pages(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, limit):
    keys = spark.range(110_000).selectExpr("id", "string(id) AS key")
    bloom = BlockedBloomFilter.of(keys.where("id < 10000"), "key", 10_000)
    candidates = bloom.possible(keys, "key")
    assert (
        candidates.where("id < 10000").count() == 10_000
        and 0 < candidates.where("id >= 10000").count() < 200
    )
    limit(broadcast_bytes=1120)
    assert BlockedBloomFilter.of(keys, "key", 110_000).blocks.count() == 10


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\nx://org/": ("É.com", "/de/\nx://org/", "com/de/", "block"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://com.net/de/": ("com.net", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
    }
    rows = index_by_key(
        apply_url_rules(
            make_pages_df(spark, expected), make_rules_df(spark, queries.URL_RULES)
        ),
        "page_id",
    )
    assert [
        tuple(rows[page_id].values())[1:] for page_id in range(len(expected))
    ] == list(expected.values())


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 200}])
def test_large_rule_set_matches_brute_force_even_with_saturated_bloom_filter(
    spark, limit, limits
):
    limit(**limits)
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abcdef", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ] + [("block", "a.b", "")]
    url_parts = [generate_host_and_path() for _ in range(500)]
    pages = make_pages_df(spark, [f"http://{host}{path}" for host, path in url_parts])
    rows = index_by_key(
        apply_url_rules(pages, make_rules_df(spark, rules), unlisted="block"), "page_id"
    )
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (rows[page_id]["verdict"], rows[page_id]["rule"]) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_handles_nulls_duplicates_and_empty_input(spark):
    pages = made_up.pages(
        spark,
        [
            (1, "x://a/b", None),
            (1, "x://a/b", None),
            (None, "x://a/c", None),
            (None, None, None),
        ],
    )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/c"),
        ("block", "a", None),
    ]
    rules = make_rules_df(
        spark, [("allow", "a", "/b"), ("block", "A", "/b"), *invalid_rules]
    )
    verdicts = sorted(
        (row["path"], row["verdict"], row["page_id"])
        for row in collect_rows(apply_url_rules(pages, rules))
    )
    assert verdicts == [
        ("", "allow", None),
        ("/b", "block", 1),
        ("/b", "block", 1),
        ("/c", "allow", None),
    ]
    assert {
        row["rule"] for row in collect_rows(apply_url_rules(pages, rules.limit(0)))
    } == {None}
    assert apply_url_rules(pages.limit(0), rules).isEmpty()


def test_query_matches_sql_without_python_udfs_or_reading_html(
    spark, tables, capsys, monkeypatch
):
    def explain_and_store(df):
        df.explain("formatted")
        return store(df)

    monkeypatch.setattr("doorpulse.llm.urls.store", explain_and_store)
    verdicts = queries.url_verdicts(spark, tables)
    assert_same_rows(
        verdicts, made_up.run_sql(tables, queries_sql.URL_VERDICTS), ["page_id"]
    )
    verdicts.explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|html", capsys.readouterr().out
    )
