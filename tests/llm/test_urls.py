"""Tests for URL filtering. All URLs are synthetic."""

from random import Random

import duckdb
import pytest

from shelfrank.llm import queries, queries_sql
from shelfrank.llm.urls import UrlRule, filter_urls, fit_url_model
from shelfrank.sources.tables import read_table, create_local_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan, rows

# Each case is a URL followed by its expected host, path and matching rule.
CASES = [
    (
        "https://WWW.Example.com/en/a?x=/es/#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com?next=/en/", "example.com", "", None),
    ("x://net/es/b://c.com/", "net", "/es/b://c.com/", "net/es/"),
    ("http://É.net:80/fr/\n", "É.net:80", "/fr/\n", None),
    ("http://a.org/" + "é" * 300_000, "a.org", "/" + "é" * 300_000, None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_labelled_urls(spark, seed, count):
    rng, url_rows = Random(seed), []
    for _ in range(count):
        host, path = rng.choices(
            ["garden", "recipes", "atlas", "library", "casino"], k=2
        )
        url = f"https://{rng.randbytes(3).hex()}{host}.example/{rng.randrange(9999)}/{path}"
        url_rows.append(
            (url, "block" if host == "casino" or path == "atlas" else "allow")
        )
    return create_local_dataframe(
        spark,
        [*url_rows, url_rows[0], (None, "allow"), ("a://b", None)],
        "url string, verdict string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(make_labelled_urls(spark, 0, 600))


def test_model_learns_host_and_path_features_separately(spark, model):
    test_df = (
        make_labelled_urls(spark, 1, 300).withColumnRenamed("verdict", "truth").dropna()
    )
    assert filter_urls(test_df, (), model).filter("verdict != truth").count() <= 3


def test_longest_matching_rule_takes_precedence(spark, model):
    urls_df = with_clashing_columns(
        create_local_dataframe(
            spark, enumerate(url for url, *_ in CASES), "page_id long, url string"
        )
    )
    result_df = filter_urls(urls_df, queries.URL_RULES, model)
    assert rows(result_df, "page_id", "url", "host", "path", "rule") == [
        (n, *case) for n, case in enumerate(CASES)
    ]
    assert rows(result_df, "page_id", "verdict")[:3] == [
        (0, "allow"),
        (1, "block"),
        (2, "allow"),
    ]
    assert rows(result_df.select("grams", "row").distinct()) == [("extra", "extra")]


def test_rule_overrides_model_and_duplicate_rows_are_preserved(spark, model):
    urls_df = create_local_dataframe(
        spark,
        [("http://casino.example/",)] * 2 + [("http://mycasino.example/",)],
        "url string",
    )
    result_df = filter_urls(urls_df, [UrlRule("allow", "casino.example", "/")], model)
    assert rows(result_df, "verdict") == [("allow",), ("allow",), ("block",)]


def test_allows_all_urls_when_trained_without_labels(spark):
    urls_df = make_labelled_urls(spark, 0, 3)
    untrained_model = fit_url_model(urls_df.limit(0))
    assert set(
        rows(filter_urls(urls_df, (), untrained_model), "verdict", "block_probability")
    ) == {("allow", 0.5)}
    assert rows(filter_urls(urls_df.limit(0), (), untrained_model)) == []


def test_url_verdicts_query_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, data_dir
):
    result_df = queries.url_verdicts(spark, data_dir)
    with duckdb.connect() as connection:
        connection.register("pages", read_table(spark, data_dir, "pages").toArrow())
        expected = connection.execute(queries_sql.URL_RULE_VERDICTS).fetchall()
    assert_same_rows(
        rows(
            result_df.selectExpr(
                "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
            )
        ),
        expected,
    )
    assert result_df.filter(
        "verdict NOT IN ('allow', 'block') OR verdict IS NULL"
    ).isEmpty()
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
