"""Tests for JVM-only URL classification by rules with a model fallback. All URLs are synthetic."""

import random

import pytest

from lawloom.llm.queries import URL_RULES
from lawloom.llm.urls import Rule, label_by_rules, train_url_model, with_url_verdicts
from tests.llm.support import WORDS, table, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values


def make_labelled_urls(spark, seed):
    rng = random.Random(seed)

    def generate_url(is_blocked):
        parts = rng.choices(WORDS, k=3)
        if is_blocked:
            parts[rng.randrange(3)] += rng.choice(["casino", "-pills"])
        return "https://{}.{}.example/{}?q=casino".format(*parts)

    return table(
        spark,
        [(generate_url(n % 3 == 0), n % 3 == 0) for n in range(600)],
        "url string, blocked boolean",
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        table(spark, [("http://a.example/", None)], "url string, blocked boolean")
    )


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark, capsys):
    model = train_url_model(make_labelled_urls(spark, seed=1), max_rows=500)
    classified_df = with_url_verdicts(make_labelled_urls(spark, seed=2), model)
    assert classified_df.filter("(verdict = 'block') = blocked").count() >= 0.98 * 600
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    expected = {
        "https://WWW.Example.com/en/Page?x=/fr/#y": (
            "www.example.com",
            "/en/Page",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/\n://b.com/": ("net", "/es/\n://b.com/", "net/es/", "block"),
        "http://É.net/fr": ("É.net", "/fr", None, "allow"),
        "http://a.com?/x": ("a.com", "", None, "allow"),
        "http://a.com:80/": ("a.com:80", "/", None, "allow"),
        "http://a.net/fr/"
        + "é" * 100_000: ("a.net", "/fr/" + "é" * 100_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    input_df = with_conflicting_columns(
        table(spark, [(url,) for url in expected] * 2, "url string"),
        "host",
        "rule",
        "verdict",
    )
    rows = collect_rows(with_url_verdicts(input_df, untrained, URL_RULES))
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == [*expected.values()] * 2
    assert {row["block_probability"] for row in rows} == {0.5}
    assert label_by_rules(input_df, URL_RULES).count() == 2 * sum(
        rule is not None for _, _, rule, _ in expected.values()
    )


def test_rule_length_ties_resolve_to_first_rule(spark, untrained):
    urls_df = table(spark, [("http://a.org/b",)], "url string")
    rules = [Rule("block", "a.org"), Rule("allow", "org", "/b")]
    assert collect_sorted_values(
        with_url_verdicts(urls_df, untrained, rules), "rule"
    ) == ["a.org"]
    assert collect_sorted_values(
        with_url_verdicts(urls_df, untrained, rules[::-1]), "rule"
    ) == ["org/b"]
    assert with_url_verdicts(urls_df.limit(0), untrained).isEmpty()
