"""Tests for URL rules against equivalent regular expressions. All URLs are fictional."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronkit.llm.ragged import RaggedArray
from patronkit.llm.url_filter import ShiftAnd, UrlRule, apply_url_rules
from tests.support import bag, physical_plan

RULES = [
    UrlRule("block", "net/"),
    UrlRule("allow", "Example.net/en/"),
    UrlRule("block", "*casino*"),
    UrlRule("block", "cdn?.example.org/*.exe"),
    UrlRule("allow", "gov", priority=1),
]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab#é*?", max_size=9), max_size=40),
    st.lists(st.text("ab#é🎭", max_size=8)),
)
def test_automaton_finds_first_matching_glob(globs, texts):
    globs = ["b" * 60, *globs]
    patterns = [glob.replace("*", "[^#]*").replace("?", "[^#]") for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text)),
            len(globs),
        )
        for text in texts
    ]
    actual = ShiftAnd(globs).first_match(
        RaggedArray.from_binary(pa.array(texts, pa.string()))
    )
    assert actual.tolist() == expected


def test_glob_can_span_multiple_machine_words():
    automaton = ShiftAnd(["a" * 150 + "*" + "b" * 50])
    texts = pa.array(["a" * 160 + "b" * 50, "a" * 149 + "b" * 60])
    assert automaton.words == 4
    assert automaton.first_match(RaggedArray.from_binary(texts)).tolist() == [0, 1]


def test_parses_urls_and_assigns_verdicts(spark):
    path = "/" + "x" * 20_000 + ".exe"
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "https://M.Example.NET/en/a?x#y",
            "m.example.net",
            "/en/a",
            "Example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://a.net?to=http://b.net/", "a.net", "", None, "allow"),
        ("http://planet/x.net/casino", "planet", "/x.net/casino", None, "allow"),
        ("ftp://ÉCASINO.example#/", "Écasino.example", "", "*casino*", "block"),
        ("http://casino.gov/\n", "casino.gov", "/\n", "gov", "allow"),
        (
            f"://cdné.example.org{path}",
            "cdné.example.org",
            path,
            RULES[3].pattern,
            "block",
        ),
    ] * 2
    pages_df = spark.createDataFrame(
        [(case[0], 1, 2) for case in cases], ["url", "rule", "n"]
    )
    result_df = apply_url_rules(pages_df, RULES)
    assert bag(result_df.select("url", "host", "path", "rule", "verdict")) == bag(cases)
    assert "n" in result_df.columns and "Exchange" not in physical_plan(result_df)


def test_uses_default_verdict_without_rules(spark):
    pages_df = spark.createDataFrame([("http://a.net/",)], "url string")
    assert apply_url_rules(pages_df, [], default="block").first().verdict == "block"


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "net/")
