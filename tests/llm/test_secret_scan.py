from __future__ import annotations

import random
import re

import pytest
from llm.rows import DOCUMENTS, odd_rows, prose

from nordlys.llm import secret_scan as ss

# All credentials below are made up for the tests.
SAMPLES = [
    'token = "abcdef123"', "token: token = abcdefgh", "PASSWORD='hunter2hunter2'", "api-key=abcdefgh",
    "apikey=abcdefgh api_key : x.y/z+=_-1", "secret=short secret=abcde secret=abcdef", "AKIA" + "A1" * 8,
    "AKIAAKIA" + "B2" * 5, "AKIAabc AKIA" + "Z" * 16 + "x", "0123456789abcdef01234567", "ABCDEF0123456789abcdef01",
    "f" * 23, "f" * 90, "passwdtoken=\"\"abcdefg", "é𝄞 token=abcdefgh 𝄞 " + "0a" * 12, "ghp_" + "a1B2" * 9,
    "-----BEGIN RSA PRIVATE KEY-----", "xoxb-1234567890-abc", "AIza" + "x" * 35, "sk_live_" + "1a" * 8,
]


def plain_spans(text: str | None) -> list[tuple]:
    found = []
    for order, rule in enumerate(ss.RULES):
        found += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "")
                  if len(m[rule.group]) >= rule.least]
    return sorted(found)


def test_spans_match_a_full_search(spark):
    rng = random.Random(3)
    texts = SAMPLES + [" ".join(rng.choice(SAMPLES + prose(i, 9).split()) for _ in range(40)) for i in range(60)]
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(texts)] + odd_rows()
    got = ss.find_secrets(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(str((r["key"]["id"], [tuple(s) for s in r["secrets"]])) for r in got) == sorted(
        str((r[0], plain_spans(r[1]))) for r in rows)


def test_general_kinds_follow_their_plain_definitions():
    """Runs are matched whole first and dropped when short, which is the same
    as searching for long runs only."""
    for text in SAMPLES:
        for kind, pattern, least in [("hex", "[0-9a-f]+", 24), ("access", "AKIA[A-Z0-9]+", 20)]:
            want = [m.span() for m in re.finditer(pattern, text) if len(m[0]) >= least]
            assert [(s, e) for s, _, k, e in plain_spans(text) if k == kind] == want


@pytest.mark.parametrize("pattern,query", [
    ("abcd", {frozenset({"abc", "bcd"})}),
    ("(?:abc|xyz)[0-9]+", {frozenset({"abc"}), frozenset({"xyz"})}),
    ("ab?c", set()), ("[0-9a-f]{24,}", set()), ("(?:abc)*", set()), ("A[Bb]C", {frozenset({"abc"})}),
    ("(?:abc){2,}", {frozenset({"abc"})}), ("abc|abcd", {frozenset({"abc"})}),
])
def test_trigram_queries(pattern, query):
    assert ss.trigram_query(pattern) == query


def test_every_match_satisfies_its_query():
    for rule in ss.RULES:
        query = ss.trigram_query(rule.pattern)
        for text in SAMPLES:
            if query and re.search(rule.pattern, text):
                assert any(all(g in text.lower() for g in grams) for grams in query)


def test_empty_table_and_native_plan(make_docs, odd_docs):
    assert ss.find_secrets(make_docs([])).collect() == []
    plan = ss.find_secrets(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
